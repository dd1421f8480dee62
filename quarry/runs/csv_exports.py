"""Queries over exported telemetry CSV lines (``sensor_csv``: one row per file line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import csv_readings as C
from quarry.plans.telemetry_csv import MonitorTables, backfill_from_csv as _backfill
from quarry.session import new_work_dir, pin_utc
from quarry.sources.tables import read_table

SENSOR_CSV = "sensor_csv"
# Device used when a single sensor is picked out of the exports.
HOT_DEVICE = "0a:7c:31:00:be:ef"


def _lines(spark: SparkSession, data_dir: str, sensor: str | None = None) -> DataFrame:
    pin_utc(spark)
    return C.filter_lines(read_table(spark, data_dir, SENSOR_CSV), sensor)


def type_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.type_readings(_lines(spark, data_dir))


def sensor_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.csv_rejects(_lines(spark, data_dir))


def filter_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.type_readings(_lines(spark, data_dir, HOT_DEVICE))


def dedupe_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_csv_readings(C.type_readings(_lines(spark, data_dir)))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.csv_file_summary(_lines(spark, data_dir))


def backfill_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the monitor's hot-readings and window tables from the CSV history; returns the window table."""
    work = new_work_dir(spark, "backfill")
    return _backfill(spark, _lines(spark, data_dir), MonitorTables(f"{work}/raw", f"{work}/agg"))
