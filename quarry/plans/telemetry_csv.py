"""CSV export jobs: normalise lines into broker messages, and backfill the monitor tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payload import encode_reading
from quarry.functions.timecols import event_time, floor_time
from quarry.operators.csv_readings import check_lines, csv_rejects, filter_sensor
from quarry.operators.telemetry import is_hot
from quarry.schemas import RAW_TABLE_FIELDS, READING_KEYS
from quarry.sources.tables import replace_named_table, write_table


@dataclass(frozen=True)
class NormalizeOutputs:
    messages: str
    quarantine: str


def normalize_telemetry(lines: DataFrame, out_dir: str, sensor: str | None = None) -> NormalizeOutputs:
    """Typed CSV lines -> JSON reading messages (source_file, line_no, payload) in a message folder.

    Lines that do not type go to ``<out_dir>/quarantine`` with their position
    and reason.  Both folders are replaced on a rerun.
    """
    checked = check_lines(lines)
    good = filter_sensor(checked.where(F.col("error").isNull()), sensor)
    messages = good.select("source_file", "line_no", encode_reading(*READING_KEYS).alias("payload"))
    out = NormalizeOutputs(f"{out_dir}/messages", f"{out_dir}/quarantine")
    write_table(messages, out.messages)
    rejects = checked.where(F.col("error").isNotNull()).select(
        "source_file", "line_no", F.col("_raw_ts").alias("ts"), F.col("_raw_temp").alias("temp"),
        F.col("error").alias("reason"),
    )
    write_table(rejects, out.quarantine)
    return out


def raw_table_rows(readings: DataFrame) -> DataFrame:
    """Hot readings in the raw table's column order, payload time as a UTC instant."""
    return readings.where(is_hot()).select(
        *[event_time("timestamp").alias(c) if c == "timestamp" else F.col(c) for c in RAW_TABLE_FIELDS]
    )


def window_table_rows(readings: DataFrame, time_col: str, seconds: int = 60) -> DataFrame:
    """Aggregate table rows: (timestamp = window start, avg, count) per non-empty window."""
    return readings.groupBy(floor_time(F.col(time_col), seconds).alias("timestamp")).agg(
        F.avg("temp").alias("avg"), F.count(F.lit(1)).alias("count")
    )


@dataclass(frozen=True)
class MonitorTables:
    """Folders of the monitor's two tables, or with ``named`` their names in the catalog."""

    raw: str
    agg: str
    named: bool = False
    quarantine: str | None = None


def backfill_from_csv(spark: SparkSession, lines: DataFrame, tables: MonitorTables, seconds: int = 60) -> DataFrame:
    """Rebuild both monitor tables from CSV lines, windowing on the readings' own time.

    Every typed line counts (repeats included); both tables are replaced, so a
    rerun gives the same rows.  Lines that do not type go to ``tables.quarantine``
    where it is given.  Returns the aggregate table read back.
    """
    checked = check_lines(lines)
    readings = checked.where(F.col("error").isNull()).withColumn("event_ts", event_time("timestamp"))
    replace = replace_named_table if tables.named else write_table
    replace(raw_table_rows(readings), tables.raw)
    replace(window_table_rows(readings, "event_ts", seconds), tables.agg)
    if tables.quarantine:
        write_table(csv_rejects(lines), tables.quarantine)
    return spark.table(tables.agg) if tables.named else spark.read.parquet(tables.agg)
