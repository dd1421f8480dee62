"""Exported telemetry CSV lines -> typed readings, with a quarantine for lines that do not type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.timecols import event_time
from quarry.functions.number_text import decimal_text_to_double, epoch_millis_from_seconds_text, truthy_flag
from quarry.schemas import CSV_FIELDS, MEASURES

TYPED_COLUMNS = ["source_file", "line_no", "sensor", "timestamp", "co", "humidity", "light", "lpg",
                 "motion", "smoke", "temp"]


def check_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with the typed values and ``error`` (null when the line types).

    ``lines`` holds source_file, line_no and the nine positional text fields.
    """
    data = lines.where(F.col("line_no") > 1)
    typed = data.select(
        "source_file", "line_no", *[F.col(c).alias(f"_raw_{c}") for c in CSV_FIELDS],
        F.col("sensor"),
        epoch_millis_from_seconds_text(F.col("ts")).alias("timestamp"),
        *[decimal_text_to_double(F.col(m)).alias(m) for m in MEASURES],
        truthy_flag(F.col("light")).alias("light"),
        truthy_flag(F.col("motion")).alias("motion"),
    )
    reason = F.lit(None).cast("string")
    checks = [(F.col("timestamp").isNull(), "ts is not a number")]
    checks += [(F.col(m).isNull(), f"{m} is not a number") for m in reversed(MEASURES)]
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    for c in reversed(CSV_FIELDS):
        reason = F.when(F.col(f"_raw_{c}").isNull(), F.lit(f"missing field {c}")).otherwise(reason)
    return typed.withColumn("error", reason)


def type_readings(lines: DataFrame) -> DataFrame:
    """One typed reading per data line that types; repeated lines stay."""
    return check_lines(lines).where(F.col("error").isNull()).select(*TYPED_COLUMNS)


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines that do not type, with raw ts and temp text and the failed rule."""
    return check_lines(lines).where(F.col("error").isNotNull()).select(
        "source_file", "line_no", F.col("_raw_ts").alias("ts"), F.col("_raw_temp").alias("temp"),
        F.col("error").alias("reason"),
    )


def filter_lines(lines: DataFrame, sensor: str | None = None) -> DataFrame:
    """Lines of one device (raw field, byte for byte), before typing, so the filter reaches the scan."""
    return lines if sensor is None else lines.where(F.col("sensor") == F.lit(sensor))


def filter_sensor(readings: DataFrame, sensor: str | None = None) -> DataFrame:
    """Readings of one sensor, matched byte for byte; all readings when ``sensor`` is None."""
    return readings if sensor is None else readings.where(F.col("sensor") == F.lit(sensor))


def dedupe_csv_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with its copy count and first (source_file, line_no).

    The grouping key is the whole reading; the smallest position is a min over
    a (source_file, line_no) struct, reduced map-side before the shuffle.
    """
    key = ["sensor", "timestamp", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
    return readings.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "line_no")).alias("_first"),
    ).select(*key, "copies", F.col("_first.source_file").alias("source_file"),
             F.col("_first.line_no").alias("line_no"))


def csv_file_summary(lines: DataFrame) -> DataFrame:
    """Per file its data lines, how many of them type, and the sensors and time range of those; a file with only a header has zeros."""
    files = lines.where(F.col("line_no") <= 1).select("source_file", F.lit(False).alias("_data"))
    checked = check_lines(lines).withColumn("_data", F.lit(True)).unionByName(files, allowMissingColumns=True)
    ok = F.col("_data") & F.col("error").isNull()
    return checked.groupBy("source_file").agg(
        F.count(F.when(F.col("_data"), 1)).alias("data_lines"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count("error").alias("rejected"),
        F.count_distinct(F.when(ok, F.col("sensor"))).alias("sensors"),
        F.min(F.when(ok, F.col("timestamp"))).alias("_lo"),
        F.max(F.when(ok, F.col("timestamp"))).alias("_hi"),
    ).select("source_file", "data_lines", "accepted", "rejected", "sensors",
             event_time("_lo").alias("first_reading"), event_time("_hi").alias("last_reading"))
