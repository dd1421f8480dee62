"""Compact decoded readings into a table partitioned by UTC publish day.

The days of a run's messages are replaced, in the archive and in the quarantine (dynamic partition overwrite);
every other day folder stays as it was.  Invalid payloads go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_day
from quarry.operators.messages import check_messages, dedupe_checked

ARCHIVE_COLUMNS = ["message_id", "publish_ts", "day", "sensor", "event_ts", "co", "humidity", "light", "lpg",
                   "motion", "smoke", "temp"]


def _overwrite_days(df: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the folder of each of ``days``, written by as many tasks as its size needs.

    A day without rows gets one row of nulls, so that what its folder held is
    replaced too; readers leave that row out.
    """
    empty = days.join(df.select("day").distinct(), "day", "left_anti")
    (df.unionByName(empty, allowMissingColumns=True).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def archive_readings(spark: SparkSession, messages: DataFrame, table: str, quarantine: str) -> DataFrame:
    checked = check_messages(messages).drop("payload").persist()
    days = checked.select(utc_day(F.col("publish_ts")).alias("day")).distinct()
    rejects = checked.where(F.col("error").isNotNull()).select(
        "delivery_seq", "message_id", "publish_ts", "ordering_key", F.col("error").alias("reason"),
        utc_day(F.col("publish_ts")).alias("day"),
    )
    _overwrite_days(rejects, days, quarantine)
    readings = dedupe_checked(checked).withColumn("day", utc_day(F.col("publish_ts")))
    _overwrite_days(readings.select(*ARCHIVE_COLUMNS), days, table)
    checked.unpersist()
    return read_archive(spark, table)


def read_archive(spark: SparkSession, table: str, day=None) -> DataFrame:
    """The archive, or one day of it (the day filter prunes to that folder)."""
    df = spark.read.parquet(table)
    if day is not None:
        df = df.where(F.col("day") == F.lit(day).cast("date"))
    return df.where(F.col("message_id").isNotNull()).select(*ARCHIVE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected deliveries of every archived day."""
    return spark.read.parquet(quarantine).where(F.col("delivery_seq").isNotNull())
