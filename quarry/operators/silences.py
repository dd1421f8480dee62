"""How many sensors are silent at the same time: a sweep over the ends of all silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import floor_time
from quarry.operators.sequences import with_previous

_US = 1_000_000


def sensor_silences(readings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Each silence of a sensor: from the publish time of a reading to that of the next one, if that is over ``gap_seconds`` later.

    Sensor names count as equal when they differ only in the case of A-Z or in spaces at their ends.
    """
    name = F.translate(F.trim("sensor"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = with_previous(readings.select(name.alias("sensor"), "publish_ts", "message_id"), ["publish_ts"], ts="publish_ts")
    length = F.unix_micros("publish_ts") - F.unix_micros("prev.publish_ts")
    return rows.where(length > gap_seconds * _US).select("sensor", F.col("prev.publish_ts").alias("start_ts"), F.col("publish_ts").alias("end_ts"))


def overlap_timeline(spans: DataFrame, count: str, range_seconds: int = 3600) -> DataFrame:
    """The longest stretches of time with the same number (column ``count``, at least 1) of open [start_ts, end_ts) spans.

    Starts and ends are first added up by instant, and instants where the
    number stays the same fall away.  Running sums are taken within each time
    range; one row per range carries the sum and the next instant across.
    """
    ends = spans.select(F.explode(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("step")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("step")))).alias("e"))
    steps = ends.groupBy("e.ts").agg(F.sum("e.step").alias("step")).where("step != 0").withColumn("_range", floor_time("ts", range_seconds))
    ranges = steps.groupBy("_range").agg(F.sum("step").alias("_sum"), F.min("ts").alias("_first"))
    in_time = Window.orderBy("_range")
    carried = ranges.select(
        "_range", F.coalesce(F.sum("_sum").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(in_time).alias("_after"))
    within = Window.partitionBy("_range").orderBy("ts")
    summed = steps.select("_range", "ts", F.sum("step").over(within).alias("_open"), F.lead("ts").over(within).alias("_next"))
    return summed.join(carried, "_range").select(
        F.col("ts").alias("start_ts"), F.coalesce("_next", "_after").alias("end_ts"), (F.col("_before") + F.col("_open")).alias(count),
    ).where(F.col(count) > 0)


def silent_sensors_timeline(readings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """start_ts, end_ts, silent_sensors: tells an outage of the network or broker from single failing devices."""
    return overlap_timeline(sensor_silences(readings, gap_seconds), "silent_sensors")
