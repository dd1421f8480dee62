"""Each sensor's clock against the broker's, from the median delay of its readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

def lower_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and the exact median of its values: the lower of the middle two when there are two.

    The rows are sorted by key and value over all tasks and stored, so a key
    with many rows spreads over many of them.  The counts of each key by task
    then tell which row is the middle one.
    """
    by = [key, value, "_tie"]
    tied = rows.where(F.col(value).isNotNull()).select(key, value, F.monotonically_increasing_id().alias("_tie"))
    ordered = cut_lineage(tied.repartitionByRange(*by).sortWithinPartitions(*by).select(
        key, value, F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")))
    shares = ordered.groupBy(key, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy(key)
    before = F.coalesce(F.sum("_n").over(of_key.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = F.floor((F.sum("_n").over(of_key) - 1) / 2) - before
    middle = shares.select("_first", "_n", steps.alias("_steps")).where((F.col("_steps") >= 0) & (F.col("_steps") < F.col("_n")))
    return ordered.join(middle.select((F.col("_first") + F.col("_steps")).alias("_row")), "_row").select(key, value)


def _delay() -> Column:
    return F.unix_micros("publish_ts") - F.unix_micros("event_ts")


def correct_device_clocks(readings: DataFrame) -> DataFrame:
    """message_id, sensor, event_ts, the sensor's offset_us and corrected_ts, the reading's time on the broker's clock.

    offset_us is the median of publish time minus reading time: the error of
    the device's clock and the usual delay.  Readings without an event_ts
    (outside the years 1 to 9999) are left out.
    """
    timed = readings.where(F.col("event_ts").isNotNull())
    offsets = lower_medians(timed.select("sensor", _delay().alias("offset_us")), "sensor", "offset_us")
    return timed.join(offsets, "sensor").select(
        "message_id", "sensor", "event_ts", "offset_us", F.timestamp_micros(F.unix_micros("event_ts") + F.col("offset_us")).alias("corrected_ts"))
