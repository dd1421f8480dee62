"""Ordered per-sensor operators: previous reading, sessions, streaks, gaps, moving averages.

A sensor's readings are never gathered into one task: they are split into
time buckets (``bucket_seconds``, one hour by default) and each window runs
per (sensor, bucket).  What a bucket needs from earlier buckets is carried in
explicitly:

* the previous reading: each bucket's last reading is handed to the first
  reading of the next non-empty bucket of the same sensor;
* running state (start of the current session or streak): each bucket's last
  flagged row is summarised per (sensor, bucket), a prefix over those small
  summaries gives the state entering each bucket, and it is joined back;
* time frames (trailing ten minutes): rows near the end of a bucket are copied
  into the following buckets as context rows.

The summaries have one row per (sensor, bucket), so they grow with the time
span and the number of sensors, not with the number of readings.  Joins of
rows with summaries are on (sensor, bucket), the partitioning the windows
already produced, so only the small side moves (or adaptive execution
broadcasts it once its measured size is small).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_day, utc_hour
from quarry.operators.telemetry import is_hot

BUCKET_SECONDS = 3600
_US = 1_000_000


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * _US)).cast("long")


def with_previous(
    df: DataFrame,
    carry: list[str],
    key: str = "sensor",
    ts: str = "event_ts",
    tiebreak: str = "message_id",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev`` (struct of ``carry``): the row just before in (ts, tiebreak) order per key.

    One window pass per (key, bucket) gives the previous row inside the
    bucket and marks each bucket's last row.  Those last rows (one per
    bucket) are shifted to the next non-empty bucket of the key and joined to
    the bucket's first row.  The result keeps ``_b`` and stays partitioned by
    (key, _b), so later windows and joins on (key, _b) add no exchange.
    """
    order = [ts, tiebreak]
    w = Window.partitionBy(key, "_b").orderBy(*order)
    x = (
        df.withColumn("_b", _bucket(ts, bucket_seconds))
        .withColumn("prev", F.lag(F.struct(*carry)).over(w))
        .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    )
    nxt = Window.partitionBy(key).orderBy("_b")
    carry_in = x.where("_last").select(
        key, "_b", F.lag(F.struct(*carry)).over(nxt).alias("_in")
    )
    joined = x.join(carry_in, [key, "_b"], "left")
    return joined.withColumn("prev", F.coalesce(F.col("prev"), F.col("_in"))).drop("_in", "_last")


def with_running_start(
    df: DataFrame,
    flag: Column,
    values: list[str],
    key: str = "sensor",
    ts: str = "event_ts",
    tiebreak: str = "message_id",
) -> DataFrame:
    """Add ``start`` (struct of ``values``) of the latest row at or before each row whose ``flag`` holds.

    ``df`` must carry the ``_b`` bucket column from :func:`with_previous`.
    """
    d = df.withColumn("_f", flag)
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last(F.when(F.col("_f"), F.struct(*values)), ignorenulls=True).over(w))
    per_bucket = d.groupBy(key, "_b").agg(
        F.max_by(F.when(F.col("_f"), F.struct(*values)), F.when(F.col("_f"), F.struct(ts, tiebreak))).alias("_lf")
    )
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_bucket.select(key, "_b", F.last("_lf", ignorenulls=True).over(before).alias("_in"))
    joined = d.join(carry_in, [key, "_b"], "left")
    return joined.withColumn("start", F.coalesce(F.col("_local"), F.col("_in"))).drop("_local", "_in", "_f")


def reading_deltas(readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    p = with_previous(readings, ["message_id", "event_ts", "temp"], bucket_seconds=bucket_seconds)
    return p.select(
        "message_id", "sensor", "event_ts", "temp",
        F.col("prev.message_id").alias("prev_message_id"),
        (F.col("temp") - F.col("prev.temp")).alias("temp_delta"),
        (F.unix_millis("event_ts") - F.unix_millis(F.col("prev.event_ts"))).alias("elapsed_ms"),
    )


def reading_gaps(readings: DataFrame, gap_seconds: int = 3600, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    p = with_previous(readings.select("sensor", "event_ts", "message_id"), ["event_ts"],
                      bucket_seconds=bucket_seconds)
    gap_us = F.unix_micros("event_ts") - F.unix_micros(F.col("prev.event_ts"))
    return p.where(gap_us > F.lit(gap_seconds * _US)).select(
        "sensor",
        F.col("prev.event_ts").alias("gap_start"),
        F.col("event_ts").alias("gap_end"),
        (gap_us / 1000).cast("long").alias("gap_ms"),
    )


def sensor_sessions(readings: DataFrame, gap_seconds: int = 600, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    p = with_previous(readings.select("sensor", "event_ts", "message_id", "temp"), ["event_ts"],
                      bucket_seconds=bucket_seconds)
    new_session = F.col("prev").isNull() | (
        (F.unix_micros("event_ts") - F.unix_micros(F.col("prev.event_ts"))) > F.lit(gap_seconds * _US)
    )
    s = with_running_start(p, new_session, ["event_ts"])
    return s.groupBy("sensor", F.col("start.event_ts").alias("session_start")).agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("avg_temp"),
    )


def hot_streaks(readings: DataFrame, threshold: float = 26.0, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    p = with_previous(readings.select("sensor", "event_ts", "message_id", "temp"), ["temp"],
                      bucket_seconds=bucket_seconds)
    hot = is_hot("temp", threshold)
    prev_hot = (F.col("prev.temp") > F.lit(threshold)) & ~F.isnan(F.col("prev.temp"))
    begins = hot & (F.col("prev").isNull() | ~prev_hot)
    s = with_running_start(p, begins, ["message_id", "event_ts"]).where(hot)
    return s.groupBy(
        "sensor",
        F.col("start.message_id").alias("first_message_id"),
        F.col("start.event_ts").alias("streak_start"),
    ).agg(
        F.max("event_ts").alias("streak_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temp").alias("max_temp"),
    ).select("sensor", "first_message_id", "streak_start", "streak_end", "readings", "max_temp")


def motion_onsets(readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    p = with_previous(readings.select("sensor", "event_ts", "message_id", "motion"), ["motion"],
                      bucket_seconds=bucket_seconds)
    onset = F.col("motion") & (F.col("prev").isNull() | ~F.col("prev.motion"))
    return p.groupBy("sensor", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.when(onset, 1)).alias("onsets"),
        F.count(F.when(F.col("motion"), 1)).alias("motion_readings"),
    )


def moving_average(readings: DataFrame, frame_seconds: int = 600, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Trailing [t - frame, t] mean temp and count per sensor, at every reading."""
    us = F.unix_micros("event_ts")
    width = bucket_seconds * _US
    own = F.floor(us / F.lit(width)).cast("long")
    reach = F.floor((us + F.lit(frame_seconds * _US)) / F.lit(width)).cast("long")
    d = readings.select("message_id", "sensor", "event_ts", "temp", us.alias("_us"), own.alias("_own"),
                        F.explode(F.sequence(own, reach)).alias("_b"))
    w = Window.partitionBy("sensor", "_b").orderBy("_us").rangeBetween(-frame_seconds * _US, 0)
    out = d.withColumn("avg_10min", F.avg("temp").over(w)).withColumn("n_10min", F.count(F.lit(1)).over(w))
    return out.where(F.col("_b") == F.col("_own")).select(
        "message_id", "sensor", "event_ts", "temp", "avg_10min", "n_10min"
    )


def hourly_grid_fill(readings: DataFrame) -> DataFrame:
    """Every hour of each sensor's publish span, last known temp carried into empty hours."""
    hourly = readings.groupBy("sensor", utc_hour(F.col("publish_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings_in_hour"),
        F.max_by("temp", F.struct("publish_ts", "message_id")).alias("_last_temp"),
    )
    grid = hourly.groupBy("sensor").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).select(
        "sensor", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = grid.join(hourly, ["sensor", "hour"], "left")
    w = Window.partitionBy("sensor").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "sensor", "hour",
        F.last("_last_temp", ignorenulls=True).over(w).alias("temp"),
        F.coalesce(F.col("readings_in_hour"), F.lit(0)).cast("long").alias("readings_in_hour"),
        F.col("readings_in_hour").isNull().alias("filled"),
    )


def late_readings(readings: DataFrame, delay_seconds: int = 300, seq_width: int | None = None,
                  rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Readings whose time is more than ``delay`` behind the largest time seen before them in arrival order.

    Arrival order (first_seq) is cut into ranges of ``seq_width`` sequence
    numbers; a running max runs per range and the max of all earlier ranges
    (one summary row per range) is joined in, so no task sees the whole
    stream.  Any width gives the same result; it only sets the balance.  When
    it is not given, it is derived from the readings' first_seq span so that
    a range holds about ``rows_per_chunk`` readings.
    """
    if seq_width is None:
        lo, hi, n = readings.agg(F.min("first_seq"), F.max("first_seq"), F.count(F.lit(1))).first()
        if not n:
            return readings.select("message_id", "first_seq", "sensor", "event_ts",
                                   F.lit(None).cast("long").alias("lateness_ms")).limit(0)
        seq_width = max(1, math.ceil((hi - lo + 1) / max(1, math.ceil(n / rows_per_chunk))))
    d = readings.select("message_id", "first_seq", "sensor", "event_ts", "timestamp",
                        F.floor(F.col("first_seq") / F.lit(seq_width)).cast("long").alias("_c"))
    w = Window.partitionBy("_c").orderBy("first_seq")
    d = d.withColumn("_local", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_chunk_max", F.max("timestamp").over(Window.partitionBy("_c"))
    )
    per_chunk = d.groupBy("_c").agg(F.max("_chunk_max").alias("_m"))
    before = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_c", F.max("_m").over(before).alias("_in"))
    j = d.join(carry, "_c", "left")
    high = F.greatest(F.col("_local"), F.col("_in"))
    return j.where(F.col("timestamp") < high - F.lit(delay_seconds * 1000)).select(
        "message_id", "first_seq", "sensor", "event_ts", (high - F.col("timestamp")).alias("lateness_ms")
    )
