"""Aggregates over decoded readings: windows, rollups, per-sensor statistics, sketches.

All of them are hash aggregations with a partial (map-side) step, so a hot
sensor or a busy minute is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import floor_time, utc_day, utc_hour

HOT_TEMP = 26.0


def is_hot(temp: str = "temp", threshold: float = HOT_TEMP):
    """temp strictly above the threshold; NaN is never hot."""
    return (F.col(temp) > F.lit(threshold)) & ~F.isnan(F.col(temp))


def tumbling_averages(readings: DataFrame, time_col: str = "publish_ts", seconds: int = 60) -> DataFrame:
    """Mean temp and count per epoch-aligned tumbling window on ``time_col``; empty windows give no row."""
    start = floor_time(F.col(time_col), seconds)
    return (
        readings.groupBy(start.alias("window_start"))
        .agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings"))
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"),
            "avg_temp",
            "readings",
        )
    )


def overall_temperature(readings: DataFrame) -> DataFrame:
    """One row: mean temp and count over everything, (0.0, 0) when there is nothing."""
    return readings.agg(
        F.coalesce(F.avg("temp"), F.lit(0.0)).alias("avg_temp"),
        F.count(F.lit(1)).alias("readings"),
    )


def sensor_window_averages(readings: DataFrame, seconds: int = 60) -> DataFrame:
    start = floor_time(F.col("event_ts"), seconds)
    return readings.groupBy("sensor", start.alias("window_start")).agg(
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.count(F.lit(1)).alias("readings"),
    )


def sliding_averages(
    readings: DataFrame, time_col: str = "publish_ts", length: int = 300, slide: int = 60
) -> DataFrame:
    """Windows [s, s + length) for every s on the slide grid.

    Readings are first reduced to (sum, count) per slide step, then each step
    is fanned out to the length/slide windows that cover it, so the fan-out
    happens after the reduction instead of on every reading.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    k = length // slide
    steps = readings.groupBy(floor_time(F.col(time_col), slide).alias("step")).agg(
        F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n")
    )
    fanned = steps.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: F.col("step") - F.make_dt_interval(secs=i * slide),
            )
        ).alias("window_start"),
        "s",
        "n",
    )
    return fanned.groupBy("window_start").agg(
        (F.sum("s") / F.sum("n")).alias("avg_temp"), F.sum("n").alias("readings")
    ).select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(length))).alias("window_end"),
        "avg_temp",
        "readings",
    )


def hourly_sensor_rollup(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor", utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("temp_avg"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("humidity").alias("humidity_avg"),
        F.max("co").alias("co_max"),
        F.max("smoke").alias("smoke_max"),
        F.count(F.when(F.col("motion"), 1)).alias("motion_readings"),
    )


def sensor_day_rollup(readings: DataFrame) -> DataFrame:
    """Per (day, sensor), per day and overall, in one ROLLUP aggregation."""
    rolled = (
        readings.select(utc_day(F.col("event_ts")).alias("day"), "sensor", "temp")
        .rollup("day", "sensor")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(is_hot(), 1)).alias("hot_readings"),
            F.avg("temp").alias("avg_temp"),
        )
    )
    level = F.when(F.col("_g") == 0, "sensor_day").when(F.col("_g") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "sensor", "readings", "hot_readings", "avg_temp")


def top_hot_sensors(readings: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k sensors with most hot readings (ties by sensor text)."""
    counts = (
        readings.where(is_hot())
        .groupBy(utc_day(F.col("event_ts")).alias("day"), "sensor")
        .agg(F.count(F.lit(1)).alias("hot_readings"))
    )
    w = Window.partitionBy("day").orderBy(F.col("hot_readings").desc(), F.col("sensor").asc())
    return (
        counts.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("day", F.col("place").cast("int").alias("place"), "sensor", "hot_readings")
    )


def lag_ms(publish_ts: str = "publish_ts", timestamp: str = "timestamp"):
    """Publish time (epoch ms with microsecond fraction) minus payload time."""
    return F.unix_micros(F.col(publish_ts)) / F.lit(1000.0) - F.col(timestamp)


def delivery_lag(readings: DataFrame, late_ms: float = 300_000.0) -> DataFrame:
    lag = lag_ms()
    return readings.select("sensor", lag.alias("lag")).groupBy("sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("lag").alias("avg_lag_ms"),
        F.min("lag").alias("min_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        F.count(F.when(F.col("lag") > late_ms, 1)).alias("late_readings"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead_readings"),
    )


def sensor_inventory(readings_with_key: DataFrame) -> DataFrame:
    mismatch = F.col("ordering_key").isNotNull() & (F.col("ordering_key") != F.col("sensor"))
    return readings_with_key.groupBy("sensor").agg(
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.min("publish_ts").alias("first_publish_ts"),
        F.max("publish_ts").alias("last_publish_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(mismatch, 1)).alias("key_mismatches"),
    )


def telemetry_quality_report(checked_messages: DataFrame) -> DataFrame:
    """Per ordering key (nulls together): deliveries, messages, repeats, invalid, mismatched.

    Two aggregations instead of a COUNT(DISTINCT): first per (key, message),
    then per key, both with partial aggregation.
    """
    valid = F.col("error").isNull()
    mismatch = valid & F.col("ordering_key").isNotNull() & (F.col("sensor") != F.col("ordering_key"))
    per_message = checked_messages.groupBy("ordering_key", "message_id").agg(
        F.count(F.lit(1)).alias("d"),
        F.count(F.when(~valid, 1)).alias("bad"),
        F.count(F.when(mismatch, 1)).alias("mm"),
    )
    return per_message.groupBy("ordering_key").agg(
        F.sum("d").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("d") - F.count(F.lit(1))).alias("repeats"),
        F.sum("bad").alias("invalid"),
        F.sum("mm").alias("mismatched"),
    )


def latest_sensor_state(readings: DataFrame) -> DataFrame:
    """Per sensor the newest reading by (timestamp, publish_ts, message_id); arrival order is irrelevant."""
    order = F.struct("timestamp", "publish_ts", "message_id")
    best = F.max_by(F.struct("message_id", "event_ts", "publish_ts", "temp", "humidity", "light", "motion"), order)
    return readings.groupBy("sensor").agg(best.alias("r")).select("sensor", "r.*")


def sensor_zscore_anomalies(readings: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population standard deviations from their sensor's mean.

    Per-sensor statistics come from one partial aggregation (one row per
    sensor).  Adaptive execution broadcasts them once their measured size is
    below the broadcast threshold, so the readings are not shuffled by sensor
    and the hot sensor is never gathered into one task; above it, the
    sort-merge join's skewed partitions are split.
    """
    stats = readings.groupBy("sensor").agg(
        F.avg("temp").alias("mean_temp"), F.stddev_pop("temp").alias("std_temp")
    ).where(F.col("std_temp") > 0)
    joined = readings.select("message_id", "sensor", "event_ts", "temp").join(stats, "sensor")
    zc = (F.col("temp") - F.col("mean_temp")) / F.col("std_temp")
    return joined.where(F.abs(F.col("temp") - F.col("mean_temp")) > F.lit(z) * F.col("std_temp")).select(
        "message_id", "sensor", "event_ts", "temp", "mean_temp", "std_temp", zc.alias("z")
    )


def above_window_average(readings: DataFrame, seconds: int = 60) -> DataFrame:
    """Each hot reading beside the mean temp of its publish-time window (all sensors)."""
    windows = tumbling_averages(readings, "publish_ts", seconds).select(
        "window_start", F.col("avg_temp").alias("window_avg")
    )
    hot = readings.where(is_hot()).select(
        "message_id", "sensor", "event_ts", "temp",
        floor_time(F.col("publish_ts"), seconds).alias("window_start"),
    )
    return hot.join(windows, "window_start").select(
        "message_id", "sensor", "event_ts", "temp", "window_start", "window_avg"
    )


def approx_distinct_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per publish hour: exact reading count and a HyperLogLog++ estimate of distinct sensors."""
    return readings.groupBy(utc_hour(F.col("publish_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor", rsd).alias("sensors"),
    )


def approx_lag_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor p50/p90/p99 publish lag with rank error at most 1/accuracy."""
    q = F.percentile_approx(lag_ms(), [0.5, 0.9, 0.99], accuracy)
    return readings.groupBy("sensor").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "sensor", "readings",
        F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p90_lag_ms"), F.col("q")[2].alias("p99_lag_ms"),
    )


def approx_temp_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and UTC day p05/p50/p95 temp with rank error at most 1/accuracy."""
    q = F.percentile_approx("temp", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.groupBy("sensor", utc_day(F.col("event_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "sensor", "day", "readings",
            F.col("q")[0].alias("p05_temp"), F.col("q")[1].alias("p50_temp"), F.col("q")[2].alias("p95_temp"),
        )
    )


def stamp_processing_time(readings: DataFrame, clock=None) -> DataFrame:
    """Rename the payload time to event_timestamp and add the processing clock as UTC text.

    ``clock`` is a Column holding one instant for the whole run; by default the
    query's current timestamp.
    """
    clock = F.current_timestamp() if clock is None else clock
    text = F.date_format(F.from_utc_timestamp(clock, "UTC"), "yyyy-MM-dd HH:mm:ss")
    return readings.select(
        "message_id", "sensor", F.col("timestamp").alias("event_timestamp"),
        "co", "humidity", "light", "lpg", "motion", "smoke", "temp",
        text.alias("processing_timestamp"),
    )


def labelled_window_averages(readings: DataFrame, seconds: int = 60) -> DataFrame:
    """Window records as the monitor emits them: avg, timestamp (window start as UTC text), count."""
    from quarry.functions.timecols import window_label

    w = tumbling_averages(readings, "publish_ts", seconds)
    return w.select(F.col("avg_temp").alias("avg"), window_label(F.col("window_start")).alias("timestamp"),
                    F.col("readings").alias("count"))


def reject_reasons_by_hour(checked_messages: DataFrame) -> DataFrame:
    """Per UTC publish hour and failed rule: rejected deliveries and distinct message ids among them."""
    bad = checked_messages.where(F.col("error").isNotNull())
    per_message = bad.groupBy(utc_hour(F.col("publish_ts")).alias("hour"), F.col("error").alias("reason"),
                              "message_id").agg(F.count(F.lit(1)).alias("d"))
    return per_message.groupBy("hour", "reason").agg(
        F.sum("d").alias("deliveries"), F.count(F.lit(1)).alias("messages")
    )
