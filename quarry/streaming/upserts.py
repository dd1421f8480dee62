"""Streaming jobs that keep keyed tables up to date from each micro-batch.

* unique messages: exact first delivery per message id (smallest delivery_seq),
  with a de-duplication state table bounded by publish time;
* window upsert: running mean and count per event-time window in Spark's
  aggregation state, late readings revising their old windows, repeated
  deliveries dropped by watermark-bounded de-duplication state;
* latest sensor state: Spark's keyed aggregation state keeps each sensor's
  newest reading; every micro-batch merges the changed sensors into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.timecols import floor_time
from quarry.streaming.monitor import decoded_stream
from quarry.streaming.snapshots import BatchSnapshots, upsert

_UNIQUE_COLUMNS = ["message_id", "first_seq", "publish_ts", "sensor", "timestamp", "event_ts", "temp"]


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, update: bool = False) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if update:
        w = w.outputMode("update")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def new_unique_readings(batch: DataFrame, batch_id: int, seen: BatchSnapshots, horizon_seconds: int) -> DataFrame:
    """The batch's first deliveries of message ids not seen before; records them in the state table.

    The state keeps (message_id, publish_ts) for publish_ts within
    ``horizon_seconds`` of the largest publish_ts seen, so it stays bounded.
    """
    spark = batch.sparkSession
    firsts = batch.groupBy("message_id").agg(
        F.min_by(F.struct(F.col("delivery_seq").alias("first_seq"), "publish_ts", "sensor", "timestamp",
                          "event_ts", "temp"), F.col("delivery_seq")).alias("r")
    ).select("message_id", "r.*")
    before = seen.read(spark, before=batch_id)
    new = firsts if before is None else firsts.join(before.select("message_id"), "message_id", "left_anti")
    new = new.persist()
    state = new.select("message_id", "publish_ts")
    if before is not None:
        state = before.unionByName(state)
    hi = state.agg(F.max("publish_ts")).first()[0]
    if hi is not None:
        state = state.where(F.col("publish_ts") >= F.lit(hi) - F.make_dt_interval(secs=F.lit(horizon_seconds)))
    seen.commit(state, batch_id)
    return new


def start_unique_messages(stream: DataFrame, table: str, state: str, checkpoint: str,
                          horizon_seconds: int = 900, available_now: bool = False) -> StreamingQuery:
    """Append each message id's first delivery to ``table`` (one folder per micro-batch, idempotent)."""
    seen = BatchSnapshots(state)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = new_unique_readings(batch, batch_id, seen, horizon_seconds)
        new.select(*_UNIQUE_COLUMNS).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        new.unpersist()

    return _start(decoded_stream(stream), process, checkpoint, available_now)


def read_unique_messages(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*_UNIQUE_COLUMNS)


def start_window_upsert(stream: DataFrame, table: str, checkpoint: str, seconds: int = 60,
                        time_col: str = "event_ts", horizon_seconds: int = 900, dedupe: bool = True,
                        available_now: bool = False) -> StreamingQuery:
    """Keep (window_start, sum, count) per window in ``table``; late readings revise their window.

    Repeated deliveries are dropped by Spark's de-duplication state, bounded
    by a publish-time watermark of ``horizon_seconds``; the running sum and
    count per window live in the aggregation state (windows are never closed,
    so nothing is dropped for lateness).  Each micro-batch emits the windows
    it changed, with their running totals, and upserts them into the table.
    """
    rows = decoded_stream(stream)
    if dedupe:
        rows = rows.withWatermark("publish_ts", f"{horizon_seconds} seconds").dropDuplicatesWithinWatermark(
            ["message_id"])
    totals = rows.groupBy(floor_time(F.col(time_col), seconds).alias("window_start")).agg(
        F.sum("temp").alias("s"), F.count(F.lit(1)).alias("n")
    )
    windows = BatchSnapshots(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        windows.commit(upsert(windows.read(batch.sparkSession, before=batch_id), batch, ["window_start"]), batch_id)

    return _start(totals, process, checkpoint, available_now, update=True)


def read_window_table(spark: SparkSession, table: str) -> DataFrame:
    snap = BatchSnapshots(table).read(spark)
    if snap is None:
        return spark.createDataFrame([], "window_start timestamp, avg_temp double, readings long")
    return snap.select("window_start", (F.col("s") / F.col("n")).alias("avg_temp"), F.col("n").alias("readings"))


_STATE_COLUMNS = ["sensor", "message_id", "event_ts", "publish_ts", "temp", "humidity", "light", "motion"]


def start_latest_sensor_state(stream: DataFrame, table: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Merge each sensor's newest reading (by timestamp, publish_ts, message_id) into ``table``."""
    snaps = BatchSnapshots(table)
    order = F.struct("timestamp", "publish_ts", "message_id")
    best = decoded_stream(stream).groupBy("sensor").agg(
        F.max_by(F.struct(*_STATE_COLUMNS[1:]), order).alias("r")
    ).select("sensor", "r.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        snaps.commit(upsert(snaps.read(batch.sparkSession, before=batch_id), batch, ["sensor"]), batch_id)

    return _start(best, process, checkpoint, available_now, update=True)


def read_latest_sensor_state(spark: SparkSession, table: str) -> DataFrame:
    return BatchSnapshots(table).read(spark).select(*_STATE_COLUMNS)


def start_sensor_windows(stream: DataFrame, table: str, checkpoint: str, seconds: int = 60, delay_seconds: int = 60,
                         available_now: bool = False) -> StreamingQuery:
    """Per sensor and publish-time window: mean temp and count, appended once when the window closes."""
    r = (decoded_stream(stream).withWatermark("publish_ts", f"{delay_seconds} seconds")
         .dropDuplicatesWithinWatermark(["message_id"]))
    agg = r.groupBy("sensor", F.window("publish_ts", f"{seconds} seconds").alias("w")).agg(
        F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings")
    ).select("sensor", F.col("w.start").alias("window_start"), "avg_temp", "readings")
    w = (agg.writeStream.format("parquet").outputMode("append").option("path", table)
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
