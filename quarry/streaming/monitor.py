"""The streaming telemetry monitor.

One decoded message stream feeds three checkpointed queries:

* raw:        readings hotter than the threshold, appended to the raw table
              (late readings included; repeated deliveries dropped with state
              bounded by a publish-time watermark);
* aggregate:  mean temp and count per tumbling window over all readings,
              appended once per window when the watermark closes it;
* quarantine: deliveries whose payload is not a valid reading.

Each query has its own checkpoint, so a restart resumes every output without
writing a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.operators.messages import check_messages, valid_messages
from quarry.operators.telemetry import is_hot
from quarry.schemas import RAW_TABLE_FIELDS
from quarry.streaming.named_tables import append_to_table


@dataclass(frozen=True)
class MonitorConfig:
    window_seconds: int = 60
    delay_seconds: int = 60
    dedupe_seconds: int = 900
    threshold: float = 26.0
    time_col: str = "publish_ts"
    dedupe: bool = True


@dataclass(frozen=True)
class MonitorPaths:
    """Folders of the outputs.  With ``named``, raw and agg are names of catalog tables instead, which keep the rows that they hold."""

    raw: str
    agg: str
    quarantine: str
    checkpoints: str
    named: bool = False


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Valid readings of a message stream, with event_ts from the payload time."""
    return valid_messages(stream)


def _append(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def hot_readings_writer(stream: DataFrame, paths: MonitorPaths, cfg: MonitorConfig = MonitorConfig()) -> DataStreamWriter:
    r = decoded_stream(stream)
    if cfg.dedupe:
        r = r.withWatermark("publish_ts", f"{cfg.dedupe_seconds} seconds").dropDuplicatesWithinWatermark(["message_id"])
    rows = r.where(is_hot("temp", cfg.threshold)).select(
        *[F.col("event_ts").alias(c) if c == "timestamp" else F.col(c) for c in RAW_TABLE_FIELDS]
    )
    if paths.named:
        return append_to_table(rows, paths.raw, f"{paths.checkpoints}/raw", RAW_TABLE_FIELDS)
    return _append(rows, paths.raw, f"{paths.checkpoints}/raw")


def window_writer(stream: DataFrame, paths: MonitorPaths, cfg: MonitorConfig = MonitorConfig()) -> DataStreamWriter:
    r = decoded_stream(stream).withWatermark(cfg.time_col, f"{cfg.delay_seconds} seconds")
    if cfg.dedupe:
        r = r.dropDuplicatesWithinWatermark(["message_id"])
    agg = r.groupBy(F.window(cfg.time_col, f"{cfg.window_seconds} seconds").alias("w")).agg(
        F.avg("temp").alias("avg"), F.count(F.lit(1)).alias("count")
    ).select(F.col("w.start").alias("timestamp"), "avg", "count")
    if paths.named:
        return append_to_table(agg, paths.agg, f"{paths.checkpoints}/agg", ["timestamp"])
    return _append(agg, paths.agg, f"{paths.checkpoints}/agg")


def quarantine_writer(stream: DataFrame, paths: MonitorPaths) -> DataStreamWriter:
    keep = [c for c in ["delivery_seq", "message_id", "publish_ts", "ordering_key", "source_file", "line_no", "payload"]
            if c in stream.columns]
    bad = check_messages(stream).where(F.col("error").isNotNull()).select(*keep, F.col("error").alias("reason"))
    return _append(bad, paths.quarantine, f"{paths.checkpoints}/quarantine")


def start_monitor(stream: DataFrame, paths: MonitorPaths, cfg: MonitorConfig = MonitorConfig(),
                  available_now: bool = False, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the three monitor queries on one stream (each reads and decodes it)."""
    queries = []
    for w in (hot_readings_writer(stream, paths, cfg), window_writer(stream, paths, cfg),
              quarantine_writer(stream, paths)):
        if available_now:
            w = w.trigger(availableNow=True)
        elif processing_time:
            w = w.trigger(processingTime=processing_time)
        queries.append(w.start())
    return queries


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
