"""Quarantine of broker messages: what is refused, why, and what can still be repaired."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json_text import accept_repeated_keys
from quarry.functions.payload import reject_code, repair_payload
from quarry.functions.timecols import utc_hour
from quarry.operators.messages import READING_VALUE_COLUMNS, check_messages
from quarry.session import cut_lineage
from quarry.streaming.snapshots import BatchSnapshots


@dataclass(frozen=True)
class QuarantinePaths:
    """Both tables are kept as snapshots: a run writes the next one, and readers take the last that is complete."""

    waiting: str
    repaired: str


def fill_quarantine(messages: DataFrame, out: QuarantinePaths) -> None:
    """Put each message whose payload is not a valid reading into an empty quarantine once, as it was published."""
    rejected = check_messages(messages).where(F.col("error").isNotNull())
    once = rejected.groupBy("message_id").agg(F.min_by(F.struct("publish_ts", "payload"), "delivery_seq").alias("m"))
    BatchSnapshots(out.waiting).commit(once.select("message_id", "m.*"), 0)


def repair_quarantine(spark: SparkSession, out: QuarantinePaths) -> DataFrame:
    """Move the messages that :func:`repair_payload` can read to the table of repaired readings, which is returned.

    The others keep waiting.  Repaired readings are stored before the messages
    leave the quarantine, and one that is there already is not added again, so
    a run that was interrupted can be repeated.
    """
    accept_repeated_keys(spark)
    waiting, repaired = BatchSnapshots(out.waiting), BatchSnapshots(out.repaired)
    tried = cut_lineage(waiting.read(spark).withColumn("_r", repair_payload("payload")))
    new = tried.where(F.col("_r").isNotNull()).select("message_id", "publish_ts", *[F.col("_r")[c].alias(c) for c in READING_VALUE_COLUMNS])
    done = repaired.read(spark)
    if done is not None:
        new = done.unionByName(new.join(done.select("message_id"), "message_id", "left_anti"))
    step = waiting.latest_id(spark) + 1
    repaired.commit(new, step)
    waiting.commit(tried.where(F.col("_r").isNull()).drop("_r"), step)
    return repaired.read(spark)


def quarantine_report(rejects: DataFrame) -> DataFrame:
    """Quarantined deliveries per hour of publish time and reason code: hour, reason, rejects."""
    accept_repeated_keys(rejects.sparkSession)
    coded = rejects.select(utc_hour("publish_ts").alias("hour"), reject_code("payload").alias("reason"))
    return coded.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("rejects"))
