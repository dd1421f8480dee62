"""Broker messages -> typed readings: strict decoding, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.payload import decode_payload, has_finite_measures, is_reading, payload_error
from quarry.functions.timecols import event_time

READING_VALUE_COLUMNS = ["sensor", "timestamp", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]


def _parse(messages: DataFrame, payload: str) -> DataFrame:
    """The messages with the payload as text (``_text``), parsed to a VARIANT (``_v``) and decoded (``_r``).

    What is parsed and decoded is exploded from a list of one.  Otherwise Spark
    would move a filter on what is read from it below that step, and write the
    step out again for each of its uses.
    """
    text = F.col(payload).cast("string")
    parsed = messages.select("*", text.alias("_text"), F.explode(F.array(F.try_parse_json(text))).alias("_v"))
    return parsed.select("*", F.explode(F.array(decode_payload(F.col(payload), F.col("_v")))).alias("_r"))


def _decoded(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """These columns and the reading columns.  ``event_ts`` is null when the timestamp lies outside the years 1 to 9999."""
    return parsed.select(*columns, *[F.col("_r")[c].alias(c) for c in READING_VALUE_COLUMNS], event_time("_r.timestamp").alias("event_ts"))


def check_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Every delivery with ``error`` (null when valid) and the decoded reading columns."""
    error = payload_error(F.col(payload), F.col("_text"), F.col("_v"), F.col("_r")).alias("error")
    return _decoded(_parse(messages, payload), *messages.columns, error)


def valid_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """The deliveries that :func:`check_messages` finds no error in, with the decoded reading columns.

    It does not find out what is wrong with the others, which takes most of the code of a check.
    """
    valid = is_reading(F.col("_text"), F.col("_v")) & has_finite_measures(F.col("_r"))
    return _decoded(_parse(messages, payload).where(valid), *messages.columns)


def decode_readings(messages: DataFrame) -> DataFrame:
    """One row per valid delivery (redeliveries included), typed; invalid deliveries are left out."""
    return valid_messages(messages).select(
        "delivery_seq", "message_id", "publish_ts", "sensor", "timestamp", "event_ts",
        "co", "humidity", "light", "lpg", "motion", "smoke", "temp",
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine: every delivery whose payload is not a valid reading, with the failed rule."""
    checked = check_messages(messages)
    return checked.where(F.col("error").isNotNull()).select(
        "delivery_seq", "message_id", "publish_ts", "ordering_key", F.col("error").alias("reason")
    )


def dedupe_readings(messages: DataFrame, keep_ordering_key: bool = False) -> DataFrame:
    """One reading per message id with a valid payload.

    Repeated deliveries of a message are byte-identical, so the earliest one
    gives the content; first_seq is its delivery_seq and deliveries the count.
    Repeats go first and payloads are decoded after that shuffle on message_id:
    each message is decoded once, by as many tasks as there are cores even when
    the input is a single file.
    """
    per_message = Window.partitionBy("message_id")
    marked = messages.select("message_id", "delivery_seq", "publish_ts", "payload", *(["ordering_key"] if keep_ordering_key else [])).withColumn(
        "first_seq", F.min("delivery_seq").over(per_message)).withColumn("deliveries", F.count(F.lit(1)).over(per_message))
    return valid_messages(marked.where(F.col("delivery_seq") == F.col("first_seq"))).select("message_id", "first_seq", "deliveries", *_content(keep_ordering_key))


def _content(keep_ordering_key: bool) -> list[str]:
    return ["publish_ts", "sensor", "timestamp", "event_ts", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"] + (
        ["ordering_key"] if keep_ordering_key else [])


def dedupe_checked(checked: DataFrame, keep_ordering_key: bool = False) -> DataFrame:
    """:func:`dedupe_readings` on messages already passed through :func:`check_messages`."""
    per_message = Window.partitionBy("message_id")
    marked = checked.where(F.col("error").isNull()).withColumn("first_seq", F.min("delivery_seq").over(per_message)).withColumn(
        "deliveries", F.count(F.lit(1)).over(per_message))
    return marked.where(F.col("delivery_seq") == F.col("first_seq")).select(
        "message_id", "first_seq", "deliveries", *_content(keep_ordering_key))
