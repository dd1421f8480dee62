"""Streaming sources: the broker message log and folders of encoded reading messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.schemas import MESSAGE

ENCODED_MESSAGE = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("payload", T.BinaryType(), True),
])


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Broker messages (delivery_seq, message_id, publish_ts, ordering_key, payload) as a stream.

    Here a folder of Parquet files stands in for the topic; on a cluster the
    same operators take Kafka's (value, timestamp) renamed to (payload, publish_ts).
    """
    r = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(path)


def read_encoded_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Encoded reading messages (source_file, line_no, payload) as a stream."""
    r = spark.readStream.schema(ENCODED_MESSAGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def from_kafka(records: DataFrame, message_id_header: str = "message_id") -> DataFrame:
    """Kafka records (key, value, topic, partition, offset, timestamp, headers) -> the message schema.

    payload is the value, publish_ts the broker timestamp, ordering_key the
    key, message_id the 8-byte big-endian header ``message_id_header`` (else
    a hash of topic, partition and offset), delivery_seq the offset scaled
    by partition so it increases with arrival within a partition.  Needs
    Spark's Kafka source on the classpath (``spark.readStream.format("kafka")``).
    """
    from pyspark.sql import functions as F

    header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(message_id_header))
    from_header = F.conv(F.hex(F.try_element_at(header, F.lit(1))["value"]), 16, 10).cast("long")
    fallback = F.xxhash64("topic", "partition", "offset")
    return records.select(
        (F.col("offset") * F.lit(1 << 10) + F.col("partition")).alias("delivery_seq"),
        F.coalesce(from_header, fallback).alias("message_id"),
        F.col("timestamp").alias("publish_ts"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").alias("payload"),
    )
