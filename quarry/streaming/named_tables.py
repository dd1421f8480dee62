"""Append a stream to catalog tables, which may already hold rows from elsewhere.

Spark's own file sink keeps a list of the files that it wrote, and readers of
the folder then see no others: rows that a batch job put there would vanish.
Here each micro-batch is written beside the table and its files are then moved
in.  A file's name and content follow from stream, batch and row keys alone, so
when a batch is run again after a failure, the files that had arrived are left
as they are and only the missing ones are added.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from quarry.session import move_into, remove_own_folder
from quarry.sources.tables import create_table, table_location

#: Files that the rows of a micro-batch are dealt to.  It must not change while a batch may be run again.
FILES_PER_BATCH = 8


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to the stream of this checkpoint; it outlives restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def append_batch(batch: DataFrame, table: str, keys: list[str], name: str) -> None:
    """Add the rows to the table once, however often this is called with the same ``name`` and rows; ``keys`` place a row in a file."""
    spark = batch.sparkSession
    location = table_location(spark, table)
    staged = f"{location}/_arriving-{uuid.uuid4().hex}"
    batch.repartition(FILES_PER_BATCH, *keys).write.parquet(staged)
    move_into(spark, staged, location, lambda file: f"{name}-{file.split('-')[1]}.parquet" if file.startswith("part-") else None)
    remove_own_folder(spark, staged)
    spark.catalog.refreshTable(table)


def append_to_table(rows: DataFrame, table: str, checkpoint: str, keys: list[str]) -> DataStreamWriter:
    """Writer that appends a stream to the Parquet table of this name; a missing table is created with the stream's columns."""
    create_table(rows.sparkSession, table, T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]))

    def add(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, keys, f"{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}")

    return rows.writeStream.foreachBatch(add).outputMode("append").option("checkpointLocation", checkpoint)
