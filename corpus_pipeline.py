"""Prepare the documents table for training a language model, in five stages.

Each stage takes the documents that the one before kept; its result is written
as Parquet and read again, so a failure repeats one stage at most and no plan
grows long.  The shuffle files of a stage, which hold whole texts, are deleted
when it ends, so that they don't fill the disks of the next.  The last stage returns the encoded documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, kneser_ney, near_dedup, pieces, source_mix
from quarry.llm.columns import free_name, rows_of_files
from quarry.session import drop_shuffles_early, new_work_dir
from quarry.sources.tables import read_table


def _rows(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the given numbers (column row_no, from rows_of_files), as often as given."""
    name = free_name(docs, "_row")
    return rows_of_files(docs, "*", name=name).join(numbers.select(F.col("row_no").alias(name)), name).drop(name)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    drop_shuffles_early(spark)
    return _rows(docs, kneser_ney.check_quality(docs).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    drop_shuffles_early(spark)
    return exact_dedup.drop_exact_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingle sets are linked by a similarity of 0.8 or more, and all without words."""
    drop_shuffles_early(spark)
    return _rows(docs, near_dedup.keep_one(near_dedup.near_duplicates(docs, width=5, percent=80)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    drop_shuffles_early(spark)
    return _rows(docs, source_mix.whole_copies(source_mix.mix_sources(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
