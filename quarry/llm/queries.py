"""Runnable queries over the text tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, conversations, exact_dedup, kneser_ney, main_text, merkle, near_dedup, pieces, ppm, repeats, secrets, source_mix
from quarry.session import cut_lineage
from quarry.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents"), exact_dedup.new_index(spark))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 in turn takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")).drop("row_no")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return secrets.secret_report(secrets.scan_secrets(read_table(spark, data_dir, "documents")))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line statistics of each document, and whether the quality rules keep it."""
    return kneser_ney.check_quality(read_table(spark, data_dir, "documents")).drop("row_no")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document by a byte-context model and by word frequency."""
    return ppm.score_texts(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).drop("row_no", "group")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the others."""
    cut = repeats.cut_repeated_words(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat an earlier passage, and a digest of the others."""
    cut = repeats.cut_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens in the vocabulary of the folder that TOKENIZER_DIR names, and a digest of their bytes."""
    tokens = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle tree over all documents, and whether each one, some of them tampered with, still leads to its root."""
    rows = merkle.manifest(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", " \n", ""), 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of each conversation after damage, the cheapest edits that repair it, and a digest of the result."""
    rows = conversations.damage(read_table(spark, data_dir, "conversations"))
    plans = cut_lineage(conversations.plan_repairs(rows))
    digests = conversations.conversation_digests(conversations.apply_repairs(rows, plans)).withColumnRenamed("conv_id", "_conv")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return joined.select(*plans.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
