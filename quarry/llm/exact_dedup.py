"""Exact de-duplication against a persistent digest index.

The index is a table with one record per distinct text, bucketed and sorted by
digest.  A new batch is reduced to its distinct digests, joined with the index
by sort-merge (the index is not shuffled), and what the index lacks is appended.
Each record names the batch that brought it, so a batch whose result was lost
after that can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import ascii_lower, numbered_rows, whole_text
from quarry.session import cut_lineage, new_work_dir


class DigestIndex:
    """Catalog table ``name`` at ``path`` with the digest of every text seen, the doc_id that was kept for it, and its batch."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, digests: DataFrame, batch: str) -> None:
        """Add the records whose digest the index lacks.  A repeated call with the same records adds nothing."""
        new = digests.hint("merge").join(self.read().hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "digest").write.format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").mode("append").option("path", self.path).saveAsTable(self.name))
        self.spark.catalog.refreshTable(self.name)


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a fresh folder of the shared work area."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "text-digests"), buckets)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and append the batch's new texts to ``index``.

    Texts are equal when identical after lower-casing A-Z; a null text equals
    the empty one.  Of equal texts within the batch the row with the largest
    doc_id stays (of rows that repeat doc_id and text, exactly one; a null
    doc_id ranks lowest).  A text that the index held before the batch stays
    nowhere in it, and keep_id names the earlier document.  Columns other than
    doc_id and text are not read.

    ``batch`` names the batch (by default a new name each time).  The index is
    extended before the caller has stored the result.  If that fails, run the
    same rows under the same name again: what the batch itself brought does not
    count as seen, so the result is the same.

    Returns doc_id, keep_id, group_size (rows of the batch with that text),
    kept, text_sha256; one row per row of ``docs``.
    """
    batch = batch or uuid.uuid4().hex
    digests = numbered_rows(docs, "doc_id", F.unhex(F.sha2(ascii_lower(whole_text()).cast("binary"), 256)).alias("digest"))
    rank = F.struct("doc_id", "row_no")
    groups = digests.groupBy("digest").agg(F.max(rank).alias("top"), F.count("*").alias("group_size"))
    known = index.read().where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
    groups = cut_lineage(groups.hint("merge").join(known.hint("merge"), "digest", "left").select(
        "digest", "group_size",
        F.when(F.col("known"), F.col("known_id")).otherwise(F.col("top.doc_id")).alias("keep_id"),
        F.when(F.col("known").isNull(), F.col("top.row_no")).alias("keep_row"),
    ))
    index.append(groups, batch)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; ``batch`` as for deduplicate.

    Rows that repeat doc_id and text of a kept row count as one document; the
    copy that stays is any of them.
    """
    kept = deduplicate(docs, index, batch).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    digest = F.sha2(ascii_lower(whole_text()).cast("binary"), 256)
    rows = docs.withColumn("_digest", digest).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi"
    )
    return rows.dropDuplicates(["_digest"]).drop("_digest")
