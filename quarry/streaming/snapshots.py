"""Keyed tables maintained from micro-batches: one immutable snapshot per batch id.

``foreachBatch`` may run a batch again after a failure; writing snapshot N
again from snapshot N-1 gives the same rows, so every merge is idempotent.
A small progress table lists committed batch ids; readers take the latest.
Snapshots written by this process that are older than the last two it
committed are removed, so storage stays bounded while a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import remove_own_folder


class BatchSnapshots:
    KEEP = 2

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/snapshots/batch={batch_id}"

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        try:
            progress = spark.read.parquet(f"{self.path}/progress")
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise
        if before is not None:
            progress = progress.where(F.col("batch") < F.lit(before))
        return progress.agg(F.max("batch")).first()[0]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (below ``before`` when given), or None."""
        b = self.latest_id(spark, before)
        return None if b is None else spark.read.parquet(self._version(b))

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._version(batch_id))
        spark = df.sparkSession
        spark.createDataFrame([(int(batch_id),)], "batch long").write.mode("append").parquet(f"{self.path}/progress")
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > self.KEEP:
            remove_own_folder(spark, self._version(self._written.pop(0)))


def upsert(current: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changes`` replace rows of ``current`` with the same keys; other rows stay."""
    if current is None:
        return changes
    return current.join(changes.select(*keys), keys, "left_anti").unionByName(changes)
