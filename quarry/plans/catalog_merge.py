"""Upsert landed extract runs, in run order, into one current character table keyed by id.

Each applied run writes a full snapshot of the table (``snapshots/run_id=R``)
and then appends R to a small progress table.  A restart reads the progress
table, resumes from the snapshot of the last applied run and applies only the
later runs; re-applying a run rewrites its snapshot with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.catalog import RECORD_FIELDS, dedupe_landing_records

_TABLE_COLUMNS = ["id", "run_id"] + [c for c in RECORD_FIELDS if c != "id"]


def _last_applied(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """The greatest applied run (below ``before`` when given), from the progress table."""
    try:
        progress = spark.read.parquet(f"{target}/progress")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    if before is not None:
        progress = progress.where(F.col("run_id") < F.lit(before))
    return progress.agg(F.max("run_id")).first()[0]


def snapshot_path(target: str, run_id: int) -> str:
    return f"{target}/snapshots/run_id={run_id}"


def apply_run(spark: SparkSession, landing: DataFrame, run_id: int, target: str) -> DataFrame:
    """Merge one run into the table: replace records of ids it holds, insert new ids, keep the rest.

    The base is the snapshot of the last run applied before this one, so a run
    applied twice gives the same snapshot and no job reads the folder it writes.
    """
    base_run = _last_applied(spark, target, before=run_id)
    current = None if base_run is None else spark.read.parquet(snapshot_path(target, base_run))
    batch = dedupe_landing_records(landing.where(F.col("run_id") == F.lit(run_id))).select(*_TABLE_COLUMNS)
    merged = batch if current is None else current.join(batch.select("id"), "id", "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(snapshot_path(target, run_id))
    spark.createDataFrame([(int(run_id),)], "run_id bigint").write.mode("append").parquet(f"{target}/progress")
    return spark.read.parquet(snapshot_path(target, run_id))


def merge_character_updates(spark: SparkSession, landing: DataFrame, target: str,
                            until_run: int | None = None) -> DataFrame:
    """Apply every landed run after the last applied one (up to ``until_run``); returns the current table."""
    last = _last_applied(spark, target)
    pending = landing.select("run_id").distinct()
    if last is not None:
        pending = pending.where(F.col("run_id") > F.lit(last))
    if until_run is not None:
        pending = pending.where(F.col("run_id") <= F.lit(until_run))
    runs = sorted(r[0] for r in pending.collect())
    current = None if last is None else spark.read.parquet(snapshot_path(target, last))
    for r in runs:
        current = apply_run(spark, landing, r, target)
        last = r
    if current is None:
        raise ValueError("no landed runs to apply")
    return current.select(
        "id", "run_id", (F.col("run_id") == F.lit(last)).alias("in_latest_run"),
        *[c for c in RECORD_FIELDS if c != "id"],
    )
