"""Checkpoints: what they leave on disk, and the batches that Python functions get."""

import time
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from quarry.session import BATCH_ROWS, SHUFFLE_CLEANUP, cut_lineage


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*")}


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    grouped = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    stored = cut_lineage(grouped)
    until = time.time() + 10
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert stored.count() == 10 and len(grouped.collect()) == 10  # the frame itself can still be run


def test_a_checkpoint_bounds_batches_and_restores_the_settings(spark):
    def lengths(parts):
        for part in parts:
            yield pd.DataFrame({"n": [len(part)]})

    before = [spark.conf.get(name) for name in (BATCH_ROWS, SHUFFLE_CLEANUP)]
    sizes = cut_lineage(spark.range(0, 100, 1, 1).mapInPandas(lengths, "n long"), 7)
    assert sizes.agg(F.max("n"), F.sum("n")).first() == (7, 100)
    assert [spark.conf.get(name) for name in (BATCH_ROWS, SHUFFLE_CLEANUP)] == before
