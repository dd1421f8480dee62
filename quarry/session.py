"""Session helpers shared by every job: UTC pinning, work folders, lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pin_utc(spark: SparkSession) -> None:
    """All stored times are UTC instants; render and parse them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, to a shared file system path.  In local mode,
    when it is unset, a private folder is created and
    registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def drop_shuffles_early(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of each query when it ends, not when the garbage collector finds them unused."""
    spark.conf.set(SHUFFLE_CLEANUP, "true")


@contextmanager
def _settings_of_a_step(spark: SparkSession, batch_rows: int | None) -> Iterator[None]:
    """Delete shuffle files when a query ends, and hand Python functions at most ``batch_rows`` rows at a time, if given."""
    before = {name: spark.conf.get(name) for name in (SHUFFLE_CLEANUP, BATCH_ROWS)}
    drop_shuffles_early(spark)
    if batch_rows:
        spark.conf.set(BATCH_ROWS, batch_rows)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def store(df: DataFrame, path: str, batch_rows: int | None = None) -> DataFrame:
    """The rows, written to a new folder as Parquet, which takes less room than the checkpoint of :func:`cut_lineage`."""
    spark = df.sparkSession
    with _settings_of_a_step(spark, batch_rows):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Reliable checkpoint (to the shared checkpoint dir) to cut long lineages.

    Nothing reads the shuffle files behind a checkpoint again, so they go as soon as it is written.
    Python functions in ``df`` get at most ``batch_rows`` rows at a time, if given: long texts fill memory in larger batches.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _settings_of_a_step(spark, batch_rows):
        return df.select("*").checkpoint(eager=True)  # a frame keeps the clean-up setting that it was made under


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (through Hadoop's FileSystem API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def move_into(spark: SparkSession, source: str, target: str, new_name: Callable[[str], str | None]) -> None:
    """Move the files of one folder into another under new names (None: leave it there).  A file that exists already is left alone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(path(source)):
        name = new_name(status.getPath().getName())
        if name and not files.exists(path(target, name)) and not files.rename(status.getPath(), path(target, name)):
            raise OSError(f"{status.getPath()} could not be moved to {target}/{name}")
