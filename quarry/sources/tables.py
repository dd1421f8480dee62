"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table folder.  ``overwrite`` replaces the whole table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet folder at ``path`` queryable as catalog table ``name`` (created if missing)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create the Parquet catalog table ``name`` (``database.table`` or ``table``) and its database where they are missing."""
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the files of an unpartitioned Parquet catalog table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name").isin("Provider", "Location", "# Partition Information"))
    facts = {row["col_name"]: row["data_type"] for row in described.collect()}
    if facts.get("Provider", "").lower() != "parquet" or "# Partition Information" in facts:
        raise ValueError(f"{name} is not an unpartitioned Parquet table")
    return facts["Location"].rstrip("/")


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table ``name`` with all files that it has by now, those that streams have added included."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_named_table(df: DataFrame, name: str) -> None:
    """Make the rows of ``df`` the only content of catalog table ``name``, created if missing."""
    create_table(df.sparkSession, name, df.schema)
    df.write.insertInto(name, overwrite=True)
