"""Avro extracts: written under a declared schema, read back with the schema they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's built-in Avro file format.  The short name ``avro`` needs the
# spark-avro package registered; the class name works wherever its classes
# are on the classpath.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _format(spark: SparkSession) -> str:
    for fmt in AVRO_FORMATS:
        try:
            spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                fmt, spark._jsparkSession.sessionState().conf()
            )
            return fmt
        except Exception:
            continue
    raise RuntimeError("no Avro data source is available in this Spark installation")


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as an Avro extract at ``path``; ``overwrite`` replaces the previous extract."""
    w = df.write.mode(mode).format(_format(df.sparkSession))
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    w.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro extract using the schema embedded in its files."""
    return spark.read.format(_format(spark)).load(path)
