"""Which fields and JSON types the API really sends, against the declared record."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.json_text import json_type
from quarry.schemas import CHARACTER
from quarry.session import cut_lineage


def declared_paths(kind: T.DataType, path: str = "") -> Iterator[str]:
    """Path of every value that a record of this type may hold, itself included."""
    yield path
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from declared_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from declared_paths(kind.elementType, f"{path}[]")


def schema_drift(records: DataFrame, schema: T.StructType = CHARACTER) -> DataFrame:
    """How many ``records`` (run_id, page, pos, element) of each run hold a value of each path and JSON type.

    Objects and arrays are opened level by level until none is left, so the
    number of rounds is the depth of the deepest record.  A path is made of the
    keys that lead to the value, with dots between them and [] for an element
    of an array; the record itself has the empty path.
    """
    spark = records.sparkSession
    names = ["run_id", "page", "pos", "path", "json_type"]
    level = records.select("run_id", "page", "pos", F.lit("").alias("path"), json_type(F.col("element")).alias("json_type"), F.col("element").alias("value"))
    found = []
    while True:
        level = cut_lineage(level)
        found.append(level.select(*names).distinct())
        opened = level.where(F.col("json_type").isin("object", "array"))
        if opened.isEmpty():
            break
        parts = opened.select("run_id", "page", "pos", F.col("path").alias("above"), F.col("value").alias("whole")).alias("o").lateralJoin(
            spark.tvf.variant_explode(F.col("o.whole").outer()).select("key", F.col("value")))
        between = "." if len(found) > 1 else ""
        below = F.concat(F.col("above"), F.coalesce(F.concat(F.lit(between), "key"), F.lit("[]")))
        level = parts.select("run_id", "page", "pos", below.alias("path"), json_type(F.col("value")).alias("json_type"), "value")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.distinct().groupBy("run_id", "path", "json_type").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "declared", F.col("path").isin(*declared_paths(schema)))
