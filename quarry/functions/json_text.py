"""JSON texts whose values may nest: parsed whole, with every value's type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let a key occur twice in an object, its last value counting, instead of refusing the whole text.

    Reading payloads are checked for repeated keys on their own, so this
    session setting changes nothing for them.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def sole_json_value(text: Column) -> Column:
    """The text as a VARIANT, or null unless it holds exactly one JSON value."""
    # The parser stops after the first value.  What follows it must close a list and an object alike, so nothing can follow.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit("}")))
    alone = wrapped.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (F.when(schema.startswith("OBJECT<"), "object").when(schema.startswith("ARRAY<"), "array").when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").when(schema.isNotNull(), "number"))
