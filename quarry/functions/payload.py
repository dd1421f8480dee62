"""Reading payloads: strict decoding of broker JSON and encoding of readings.

A payload is valid when it is UTF-8 text holding exactly one flat JSON object
whose keys are the nine reading keys, each once, none null, with the declared
JSON types.  The check runs in three JVM-side steps:

1. a regular expression for the grammar of one flat JSON object of nine scalars,
   with nothing after it (rejects truncation, single quotes, NaN, comments);
2. ``try_parse_json`` into a VARIANT;
3. one pattern over ``schema_of_variant``, which lists the keys in sorted order
   with their JSON types, so key set, nulls and types are checked together.
   Nine pairs with nine different keys leave no room for a repeated one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cols import as_col
from quarry.functions.json_text import json_type, sole_json_value
from quarry.functions.number_text import decimal_text_to_double, truthy_flag
from quarry.schemas import FLAGS, MEASURES, READING_KEYS

_WS = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|true|false|null)"
_PAIR = rf"{_WS}{_STRING}{_WS}:{_WS}{_SCALAR}{_WS}"
# One JSON object of scalar values, white space around it, nothing else.
FLAT_OBJECT = rf"\A{_WS}\{{(?:{_PAIR}(?:,{_PAIR})*+|{_WS})\}}{_WS}\z"

_NINE_PAIRS = rf"\A{_WS}\{{{_PAIR}(?:,{_PAIR}){{{len(READING_KEYS) - 1}}}\}}{_WS}\z"

_NUM_TYPE = r"(?:BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))"
_KEY_TYPES = {
    "sensor": "STRING",
    "timestamp": "BIGINT",
    "light": "BOOLEAN",
    "motion": "BOOLEAN",
    **{m: _NUM_TYPE for m in MEASURES},
}
# schema_of_variant of a valid payload: the nine keys in sorted order with their types.
READING_SCHEMA_PATTERN = (
    r"\AOBJECT<" + ", ".join(f"{k}: {_KEY_TYPES[k]}" for k in sorted(READING_KEYS)) + r">\z"
)

_READING_TYPE = "struct<sensor: string, timestamp: bigint, " + ", ".join(
    f"{k}: {'boolean' if k in FLAGS else 'double'}" for k in ["co", "humidity", "light", "lpg", "motion", "smoke", "temp"]) + ">"


def _text(payload: Column) -> Column:
    return payload.cast("string")


def _variant(payload: Column) -> Column:
    return F.try_parse_json(_text(payload))


def is_reading(text: Column, v: Column) -> Column:
    """Whether a payload, given as text and as the VARIANT parsed from it, is one flat object with the nine keys and their types."""
    schema = F.schema_of_variant(v)
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(_NINE_PAIRS) & schema.rlike(READING_SCHEMA_PATTERN), F.lit(False))


def has_finite_measures(reading: Column) -> Column:
    """Whether every measure of a decoded reading fits into a double."""
    finite = F.lit(True)
    for k in MEASURES:
        finite = finite & (F.abs(reading[k]) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def payload_error(payload: str | Column, text: Column | None = None, v: Column | None = None, reading: Column | None = None) -> Column:
    """Null for a valid payload, else a short reason naming the first failed rule.

    ``text``, ``v`` and ``reading`` may pass the payload already cast to text,
    parsed to a VARIANT and decoded, so a caller that also decodes does each once.
    """
    payload = as_col(payload)
    text = _text(payload) if text is None else text
    v = F.try_parse_json(text) if v is None else v
    reading = decode_payload(payload, v) if reading is None else reading
    schema = F.schema_of_variant(v)
    keys = F.json_object_keys(text)
    expected = F.array(*[F.lit(k) for k in sorted(READING_KEYS)])

    def type_of(k: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, f"$.{k}", "variant"))

    wrong_type = F.lit(None).cast("string")
    for k in READING_KEYS:
        wrong_type = F.when(~type_of(k).rlike(rf"\A{_KEY_TYPES[k]}\z"), F.lit(f"wrong type: {k}")).otherwise(
            wrong_type
        )
    reason = (
        F.when(payload.isNull(), F.lit("null payload"))
        .when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
        .when(~text.rlike(FLAT_OBJECT), F.lit("not one flat JSON object"))
        .when(v.isNull() | (F.size(F.array_distinct(keys)) < F.size(keys)), F.lit("duplicate key"))
        .when(F.size(F.array_except(expected, keys)) > 0, F.lit("missing key"))
        .when(F.size(F.array_except(keys, expected)) > 0, F.lit("extra key"))
        .when(schema.contains("VOID"), F.lit("null value"))
        .otherwise(F.coalesce(wrong_type, F.lit("wrong type")))
    )
    error = F.when(payload.isNull() | ~is_reading(text, v), reason)
    return F.coalesce(error, F.when(~has_finite_measures(reading), F.lit("number out of range")))


def reject_code(payload: str | Column) -> Column:
    """Why an invalid payload is refused: bad_utf8, bad_json, wrong_keys, null_value or wrong_value, the first that applies."""
    text = _text(as_col(payload))
    value = sole_json_value(text)
    keys = F.array_sort(F.json_object_keys(text))
    some_null = F.lit(False)
    for k in READING_KEYS:
        some_null = some_null | F.is_variant_null(F.try_variant_get(value, f"$.{k}", "variant"))
    return (F.when(~F.is_valid_utf8(text), "bad_utf8")
            .when(F.coalesce(json_type(value), F.lit("")) != "object", "bad_json")
            .when(keys != F.array(*[F.lit(k) for k in sorted(READING_KEYS)]), "wrong_keys")
            .when(some_null, "null_value")
            .otherwise("wrong_value"))


def repair_payload(payload: str | Column) -> Column:
    """The nine reading values of a payload that is sound but for further keys and for numbers or flags given as text, else null.

    Text stands for a number or a flag by the rules of the CSV exports.
    """
    text = _text(as_col(payload))
    value, keys, values = sole_json_value(text), F.json_object_keys(text), []
    sound = F.is_valid_utf8(text) & (json_type(value) == "object")
    for k in READING_KEYS:
        given = F.try_variant_get(value, f"$.{k}", "variant")
        kind = json_type(given)
        as_text = F.when(kind == "string", F.try_variant_get(given, "$", "string"))
        if k == "sensor":
            found = as_text
        elif k == "timestamp":
            found = F.when(F.schema_of_variant(given) == "BIGINT", F.try_variant_get(given, "$", "bigint"))
        elif k in FLAGS:
            found = F.when(kind == "boolean", F.try_variant_get(given, "$", "boolean")).when(kind == "string", truthy_flag(as_text))
        else:
            number = F.when(kind == "number", F.try_variant_get(given, "$", "double"))
            found = F.coalesce(F.when(F.abs(number) < float("inf"), number), decimal_text_to_double(as_text))
        values.append(found.alias(k))
        sound = sound & found.isNotNull() & (F.size(keys) - F.size(F.array_remove(keys, k)) == 1)
    return F.when(sound, F.struct(*values))


def decode_payload(payload: str | Column, v: Column | None = None) -> Column:
    """Struct of the nine typed reading values (meaningful only where payload_error is null).

    All values are taken in one call.  A call for each makes Spark's generated
    code so long that the JVM only interprets it.
    """
    v = _variant(as_col(payload)) if v is None else v
    return F.try_variant_get(v, "$", _READING_TYPE)


def encode_reading(*cols: str) -> Column:
    """Reading columns -> UTF-8 JSON payload with exactly the nine keys (the inverse of decoding)."""
    names = list(cols) if cols else READING_KEYS
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"}), "UTF-8")
