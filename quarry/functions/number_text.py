"""Number and flag text as exported by the sensor CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cols import as_col

# A run of digits where one underscore may sit between two digits.
_DIGITS = r"[0-9](?:_?[0-9])*+"
# Finite decimal with optional sign, fraction and exponent (no NaN, inf or suffixes).
DECIMAL_TEXT = rf"\A[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"
# Surrounding white space, stripped before the number rule applies.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"

# Flag spellings read as true (compared lower-cased, not trimmed).
TRUE_WORDS = ["yes", "true", "t", "1"]


def _stripped(c: str | Column) -> Column:
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def decimal_text_to_double(c: str | Column) -> Column:
    """Nearest double of a decimal text, or null when the text is not a finite number."""
    s = _stripped(c)
    value = F.regexp_replace(s, "_", "").try_cast("double")
    ok = s.rlike(DECIMAL_TEXT) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def epoch_millis_from_seconds_text(c: str | Column) -> Column:
    """Fractional epoch seconds as text -> integer milliseconds, ties to even."""
    seconds = decimal_text_to_double(c)
    return F.rint(seconds * F.lit(1000.0)).try_cast("long")


def truthy_flag(c: str | Column) -> Column:
    """True exactly for yes/true/t/1 in any case; anything else (even padded) is false."""
    return F.coalesce(F.lower(as_col(c)).isin(*TRUE_WORDS), F.lit(False))
