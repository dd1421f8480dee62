"""Time expressions computed on epoch values, so they are independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cols import as_col

_MICROS_PER_SECOND = 1_000_000

# Accepted creation text: date, T or one space, time, optional 1-6 digit fraction, optional Z.
CREATED_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?\z"


# First and last epoch millisecond of the years 1 to 9999.
_FIRST_MILLI, _LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def event_time(millis: str | Column) -> Column:
    """Epoch milliseconds as a timestamp, or null outside the years 1 to 9999."""
    millis = as_col(millis)
    return F.timestamp_millis(F.when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(as_col(ts))
    width = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def utc_hour(ts: str | Column) -> Column:
    return floor_time(ts, 3600)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400 * _MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def parse_created_utc(c: str | Column) -> Column:
    """Creation text -> UTC timestamp, or null when the text is not an existing instant."""
    c = as_col(c)
    body = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    parsed = F.concat(body, F.lit("Z")).try_cast("timestamp")
    return F.when(c.rlike(CREATED_TEXT), parsed)


def window_label(start: str | Column) -> Column:
    """Window start as UTC text ``yyyy-MM-ddTHH:mm:ss`` (the monitor's text form of a window)."""
    return F.date_format(F.to_utc_timestamp(as_col(start), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
