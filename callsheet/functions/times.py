"""UTC date and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_SECOND


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Like ``seconds_between``, but clamp negative durations (from clock skew) to 0."""
    seconds = seconds_between(start, end)
    return F.when(seconds < 0, 0.0).otherwise(seconds)
