"""Strict parsers for raw string columns. Invalid values become null instead of failing the job.

Spark's built-in casts are too lenient: they accept '2026' as a timestamp and 'yes' as a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(raw: Column) -> Column:
    """Parse an ISO timestamp. Values without an offset are treated as UTC, regardless of the session time zone."""
    text = F.trim(raw)
    # Spark parses Z faster than the equivalent numeric offset.
    zoned_text = F.when(
        _is_full_match(text, _DATE + _TIME + _OFFSET),
        F.replace(text, F.lit("+00:00"), F.lit("Z")),
    )
    return zoned_text.when(
        _is_full_match(text, _DATE + _TIME), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_date(raw: Column) -> Column:
    text = F.trim(raw)
    return F.when(_is_full_match(text, _DATE), text).try_cast("date")


def parse_boolean(raw: Column) -> Column:
    text = F.lower(F.trim(raw))
    return F.when(text.isin("true", "false"), text == "true")


def parse_int(raw: Column) -> Column:
    text = F.trim(raw)
    return F.when(_is_full_match(text, r"[+-]?[0-9]+"), text).try_cast("int")
