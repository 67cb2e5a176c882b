"""Extract numbers and dates from answers (claims) and from tool results (evidence)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.json_values import unquote_json_string, with_parsed_json
from callsheet.functions.text import find_all, guard_with_lookahead, replace_all
from callsheet.operators.runlogs.parsing import RUN_KEYS

# Patterns for claims, and for tokens that contain digits but are not claims.
DATE_PATTERN = r"\b\d{4}-\d{2}-\d{2}\b"
TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}T[\d:.]+Z?"
SHORT_DATE_PATTERN = r"(?<![\d-])\d{2}-\d{2}(?![\d-])"
IDENTIFIER_PATTERN = r"\b[A-Za-z]+_\d+\b|\b[A-Za-z]+\d+[A-Za-z0-9_]*\b|#\d+"
LIST_MARKER_PATTERN = r"(?m)^\s*([-*+]|\d+[.)])\s"
NUMBER_PATTERN = (
    r"(?<![\w.])\d{1,3}(?:,\d{3})+(?:\.\d+)?(?!\w)|(?<![\w.,])\d+(?:\.\d+)?(?!\w)"
)

# A key such as events_90d counts as evidence for the 90 in "in 90 days".
DAYS_SUFFIX_PATTERN = r"_(\d+)d$"

# Matches a string (with its trailing colon if it is a key) or a number. Assumes valid JSON.
_JSON_SCALAR_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|-?\d[\d.eE+-]*+'


def _remove_patterns(text: Column, *patterns: str) -> Column:
    return reduce(lambda acc, pattern: replace_all(acc, pattern, " "), patterns, text)


def extract_dates(text: Column) -> Column:
    return F.array_distinct(find_all(text, DATE_PATTERN))


def extract_short_dates(text: Column) -> Column:
    return F.array_distinct(
        find_all(
            _remove_patterns(text, TIMESTAMP_PATTERN, DATE_PATTERN), SHORT_DATE_PATTERN
        )
    )


def extract_numbers(text: Column) -> Column:
    """Extract distinct numeric strings without thousands separators. Precision matters: 5 and 5.0 are two claims."""
    id_pattern = guard_with_lookahead(
        r"#|(?<![A-Za-z])[A-Za-z]++_?\d", IDENTIFIER_PATTERN
    )
    matches = find_all(
        _remove_patterns(
            text,
            TIMESTAMP_PATTERN,
            DATE_PATTERN,
            SHORT_DATE_PATTERN,
            id_pattern,
            LIST_MARKER_PATTERN,
        ),
        guard_with_lookahead(r"\d", NUMBER_PATTERN),
    )
    return F.array_distinct(
        F.transform(matches, lambda number: F.translate(number, ",", ""))
    )


def extract_answer_claims(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct claim in its answer; ``kind`` is number, date or short_date."""
    answer = F.col("answer")
    claims = {
        "number": extract_numbers(answer),
        "date": extract_dates(answer),
        "short_date": extract_short_dates(answer),
    }
    by_kind = runs.select(
        *RUN_KEYS,
        F.explode(F.map_from_arrays(F.lit(list(claims)), F.array(*claims.values()))),
    )
    return by_kind.select(
        *RUN_KEYS, F.col("key").alias("kind"), F.explode("value").alias("claim")
    )


def extract_result_values(steps: DataFrame) -> DataFrame:
    """Return one row per ``number`` or ``date`` in the results of non-failed steps. May contain duplicates.

    A scalar's JSON path is irrelevant here, so the parsed document is re-serialized and scanned with a regex instead
    of being traversed. A non-JSON result is treated as a single string.
    """
    result = F.col("result")
    token = F.col("piece")
    is_json = F.col("is_json")
    results = with_parsed_json(
        steps.where(~F.col("failed") & (result != "")), "document", result
    )
    results = results.withColumn("is_json", F.col("document").isNotNull())
    scalars = F.coalesce(
        F.array_distinct(find_all(F.to_json("document"), _JSON_SCALAR_PATTERN)),
        F.array(result),
    )
    tokens = results.select(
        *RUN_KEYS, "is_json", F.explode(scalars).alias("piece")
    ).where(token.rlike("[0-9]"))

    is_quoted = is_json & token.startswith('"')
    is_key = is_quoted & token.endswith(":")
    content = F.when(
        is_quoted, unquote_json_string(F.rtrim(token, F.lit(":")))
    ).otherwise(token)
    token_type = (
        F.when(is_key, "key").when(is_json & ~is_quoted, "number").otherwise("prose")
    )
    text = F.col("text")
    is_free_text = F.col("role") == "prose"
    numbers = (
        F.when(is_free_text, extract_numbers(text))
        .when(F.col("role") == "key", find_all(text, DAYS_SUFFIX_PATTERN, 1))
        .otherwise(F.array(text))
    )
    matches = F.inline(
        F.array(
            F.struct(F.lit(False).alias("is_date"), numbers.alias("found")),
            F.struct(
                F.lit(True).alias("is_date"),
                F.when(is_free_text, extract_dates(text)).alias("found"),
            ),
        )
    )
    return (
        tokens.select(*RUN_KEYS, token_type.alias("role"), content.alias("text"))
        .select(*RUN_KEYS, matches)
        .select(*RUN_KEYS, "is_date", F.explode("found").alias("value"))
        .select(
            *RUN_KEYS,
            # Add zero to normalize -0.0 to 0.0.
            F.when(~F.col("is_date"), F.col("value").try_cast("double") + 0.0).alias(
                "number"
            ),
            F.when(F.col("is_date"), F.col("value")).alias("date"),
        )
    )


def build_evidence_pool(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Collect each run's result numbers and dates into sorted arrays for display. Grounding uses the rows instead."""
    pools = values.groupBy(*RUN_KEYS).agg(
        F.collect_set("number").alias("numbers"), F.collect_set("date").alias("dates")
    )
    sorted_arrays = [
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("numbers", "dates")
    ]
    return (
        runs.select(*RUN_KEYS)
        .join(pools, RUN_KEYS, "left")
        .select(*RUN_KEYS, *sorted_arrays)
    )
