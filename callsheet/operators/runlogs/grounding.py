"""Check whether the numbers and dates in a text are grounded in evidence.

A number is grounded if an evidence value rounds to it at its stated precision. A full date must match exactly, and
a short date (MM-DD) must match the suffix of a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize_in_small_tasks
from callsheet.functions.rounding import quotient_half_even
from callsheet.operators.runlogs.claims import (
    extract_dates,
    extract_numbers,
    extract_short_dates,
)
from callsheet.operators.runlogs.parsing import RUN_KEYS

_FLOAT_EPSILON = 1e-9
_BUCKET_WIDTH = 4
_MAX_TOLERANCE = 0.51


def _is_close(claim: Column, value: Column) -> Column:
    decimals = F.length(F.regexp_extract(claim, r"\.([0-9]+)", 1))
    return (
        F.abs(claim.try_cast("double") - value)
        <= 0.5 * F.pow(10, -decimals) + _FLOAT_EPSILON
    )


def is_grounded(text: Column, allowed_numbers: Column, allowed_date: Column) -> Column:
    """Return whether every claim in the text is supported by a small array of numbers and a single date."""
    return (
        F.forall(
            extract_numbers(text),
            lambda claim: F.exists(
                allowed_numbers, lambda value: _is_close(claim, value)
            ),
        )
        & F.forall(extract_dates(text), lambda claim: claim == allowed_date)
        & F.forall(
            extract_short_dates(text), lambda claim: allowed_date.endswith(claim)
        )
    )


def _bucket_key(number: Column) -> Column:
    return F.floor(number / _BUCKET_WIDTH).cast("string")


def check_claims(claims: DataFrame, values: DataFrame) -> DataFrame:
    """Add a ``found`` flag indicating whether each claim matches a result value from the same run.

    Claims and values are sorted together, and each claim is compared only with the nearest value on either side. The
    window is partitioned by run and narrow numeric bucket, which avoids pairwise comparisons and skew from long runs.
    Each date has its own bucket, in which any value is a match.
    """
    number = F.col("number")
    is_number = F.col("kind") == "number"
    nearby_buckets = F.array(
        _bucket_key(number - _MAX_TOLERANCE), _bucket_key(number + _MAX_TOLERANCE)
    )
    buckets = F.when(number.isNotNull(), F.array_distinct(nearby_buckets)).otherwise(
        F.array("date", F.right("date", F.lit(5)))
    )
    evidence = values.select(
        *RUN_KEYS,
        F.explode(buckets).alias("band"),
        F.coalesce(number, F.lit(0.0)).alias("value"),
    )
    claim_value = F.when(is_number, F.col("claim").try_cast("double"))
    bucketed = claims.withColumns(
        {
            "band": F.coalesce(_bucket_key(claim_value), "claim"),
            "place": F.coalesce(claim_value, F.lit(0.0)),
        }
    )

    bucket_window = Window.partitionBy(*RUN_KEYS, "band")
    nearest_values = {
        "below": F.max("value").over(bucket_window.orderBy("place")),
        "above": F.min("value").over(bucket_window.orderBy(F.desc("place"))),
    }
    is_close = _is_close(F.col("claim"), F.col("below")) | _is_close(
        F.col("claim"), F.col("above")
    )
    has_match = F.when(is_number, is_close.eqNullSafe(True)).otherwise(
        F.isnotnull("below")
    )
    return (
        bucketed.unionByName(
            evidence.distinct().withColumn("place", F.col("value")),
            allowMissingColumns=True,
        )
        .withColumns(nearest_values)
        .where(F.col("claim").isNotNull())
        .select(*claims.columns, has_match.alias("found"))
    )


def add_grounding_scores(
    runs: DataFrame, claims: DataFrame, values: DataFrame
) -> DataFrame:
    """Add each run's claim counts, the percentage supported by its tool results, and its unsupported claims."""
    # Sort numbers first (by value), then dates, then short dates.
    sort_key = F.struct(
        F.col("kind") != "number",
        "kind",
        F.col("claim").try_cast("double").alias("value"),
        "claim",
    )
    # Use small tasks: each result explodes into one row per value and bucket, and all of those rows are sorted.
    counts = materialize_in_small_tasks(
        check_claims(claims, values)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("total_claims"),
            F.count_if("found").alias("found_claims"),
            F.sort_array(F.collect_list(F.when(~F.col("found"), sort_key)))[
                "claim"
            ].alias("missing"),
        )
    )
    found_pct = quotient_half_even(
        100 * F.col("found_claims"), F.col("total_claims"), 1
    )
    return (
        runs.join(counts, RUN_KEYS, "left")
        .fillna(0, ["total_claims", "found_claims"])
        .withColumns(
            {
                "missing": F.coalesce("missing", F.array()),
                "evidence_pct": F.coalesce(found_pct, F.lit(100.0)),
            }
        )
    )
