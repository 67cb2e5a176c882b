"""Approximate aggregations with known error bounds, for when an exact result is not worth the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal
from callsheet.functions.times import utc_day
from callsheet.operators.scoring import quadrant

TRAILING_DAYS = (7, 30, 90)
DURATION_PERCENTILES = (50, 90, 99)

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
RANK_STEPS = 250


def _hll_sketch_agg(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def estimate_rolling_active_counts(
    events: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count events and estimate active users and organizations over trailing windows, for each day with events.

    Events are scanned once into daily sketches, which are then merged for each window.
    """
    daily_sketches = events.groupBy(utc_day("event_timestamp").alias("day")).agg(
        F.count("*").alias("events"),
        _hll_sketch_agg(F.col("user_id")).alias("users"),
        _hll_sketch_agg(F.col("organization_id")).alias("orgs"),
    )
    return (
        daily_sketches.withColumn(
            "window_days", F.explode(typed_literal(window_days, "array<int>"))
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .groupBy(F.date_add("day", "days_later").alias("activity_date"), "window_days")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.hll_sketch_estimate(F.hll_union_agg("orgs")).alias("active_orgs"),
            (F.min("days_later") == 0).alias("is_active_day"),
        )
        .where(F.col("is_active_day"))
        .drop("is_active_day")
    )


def job_duration_percentiles(jobs: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles of staged CI jobs, per job name and month."""
    probabilities = [percentile / 100 for percentile in DURATION_PERCENTILES]
    quantiles = F.percentile_approx(
        "duration_seconds", probabilities, QUANTILE_ACCURACY
    )
    return (
        jobs.where(F.col("job_name").isNotNull() & (F.col("duration_seconds") >= 0))
        .groupBy(
            "job_name", F.trunc(utc_day("started_at"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("job_count"),
            F.max("duration_seconds").alias("max_seconds"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(DURATION_PERCENTILES)
            ],
        )
    )


def profile_columns(
    tables: Mapping[str, DataFrame], **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Return one profile row per table and column, in one pass per table. ``agg_funcs`` adds per-column aggregates."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(f"`{column}`").isNull()).alias("null_count"),
                *[
                    agg_func(F.col(f"`{column}`")).alias(name)
                    for name, agg_func in agg_funcs.items()
                ],
            )
            for column in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName,
        [profile_table(table, df) for table, df in tables.items()],
    )


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each raw column's null count, max length and approximate cardinality, to distinguish keys from enums."""
    return profile_columns(
        tables,
        max_length=lambda value: F.max(F.length(value)).cast("bigint"),
        distinct_values=lambda value: F.hll_sketch_estimate(_hll_sketch_agg(value)),
    )


def estimate_ranks(scores: DataFrame) -> DataFrame:
    """Estimate percentile ranks to within 0.01 and assign quadrants, without sorting or shuffling the accounts.

    Each run is summarized as one row of quantiles. A score's rank is the fraction of those quantiles below it.
    """
    probabilities = [(step + 0.5) / RANK_STEPS for step in range(RANK_STEPS)]
    axes = ("usage", "buying")
    account_count = F.col("accounts")
    run_quantiles = scores.groupBy("run_date").agg(
        F.count("*").alias("accounts"),
        *[
            F.percentile_approx(
                f"{axis}_score", probabilities, QUANTILE_ACCURACY
            ).alias(f"{axis}_ladder")
            for axis in axes
        ],
    )

    def estimate_pct_rank(axis: str) -> Column:
        fraction_below = (
            F.size(
                F.filter(
                    f"{axis}_ladder", lambda quantile: quantile < F.col(f"{axis}_score")
                )
            )
            / RANK_STEPS
        )
        return F.least(
            F.lit(1.0),
            F.rint(fraction_below * account_count)
            / F.greatest(account_count - 1, F.lit(1)),
        )

    return (
        scores.join(F.broadcast(run_quantiles), "run_date")
        .select(
            "organization_id",
            "usage_score",
            "buying_score",
            *[estimate_pct_rank(a).alias(f"{a}_pct_rank") for a in axes],
        )
        .withColumn("quadrant", quadrant())
    )
