"""Evaluate three measures of an account's buying interest against call outcomes.

The live score sums buying points, so it cannot distinguish one very active user from many users, and is biased towards
large teams. The alternatives normalize those points by headcount, or count the distinct users who generated them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal, materialize
from callsheet.functions.ranking import (
    with_running_totals,
    log_scale_bucket,
    with_rank_counts,
)
from callsheet.functions.times import utc_day
from callsheet.operators.run_windows import RunWindows
from callsheet.operators.scoring import per_user, quadrant
from callsheet.vocabulary import ACCOUNT_RUN_KEY

COMPARISON_KEYS = ["run_date", "definition"]


def count_buying_users(scored_events: DataFrame, windows: RunWindows) -> DataFrame:
    """Count the distinct users (``people``) who contribute to the buying score, per account and run.

    Events are first deduplicated by account, user and day, so very active users do not skew the data.
    """
    buying_events = scored_events.where(
        (F.col("family") == "buying") & F.col("in_org_score")
    )
    return (
        buying_events.select(
            "organization_id", "user_id", utc_day("event_timestamp").alias("day")
        )
        .dropna()
        .distinct()
        .withColumn(
            "run_date", F.explode(typed_literal(windows.run_dates, "array<date>"))
        )
        .where(F.datediff("run_date", "day").between(0, windows.days - 1))
        .groupBy(*ACCOUNT_RUN_KEY)
        .agg(F.count_distinct("user_id").alias("people"))
    )


def rank_by_each_measure(
    ranked_accounts: DataFrame, buying_user_counts: DataFrame
) -> DataFrame:
    """Compute the ``measure`` per account, run and ``definition``, and the PQA status with it as the buying score."""
    points = F.col("buying_score")
    measures = {
        "raw": points,
        "per_user": per_user(points),
        "people": F.coalesce("people", F.lit(0)),
    }
    id_cols = [*ACCOUNT_RUN_KEY, "n_users", "usage_pct_rank", "is_live_pqa"]
    accounts = ranked_accounts.withColumnRenamed("is_pqa", "is_live_pqa").join(
        buying_user_counts, ACCOUNT_RUN_KEY, "left"
    )
    stacked = materialize(
        accounts.withColumns(measures).unpivot(
            id_cols, list(measures), "definition", "measure"
        )
    )
    return (
        with_rank_counts(
            stacked, {"by_measure": "measure", "by_users": "n_users"}, COMPARISON_KEYS
        )
        .withColumn(
            "buying_pct_rank",
            F.col("by_measure.below")
            / F.greatest(F.col("by_measure.of") - 1, F.lit(1)),
        )
        .withColumn("is_pqa", quadrant() == "pqa")
    )


def _compute_auc_by_definition(called_accounts: DataFrame) -> DataFrame:
    """Compute each measure's ROC AUC for booked meetings, using counts per value to avoid pairwise comparisons."""
    positives = F.col("meetings")
    negatives = F.col("others")
    is_booked = F.col("meeting_booked")
    per_value = called_accounts.groupBy(*COMPARISON_KEYS, "measure").agg(
        F.count_if(is_booked).alias("meetings"), F.count_if(~is_booked).alias("others")
    )
    cumulative = with_running_totals(
        per_value,
        {"up_to": negatives},
        COMPARISON_KEYS,
        ["measure"],
        log_scale_bucket(F.col("measure")),
        called_accounts,
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative.groupBy(*COMPARISON_KEYS).agg(
        F.try_divide(
            F.sum(positives * (F.col("up_to") - negatives / 2)), pair_count
        ).alias("auc")
    )


def compare_measures(ranked: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute PQA counts, call outcomes, AUC and correlation with headcount per run and definition."""
    accounts = materialize(ranked.join(calls, ACCOUNT_RUN_KEY, "left"))
    is_pqa = F.col("is_pqa")
    was_called = F.col("meeting_booked").isNotNull()
    stddev_product = F.stddev_pop("by_measure.below") * F.stddev_pop("by_users.below")
    stats = accounts.groupBy(*COMPARISON_KEYS).agg(
        F.count_if(is_pqa).alias("pqa_count"),
        F.count_if(is_pqa & F.col("is_live_pqa")).alias("shared_pqas"),
        F.count_if(is_pqa & was_called).alias("called_pqas"),
        F.count_if(is_pqa & F.col("meeting_booked")).alias("meetings"),
        F.try_divide(
            F.covar_pop("by_measure.below", "by_users.below"), stddev_product
        ).alias("users_corr"),
    )
    meeting_rate = F.try_divide("meetings", "called_pqas").alias("meeting_rate")
    comparison = stats.join(
        _compute_auc_by_definition(accounts.where(was_called)), COMPARISON_KEYS, "left"
    )
    return comparison.select(
        *COMPARISON_KEYS,
        "pqa_count",
        "shared_pqas",
        "called_pqas",
        "meetings",
        meeting_rate,
        "auc",
        "users_corr",
    )
