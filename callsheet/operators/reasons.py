"""Why an account scores as it does: the points of each signal, and the few signals on which it stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.ranking import with_percent_ranks
from callsheet.functions.rounding import half_up, whole_percent
from callsheet.operators.scoring import HIGH_RANK_THRESHOLD, per_user
from callsheet.run_calendar import WINDOW_DAYS
from callsheet.sources.weights import WeightRule, Weights
from callsheet.vocabulary import ACCOUNT_RUN_KEY, PIPELINE_SIGNAL

MAX_REASONS = 3

_POINT_COLUMNS = (
    *ACCOUNT_RUN_KEY,
    "signal",
    "family",
    "weight",
    "n_users",
    "event_count",
    "points",
)
_REASON_COLUMNS = (
    "pct_rank",
    "standout_rank",
    "is_reason",
    "reason_rank",
    "reason_text",
)


def points_of(rule: WeightRule) -> Column:
    """What one signal adds to the score of an account activity row."""
    points = F.col("counts")[rule.behavior] * rule.weight
    return (
        per_user(points)
        if (rule.source, rule.family) == ("event", "usage")
        else points.cast("double")
    )


def signal_points(activity: DataFrame, weights: Weights) -> DataFrame:
    """One row per account, run and signal, zeros included. The points add up to the account's scores."""
    signals = [
        F.struct(
            F.lit(rule.behavior).alias("signal"),
            F.lit(rule.family).alias("family"),
            F.lit(rule.weight).alias("weight"),
            F.col("counts")[rule.behavior].alias("event_count"),
            points_of(rule).alias("points"),
            F.col("last_seen")[rule.behavior].alias("last_seen_at"),
        )
        for rule in weights.signals
    ]
    return activity.select(
        *ACCOUNT_RUN_KEY, "n_users", F.inline(F.array(*signals))
    ).select(*_POINT_COLUMNS, "last_seen_at")


def _reason_text(window_days: int) -> Column:
    rate = (
        half_up(F.try_divide("event_count", "n_users"), 1)
        .cast("decimal(20,1)")
        .cast("string")
    )
    is_per_user = (
        (F.col("family") == "usage")
        & (F.col("signal") != PIPELINE_SIGNAL)
        & (F.col("n_users") > 0)
    )
    # Joining the parts is far cheaper than a format string, which is parsed again for every row.
    return F.concat(
        "signal",
        F.lit(": "),
        F.col("event_count").cast("string"),
        F.lit(f" in {window_days} days"),
        F.when(is_per_user, F.concat(F.lit(" ("), rate, F.lit(" per user)"))).otherwise(
            ""
        ),
        F.lit(", above "),
        whole_percent("pct_rank", half_up).cast("string"),
        F.lit("% of eligible orgs"),
    )


def signal_reasons(
    points: DataFrame,
    org_scores: DataFrame,
    cut: float = HIGH_RANK_THRESHOLD,
    max_reasons: int = MAX_REASONS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rank every account on every signal and phrase its reasons.

    Signals are ordered by how far the account stands out on them, not by points: by points, CI runs would head the
    list of nearly every account and tell Sales nothing.
    """
    ranked = with_percent_ranks(points, {"pct_rank": "points"}, ["run_date", "signal"])
    # With is_pqa among the window's keys, a reader's filter on it is applied before the sort.
    standout = Window.partitionBy(*ACCOUNT_RUN_KEY, "is_pqa").orderBy(
        F.desc("pct_rank"), F.desc("points"), "signal"
    )
    is_reason = (
        (F.col("points") > 0)
        & (F.col("pct_rank") >= cut)
        & (F.col("standout_rank") <= max_reasons)
    )
    return (
        ranked.join(org_scores.select(*ACCOUNT_RUN_KEY, "is_pqa"), ACCOUNT_RUN_KEY)
        .withColumn("standout_rank", F.row_number().over(standout).cast("bigint"))
        .withColumns(
            {
                "is_reason": is_reason,
                "reason_rank": F.when(is_reason, F.col("standout_rank")),
                "reason_text": F.when(is_reason, _reason_text(window_days)),
            }
        )
        .select(*_POINT_COLUMNS, *_REASON_COLUMNS, "last_seen_at", "is_pqa")
    )


def count_reasons(reasons: DataFrame) -> DataFrame:
    return reasons.groupBy(*ACCOUNT_RUN_KEY).agg(
        F.count_if("is_reason").alias("reason_count")
    )


def reason_ranking_compare(reasons: DataFrame, top: int = MAX_REASONS) -> DataFrame:
    """Each PQA's top signals by points beside its top signals by stand-out, to show what the reason rule changes."""
    by_points = F.sort_array(
        F.collect_list(
            F.struct((-F.col("points")).alias("descending"), "signal", "points")
        )
    )
    by_standout = F.sort_array(
        F.collect_list(F.struct("standout_rank", "signal", "pct_rank"))
    )
    side_by_side = (
        reasons.where(F.col("is_pqa"))
        .groupBy(*ACCOUNT_RUN_KEY)
        .agg(by_points.alias("by_points"), by_standout.alias("by_standout"))
        .select(
            "organization_id",
            F.inline(F.slice(F.arrays_zip("by_points", "by_standout"), 1, top)),
        )
    )
    return side_by_side.select(
        "organization_id",
        F.col("by_standout.standout_rank").alias("top_n"),
        F.col("by_points.signal").alias("by_points"),
        half_up(F.col("by_points.points"), 1).alias("points"),
        F.col("by_standout.signal").alias("by_standout"),
        whole_percent("by_standout.pct_rank", half_up).alias("standout_pct"),
    )
