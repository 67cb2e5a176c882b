"""Build the weekly call list and per-account explanations, and track changes since the previous run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.ranking import with_row_number
from callsheet.functions.rounding import half_even, whole_percent
from callsheet.functions.times import utc_day
from callsheet.vocabulary import ACCOUNT_RUN_KEY, NOT_CALLED

TOP_USERS = 3


@dataclass(frozen=True)
class CallListStats:
    """Size and turnover of a run's call list, plus call outcomes for the previous list."""

    run_date: date
    previous_run_date: date | None
    eligible_orgs: int
    pqa_count: int
    entered: int
    left: int
    previous_pqas: int
    previous_called: int
    previous_meetings: int

    def movement(self) -> str:
        if self.previous_run_date is None:
            return "This is the first run, so there is no earlier list."
        return (
            f"Since {self.previous_run_date}, {self.entered} accounts entered the list and {self.left} left it. "
            f"Of that list's {self.previous_pqas} accounts, {self.previous_called} were called "
            f"and {self.previous_meetings} booked a meeting."
        )


def percentile_columns() -> list[Column]:
    """Return the usage and buying ranks for Sales, as the whole percentage of other accounts that score lower."""
    return [
        whole_percent(f"{axis}_pct_rank", half_even).alias(f"{axis}_beats_pct")
        for axis in ("usage", "buying")
    ]


def run_totals(org_scores: DataFrame) -> DataFrame:
    """Count eligible organizations and PQAs per scored run."""
    return org_scores.groupBy("run_date").agg(
        F.count("*").alias("eligible_orgs"), F.count_if("is_pqa").alias("pqa_count")
    )


def build_call_list(
    org_scores: DataFrame, reasons: DataFrame, run_date: date
) -> DataFrame:
    """Return a run's PQAs ranked by descending intent score, each with its contact and reasons to call."""
    in_run = F.col("run_date") == run_date
    scores = org_scores.where(in_run)
    account_reasons = (
        reasons.where(in_run & F.col("is_pqa") & F.col("is_reason"))
        .groupBy(*ACCOUNT_RUN_KEY, "is_pqa")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("reason_rank", "signal", "reason_text"))
            ).alias("why")
        )
    )
    order_by = [F.desc("intent_score"), "organization_id"]
    ranked_pqas = with_row_number(
        scores.where(F.col("is_pqa")), "position", ["run_date"], order_by
    )
    enriched = ranked_pqas.join(
        account_reasons.drop("is_pqa"), ACCOUNT_RUN_KEY, "left"
    ).join(F.broadcast(run_totals(scores)), "run_date")
    return enriched.select(
        *ACCOUNT_RUN_KEY,
        "position",
        "plan_type",
        "n_users",
        "contact_user_id",
        "intent_score",
        *percentile_columns(),
        F.coalesce("why.signal", F.array()).alias("reason_signals"),
        F.coalesce("why.reason_text", F.array()).alias("reason_texts"),
        "eligible_orgs",
        "pqa_count",
    )


def compare_with_previous_run(org_scores: DataFrame) -> DataFrame:
    """Return each account's quadrant and percentiles alongside those from its own previous scored run."""
    org_window = Window.partitionBy("organization_id").orderBy("run_date")
    tracked_cols = ("run_date", "quadrant", "usage_beats_pct", "buying_beats_pct")
    return (
        org_scores.select(*ACCOUNT_RUN_KEY, "quadrant", *percentile_columns())
        .withColumns(
            {
                f"previous_{column}": F.lag(column).over(org_window)
                for column in tracked_cols
            }
        )
        .withColumn("quadrant_changed", F.col("quadrant") != F.col("previous_quadrant"))
    )


def _collect_sorted_list(
    df: DataFrame, output_col: str, order_by: str, item: Column
) -> DataFrame:
    """Collect ``item`` into an array per account and run, sorted by ``order_by``. Intended for small groups."""
    items = F.sort_array(F.collect_list(F.struct(order_by, item.alias("item"))))
    return df.groupBy(*ACCOUNT_RUN_KEY).agg(items["item"].alias(output_col))


def explain_accounts(
    accounts: DataFrame,
    org_scores: DataFrame,
    reasons: DataFrame,
    user_scores: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Return the quadrant, scores, top users and all signals for each organization_id in ``accounts``.

    If ``run_date`` is omitted, each account's own latest run is used. Unscored accounts (inactive, on the enterprise
    plan or unknown) are retained with ``scored`` set to false.
    """
    org_window = Window.partitionBy("organization_id").orderBy("run_date")
    scores = org_scores.withColumns(
        {
            "previous_quadrant": F.lag("quadrant").over(org_window),
            "next_run": F.lead("run_date").over(org_window),
        }
    )
    if run_date is None:
        scores = scores.where(F.col("next_run").isNull())
    else:
        scores, reasons, user_scores = (
            df.where(df.run_date == run_date) for df in (scores, reasons, user_scores)
        )

    user_struct = F.struct("user_id", "rank_in_org", "intent_score")
    top_user_scores = user_scores.where(F.col("rank_in_org") <= TOP_USERS)
    top_users = _collect_sorted_list(
        top_user_scores, "top_users", "rank_in_org", user_struct
    )
    signal_struct = F.struct(
        "signal",
        "event_count",
        half_even(F.col("points"), 4).alias("points"),
        whole_percent("pct_rank", half_even).alias("beats_pct"),
        "is_reason",
        utc_day("last_seen_at").alias("last_seen"),
    )
    explanations = (
        scores.join(top_users, ACCOUNT_RUN_KEY, "left")
        .join(
            _collect_sorted_list(reasons, "signals", "standout_rank", signal_struct),
            ACCOUNT_RUN_KEY,
            "left",
        )
        .withColumn("top_users", F.coalesce("top_users", F.array()))
    )
    return (
        accounts.select("organization_id")
        .distinct()
        .join(explanations, "organization_id", "left")
        .select(
            "organization_id",
            F.coalesce("run_date", F.lit(run_date)).alias("run_date"),
            F.col("quadrant").isNotNull().alias("scored"),
            "quadrant",
            "previous_quadrant",
            "plan_type",
            "n_users",
            "pipelines_run",
            half_even(F.col("usage_score"), 2).alias("usage_score"),
            "buying_score",
            *percentile_columns(),
            "contact_user_id",
            "top_users",
            "signals",
        )
    )


def _compare_week_over_week(
    org_outcomes: DataFrame, run_date: date, previous_run_date: date | None
) -> DataFrame:
    """Return one row per account with its call list status in the current and previous runs."""
    is_current_run = F.col("run_date") == run_date
    is_previous_run = F.col("run_date").eqNullSafe(previous_run_date)
    was_listed = is_previous_run & F.col("is_pqa")
    return (
        org_outcomes.where(is_current_run | is_previous_run)
        .groupBy("organization_id")
        .agg(
            F.bool_or(is_current_run).alias("is_scored"),
            F.bool_or(is_current_run & F.col("is_pqa")).alias("is_listed"),
            F.bool_or(was_listed).alias("was_listed"),
            F.bool_or(was_listed & F.col("was_called")).alias("was_called"),
            F.bool_or(was_listed & F.col("meeting_booked")).alias("had_meeting"),
            F.coalesce(
                F.max(F.when(is_previous_run, F.col("outcome"))), F.lit(NOT_CALLED)
            ).alias("previous_outcome"),
        )
    )


def compute_call_list_stats(
    org_outcomes: DataFrame, run_date: date, previous_run_date: date | None
) -> CallListStats:
    is_listed = F.col("is_listed")
    was_listed = F.col("was_listed")
    counts = _compare_week_over_week(org_outcomes, run_date, previous_run_date).agg(
        F.count_if("is_scored").alias("eligible_orgs"),
        F.count_if(is_listed).alias("pqa_count"),
        F.count_if(is_listed & ~was_listed).alias("entered"),
        F.count_if(was_listed & ~is_listed).alias("left"),
        F.count_if(was_listed).alias("previous_pqas"),
        F.count_if("was_called").alias("previous_called"),
        F.count_if("had_meeting").alias("previous_meetings"),
    )
    return CallListStats(run_date, previous_run_date, **counts.first().asDict())


def get_call_list_changes(org_outcomes: DataFrame, stats: CallListStats) -> DataFrame:
    """Return accounts that entered or left the list, with the previous list's outcomes. Empty for the first run."""
    has_changed = F.lit(stats.previous_run_date is not None) & (
        F.col("is_listed") != F.col("was_listed")
    )
    return (
        _compare_week_over_week(org_outcomes, stats.run_date, stats.previous_run_date)
        .where(has_changed)
        .select(
            "organization_id",
            F.lit(stats.run_date).alias("run_date"),
            F.lit(stats.previous_run_date).cast("date").alias("previous_run_date"),
            F.when(F.col("is_listed"), "entered").otherwise("left").alias("movement"),
            "previous_outcome",
            *[
                F.lit(getattr(stats, name)).cast("bigint").alias(name)
                for name in ("previous_pqas", "previous_called", "previous_meetings")
            ],
        )
    )
