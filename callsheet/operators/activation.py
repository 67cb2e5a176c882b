"""Reverse ETL for account scores: CRM fields and tasks for Sales, user properties and cohorts for Product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal
from callsheet.functions.rounding import half_up, whole_percent
from callsheet.functions.skew import lookup
from callsheet.operators.reasons import MAX_REASONS
from callsheet.operators.run_windows import ONE_DAY, RunWindows
from callsheet.vocabulary import ACCOUNT_RUN_KEY, QUADRANT_LABELS

TASK_DUE_DAYS = 7
# Account fields owned by Sales. A sync never writes to them.
SALES_FIELDS = ("account_name", "account_owner")
NUDGED_COHORTS = ("pqa_teams", "heavy_free", "heavy_paid", "tyre_kickers")
HOLDOUT_SHARE = 0.1
_HOLDOUT_BUCKETS = 10_000


def crm_account_fields(
    org_scores: DataFrame, reasons: DataFrame, run_date: date
) -> DataFrame:
    """Return the CRM fields for each account scored on ``run_date``, rounded and labelled for display."""
    in_run = F.col("run_date") == run_date
    reason_aggs = {
        f"reason_{rank}": F.max(
            F.when(F.col("reason_rank") == rank, F.col("reason_text"))
        )
        for rank in range(1, MAX_REASONS + 1)
    }
    pivoted_reasons = (
        reasons.where(in_run & F.col("is_reason"))
        .groupBy(*ACCOUNT_RUN_KEY)
        .agg(*[expr.alias(name) for name, expr in reason_aggs.items()])
    )
    return (
        org_scores.where(in_run)
        .join(pivoted_reasons, ACCOUNT_RUN_KEY, "left")
        .select(
            "organization_id",
            typed_literal(QUADRANT_LABELS, "map<string,string>")[
                F.col("quadrant")
            ].alias("pqa_status"),
            "is_pqa",
            half_up(F.col("intent_score"), 2).alias("intent_score"),
            whole_percent("usage_pct_rank", half_up).alias("usage_beats_pct"),
            whole_percent("buying_pct_rank", half_up).alias("buying_beats_pct"),
            *reason_aggs,
            "contact_user_id",
            "plan_type",
            "n_users",
            "run_date",
            F.format_string("%s, unvalidated", "score_version").alias("score_label"),
        )
    )


def upsert_accounts(crm: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the CRM account table after upserting ``updates``, with the ``sync_action`` for each account.

    Matched accounts have every synced field overwritten, even with nulls, so stale reasons are cleared. Fields owned by
    Sales are preserved. New accounts are inserted only if they are PQAs. No accounts are deleted.
    """
    sync_cols = [column for column in updates.columns if column != "organization_id"]
    incoming = updates.select("organization_id", F.struct(*sync_cols).alias("incoming"))
    exists_in_crm = F.col("known").isNotNull()
    is_scored = F.col("incoming").isNotNull()
    action = (
        F.when(~exists_in_crm, "inserted").when(is_scored, "updated").otherwise("kept")
    )
    return (
        crm.withColumn("known", F.lit(True))
        .join(incoming, "organization_id", "full")
        .where(exists_in_crm | F.col("incoming.is_pqa"))
        .withColumns(
            {
                name: F.when(is_scored, F.col("incoming")[name]).otherwise(F.col(name))
                for name in sync_cols
            }
        )
        .select(*crm.columns, action.alias("sync_action"))
    )


def new_pqa_tasks(
    brief: DataFrame, previous_pqas: DataFrame, crm: DataFrame
) -> DataFrame:
    """Create a call task for each account in ``brief`` that is not in ``previous_pqas``, assigned to its CRM owner."""
    return (
        brief.join(previous_pqas, "organization_id", "left_anti")
        .join(crm.select("organization_id", "account_owner"), "organization_id", "left")
        .select(
            F.concat_ws("|", *ACCOUNT_RUN_KEY).alias("task_key"),
            *ACCOUNT_RUN_KEY,
            F.concat_ws(" ", F.lit("PQA: call"), "contact_user_id").alias("subject"),
            F.date_add("run_date", TASK_DUE_DAYS).alias("due_date"),
            F.concat_ws("\n", "reason_texts", "opener").alias("body"),
            F.col("account_owner").alias("task_owner"),
        )
    )


def user_properties(
    users: DataFrame, org_scores: DataFrame, run_date: date
) -> DataFrame:
    """Join each scored account's quadrant to its users. Scores and reasons are not exported to product analytics."""
    accounts = org_scores.where(F.col("run_date") == run_date)
    return lookup(
        users.select("user_id", "organization_id"),
        accounts,
        ["organization_id"],
        "inner",
    ).select(
        "user_id",
        "organization_id",
        F.col("quadrant").alias("revenue_box"),
        F.col("is_pqa").alias("org_is_pqa"),
        (F.col("is_pqa") & (F.col("user_id") == F.col("contact_user_id"))).alias(
            "is_pqa_contact"
        ),
        "plan_type",
        F.col("run_date").alias("revenue_box_as_of"),
    )


def _is_held_out(share: float) -> Column:
    """Flag holdout users by hashing only the user ID, so assignment is stable across runs and cohorts."""
    return F.pmod(
        F.xxhash64("user_id", F.lit("holdout")), F.lit(_HOLDOUT_BUCKETS)
    ) < round(share * _HOLDOUT_BUCKETS)


def assign_user_cohorts(
    properties: DataFrame, holdout_share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Assign each user to a product cohort. PQA contacts get a call instead of a nudge; idle accounts get neither."""
    quadrant = F.col("revenue_box")
    cohort = (
        F.when(F.col("is_pqa_contact"), "pqa_contacts")
        .when(F.col("org_is_pqa"), "pqa_teams")
        .when((quadrant == "heavy_user") & (F.col("plan_type") == "free"), "heavy_free")
        .when(quadrant == "heavy_user", "heavy_paid")
        .when(quadrant == "tyre_kicker", "tyre_kickers")
        .otherwise("not_now")
    )
    in_nudged_cohort = cohort.isin(*NUDGED_COHORTS)
    return properties.select(
        "user_id",
        "organization_id",
        cohort.alias("cohort"),
        in_nudged_cohort.alias("nudged"),
        (in_nudged_cohort & _is_held_out(holdout_share)).alias("in_holdout"),
    )


def holdout_readout(
    cohorts: DataFrame, events: DataFrame, cohort_date: date, feature: str, days: int
) -> DataFrame:
    """Compute feature adoption lift (treatment rate minus holdout rate) for each nudged cohort."""
    in_window = RunWindows((cohort_date + days * ONE_DAY,), days).spans(
        "event_timestamp"
    )
    feature_events = events.where(in_window & (F.col("event_name") == feature))
    usage_counts = feature_events.groupBy("user_id").agg(F.count("*").alias("uses"))
    cohort_counts = (
        cohorts.where(F.col("nudged"))
        .join(usage_counts, "user_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("*").alias("users"),
            F.count("uses").alias("adopters"),
            F.count_if("in_holdout").alias("holdout_users"),
            F.count_if(F.col("in_holdout") & (F.col("uses") > 0)).alias(
                "holdout_adopters"
            ),
        )
    )
    treated_rate = F.try_divide(
        F.col("adopters") - F.col("holdout_adopters"),
        F.col("users") - F.col("holdout_users"),
    )
    return cohort_counts.withColumn(
        "lift", treated_rate - F.try_divide("holdout_adopters", "holdout_users")
    )
