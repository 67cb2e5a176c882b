"""Validate sales call reports and join call outcomes to the scored accounts of each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.skew import lookup
from callsheet.functions.text import null_if_empty, replace_all, strip
from callsheet.operators.staging import is_test_call
from callsheet.vocabulary import ACCOUNT_RUN_KEY, CALL_OUTCOMES, NOT_CALLED

MAX_NOTE_LENGTH = 300
ORGANIZATION_ID_PATTERN = r"\Aorg_[0-9]{4,}\z"


def get_latest_outcomes(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest non-test outcome for each account and run. Supports streaming DataFrames.

    ``extra_aggs`` are computed over all non-test rows in each group, including superseded ones.
    """
    latest_outcome = F.max(F.struct("logged_at_utc", "outcome_id", "outcome"))
    non_test_df = log_df.where(~F.col("is_test")).dropna(subset=ACCOUNT_RUN_KEY)
    aggregated_df = non_test_df.groupBy(*ACCOUNT_RUN_KEY).agg(
        latest_outcome.alias("last"), F.count("*").alias("n_times_logged"), *extra_aggs
    )
    metric_cols = aggregated_df.drop(*ACCOUNT_RUN_KEY, "last").columns
    return aggregated_df.select(
        *ACCOUNT_RUN_KEY,
        "last.outcome_id",
        "last.outcome",
        "last.logged_at_utc",
        *metric_cols,
    )


def calls(log_df: DataFrame) -> DataFrame:
    """Return one row per called account and run, flagging whether its latest outcome is a booked meeting."""
    called_df = get_latest_outcomes(log_df).where(F.col("outcome").isNotNull())
    return called_df.select(
        *ACCOUNT_RUN_KEY, (F.col("outcome") == "meeting_booked").alias("meeting_booked")
    )


def org_outcomes(org_scores_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Left-join each scored account and run to its latest outcome, keeping accounts that were not called."""
    outcome = F.col("outcome")
    return org_scores_df.join(
        get_latest_outcomes(log_df), ACCOUNT_RUN_KEY, "left"
    ).select(
        F.concat_ws("|", *ACCOUNT_RUN_KEY).alias("org_run_key"),
        *ACCOUNT_RUN_KEY,
        "plan_type",
        "n_users",
        "quadrant",
        "is_pqa",
        "intent_score",
        "contact_user_id",
        F.coalesce(outcome, F.lit(NOT_CALLED)).alias("outcome"),
        outcome.isNotNull().alias("was_called"),
        (outcome.isNotNull() & (outcome != "no_reply")).alias("was_reached"),
        outcome.eqNullSafe("meeting_booked").alias("meeting_booked"),
        F.col("logged_at_utc").alias("outcome_logged_at_utc"),
        F.coalesce("n_times_logged", F.lit(0)).alias("n_times_logged"),
    )


def orphan_outcomes(log_df: DataFrame, org_scores_df: DataFrame) -> DataFrame:
    """Return non-test outcomes with no matching scored account and run, which the outcome mart silently drops."""
    non_test_df = log_df.where(~F.col("is_test")).select(
        "outcome_id", *ACCOUNT_RUN_KEY, "outcome"
    )
    return lookup(
        non_test_df,
        org_scores_df.select(*ACCOUNT_RUN_KEY),
        ACCOUNT_RUN_KEY,
        "left_anti",
    ).select(*non_test_df.columns)


def validate_call_reports(reports_df: DataFrame, org_scores_df: DataFrame) -> DataFrame:
    """Validate call reports before they are logged.

    ``reports_df`` has the string columns request_id, organization_id, outcome, note and is_test. Valid reports get
    their account's latest scored run date and a whitespace-normalized note. For rejected reports, ``refusal`` names
    the first failed check.
    """
    trimmed_df = reports_df.withColumn(
        "organization_id", strip(F.col("organization_id"))
    )
    latest_runs_df = org_scores_df.groupBy("organization_id").agg(
        F.max("run_date").alias("latest_run")
    )
    rejection_reason = (
        F.when(~F.col("outcome").isin(*CALL_OUTCOMES).eqNullSafe(True), "bad_outcome")
        .when(F.length("note") > MAX_NOTE_LENGTH, "note_too_long")
        .when(
            ~F.col("organization_id").rlike(ORGANIZATION_ID_PATTERN).eqNullSafe(True),
            "bad_org_id",
        )
        .when(F.col("latest_run").isNull(), "not_scored")
    )
    log_cols = {
        "outcome": F.col("outcome"),
        "run_date": F.col("latest_run"),
        "note": null_if_empty(replace_all(strip(F.col("note")), r"\s+", " ")),
        "is_test": is_test_call(),
    }
    return (
        lookup(trimmed_df, latest_runs_df, ["organization_id"])
        .withColumn("refusal", rejection_reason)
        .withColumns(
            {
                name: F.when(F.col("refusal").isNull(), value)
                for name, value in log_cols.items()
            }
        )
        .select("request_id", "organization_id", "refusal", *log_cols)
    )
