"""Data profiling and score analysis jobs for maintainers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import (
    analyses,
    ci_activity,
    estimates,
    profiling,
    reasons,
    segments,
)
from callsheet.plans.marts import Inputs, Marts
from callsheet.run_calendar import (
    DATA_CUTOFF,
    LATEST_RUN,
    SCORED_RUNS,
    DateLike,
    as_date,
    daily_runs,
)
from callsheet.sources.tables import PRODUCT_TABLES
from callsheet.sources.warehouse import Warehouse


def cleaning_waterfall(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Count the rows affected by each event cleaning rule and the rows remaining after it."""
    inputs = Inputs(spark, data_dir)
    staged_events = inputs.staged_core("product_events")
    return profiling.cleaning_waterfall(
        inputs.raw("product_events"), staged_events, as_date(cutoff)
    )


def behavior_coverage(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Report each behaviour's prevalence among users, and how many users repeated a one-time event."""
    inputs = Inputs(spark, data_dir)
    return profiling.behavior_coverage(
        inputs.staged_core("product_events"), inputs.users, as_date(cutoff)
    )


def consistency_profile(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Count inconsistent records across the event, account and CI tables."""
    inputs = Inputs(spark, data_dir)
    staged_tables = {table: inputs.staged_core(table) for table in PRODUCT_TABLES}
    return profiling.consistency_profile(staged_tables, as_date(cutoff))


def event_field_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often denormalized event attributes match the user and organization records."""
    inputs = Inputs(spark, data_dir)
    events = inputs.staged("product_events")
    return profiling.event_field_reliability(
        events, inputs.raw("org_users"), inputs.raw("organizations")
    )


def event_ci_corr(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Correlate product event volume with headcount and with actual CI activity."""
    marts = Marts(spark, data_dir, cutoff=cutoff)
    tables = dict.fromkeys(table for table, _ in analyses.EVENT_COUNTERPARTS.values())
    return analyses.event_ci_corr(
        marts.org_behavior, {table: marts.staged(table) for table in tables}
    )


def headcount_bias(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Measure how much a run's scores reflect team size rather than product usage."""
    return analyses.measure_headcount_bias(
        Marts(spark, data_dir, [run_date]).account_scores
    )


def plan_crosscheck(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Compare each behaviour's prevalence in paying and free organizations during a run's window."""
    marts = Marts(spark, data_dir, [run_date])
    window_events = marts.trusted_events.where(marts.windows.spans("event_timestamp"))
    return analyses.compare_behavior_by_plan(
        marts.staged("organizations"), marts.users, window_events, marts.weights
    )


def reason_ranking_compare(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Compare each PQA's top signals ranked by points with those ranked by how much they stand out."""
    return reasons.reason_ranking_compare(
        Marts(spark, data_dir, [run_date]).signal_reasons
    )


def ci_activity_rollup(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Aggregate CI runs, success rate, workflows, jobs and compute time per organization over a run's window."""
    marts = Marts(spark, data_dir, [run_date])
    return ci_activity.ci_activity_rollup(
        marts.raw("organizations"),
        marts.raw("ci_projects"),
        marts.staged("ci_pipelines").where(marts.windows.spans("created_at")),
        marts.raw("ci_workflows"),
        marts.staged("ci_jobs"),
    )


def daily_rolling_scores(
    spark: SparkSession, data_dir: str, last_day: DateLike = LATEST_RUN
) -> DataFrame:
    """Compute each account's qualification streaks from daily scores for the month up to ``last_day``."""
    run_dates = daily_runs(as_date(last_day).replace(day=1), last_day)
    return analyses.qualification_streaks(Marts(spark, data_dir, run_dates).org_scores)


def quadrant_forecast(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Forecast next quarter's quadrant sizes from observed weekly transitions, for sales capacity planning."""
    marts = Marts(spark, data_dir, run_dates)
    return analyses.quadrant_forecast(marts.org_scores, marts.latest_run)


def account_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster organizations by behaviour profile and write the segment centroids."""
    assignments, centroids = segments.segment_accounts(
        segments.build_behavior_profiles(Marts(spark, data_dir).org_behavior)
    )
    Warehouse(spark, out_dir).replace("segment_centres", centroids)
    return assignments


def approx_active_users(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Estimate rolling 7-, 30- and 90-day active user and organization counts for each day."""
    return estimates.estimate_rolling_active_counts(
        Marts(spark, data_dir, cutoff=cutoff).trusted_events
    )


def approx_score_ranks(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Estimate a run's percent ranks and quadrants. Ranks are within 0.01 of the exact values."""
    return estimates.estimate_ranks(Marts(spark, data_dir, [run_date]).account_scores)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and approximate distinct counts for every raw column."""
    inputs = Inputs(spark, data_dir)
    return estimates.profile_sources(
        {table: inputs.raw(table) for table in PRODUCT_TABLES}
    )


def approx_job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of CI job duration per job name and month."""
    return estimates.job_duration_percentiles(Inputs(spark, data_dir).staged("ci_jobs"))
