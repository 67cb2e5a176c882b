"""Data quality checks and reconciliation for sources, marts and served metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.errors import CheckFailed
from callsheet.functions.frames import materialize
from callsheet.operators.metrics import MetricLayer
from callsheet.operators.outcomes import orphan_outcomes
from callsheet.operators.quality import assertions as laws
from callsheet.operators.quality import checks, declarations, reconcile
from callsheet.operators.quality.assertions import Assertion
from callsheet.operators.quality.rules import Rule
from callsheet.operators.staging import DEDUP_PREFERENCE
from callsheet.plans.marts import (
    BEHAVIOR_MARTS,
    SCORE_MARTS,
    Inputs,
    Marts,
    StoredMarts,
)
from callsheet.run_calendar import (
    DATA_CUTOFF,
    LATEST_RUN,
    SCORED_RUNS,
    DateLike,
    as_date,
    resolve_run_date,
)
from callsheet.session import run_concurrently
from callsheet.sources.tables import RAW_COLUMNS, get_key_column
from callsheet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _staged_sources(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the staged tables checked by the declared source rules, which need only the core event columns."""
    return {
        table: (
            inputs.staged_core(table)
            if table == "product_events"
            else inputs.staged(table)
        )
        for table in declarations.CHECKED_SOURCES
    }


def _raw_sources(inputs: Inputs) -> dict[str, DataFrame]:
    return {table: inputs.raw(table) for table in RAW_COLUMNS}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables, distinguishing exact duplicates from conflicting rows."""
    return checks.repeated_keys(
        _raw_sources(Inputs(spark, data_dir)), declarations.RAW_KEY_RULES
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows that are missing a required value."""
    return checks.missing_values(
        _staged_sources(Inputs(spark, data_dir)), declarations.source_rules()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged values that are not among their column's accepted values."""
    return checks.unexpected_values(
        _staged_sources(Inputs(spark, data_dir)), declarations.source_rules()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows whose foreign key has no matching parent row."""
    inputs = Inputs(spark, data_dir)
    return checks.missing_parents(
        _staged_sources(inputs), declarations.source_rules(), _raw_sources(inputs)
    )


def check_ranges(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DATA_CUTOFF
) -> DataFrame:
    """Report staged numbers and timestamps outside their allowed range."""
    return checks.out_of_range(
        _staged_sources(Inputs(spark, data_dir)),
        declarations.source_rules(as_date(cutoff)),
    )


def check_sources(marts: Marts, rules: Sequence[Rule] | None = None) -> DataFrame:
    key_columns = {table: get_key_column(table) for table in DEDUP_PREFERENCE}
    if rules is None:
        return checks.quality_report(
            _staged_sources(marts), declarations.source_rules(marts.cutoff), key_columns
        )
    tables = {table: marts.staged(table) for table in declarations.CHECKED_SOURCES}
    return checks.quality_report(tables, rules, key_columns)


def source_quality_report(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Evaluate the given source rules, defaulting to the declared ones.

    After all rules have run, error-severity failures are logged, or raise ``CheckFailed`` if ``fail_on_error`` is set.
    """
    marts = Marts(spark, data_dir)
    marts.stage_once()
    report_df = materialize(check_sources(marts, rules))
    if error_count := checks.blocking(report_df).count():
        if fail_on_error:
            raise CheckFailed(
                f"{error_count} source rules of severity error are broken"
            )
        log.warning("%d source rules of severity error are broken", error_count)
    return report_df


def check_marts(marts: Marts) -> DataFrame:
    rules = declarations.mart_rules(marts.cutoff)
    return checks.quality_report(marts.named(*[rule.table for rule in rules]), rules)


def mart_quality_report(
    spark: SparkSession, data_dir: str, run_date: DateLike = LATEST_RUN
) -> DataFrame:
    """Validate the grain, required columns and values of every mart in a run against the declared rules."""
    marts = Marts(spark, data_dir, [run_date])
    marts.materialize("clean_events")
    marts.materialize(*BEHAVIOR_MARTS, *SCORE_MARTS)
    return check_marts(marts)


def event_assertions(
    marts: Marts, event_counts_df: DataFrame | None = None
) -> list[Assertion]:
    """Build the run-independent assertions on all clean events.

    Pass counts by event name as ``event_counts_df`` to avoid rescanning the events.
    """
    events_df = marts.trusted_events if event_counts_df is None else event_counts_df
    return [
        Assertion(
            "user_totals",
            "error",
            "events",
            laws.behavior_total_gap(marts.user_behavior, events_df),
        ),
        Assertion(
            "org_totals",
            "error",
            "events",
            laws.behavior_total_gap(marts.org_behavior, events_df),
        ),
        Assertion(
            "weight_coverage",
            "error",
            "events",
            laws.unweighted_behaviors(events_df, marts.weights),
        ),
    ]


def run_assertions(
    scores_df: DataFrame,
    reasons_df: DataFrame,
    crm_fields_df: DataFrame,
    properties_df: DataFrame,
) -> list[Assertion]:
    """Build the consistency assertions across one run's scores, reasons, CRM fields and user properties."""
    return [
        Assertion(
            "points_add_up",
            "error",
            "accounts",
            laws.points_not_adding_up(scores_df, reasons_df),
        ),
        Assertion(
            "reason_rule", "error", "accounts", laws.reason_rule_breaches(reasons_df)
        ),
        Assertion(
            "one_contact",
            "error",
            "accounts",
            laws.pqas_without_one_contact(scores_df, properties_df),
        ),
        Assertion(
            "crm_sync",
            "error",
            "accounts",
            laws.crm_sync_gaps(scores_df, crm_fields_df),
        ),
        Assertion(
            "pqa_has_reason", "warn", "accounts", laws.pqas_without_reason(reasons_df)
        ),
        Assertion("pqa_share", "warn", "accounts", laws.excess_pqa_share(scores_df)),
    ]


def assert_marts(
    marts: Marts, scored_keys_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Evaluate the cross-mart assertions for the latest run and write violating rows to ``assertion_violations``.

    ``scored_keys_df`` holds the accounts and run dates of the full history, which logged outcomes must match.
    """
    is_latest_run = F.col("run_date") == marts.latest_run
    event_counts_df = materialize(laws.counted_by_name(marts.trusted_events))
    scores_df = marts.org_scores.where(is_latest_run)
    reasons_df = marts.signal_reasons.where(is_latest_run)
    checked_tables = {
        "events": event_counts_df,
        "accounts": scores_df,
        "outcomes": marts.outcome_log.where(~F.col("is_test")),
    }
    assertions = [
        *event_assertions(marts, event_counts_df),
        *run_assertions(
            scores_df, reasons_df, marts.crm_account_fields, marts.user_properties
        ),
        Assertion(
            "orphan_outcomes",
            "warn",
            "outcomes",
            orphan_outcomes(marts.outcome_log, scored_keys_df),
        ),
    ]
    violations_df = warehouse.replace_run(
        "assertion_violations", laws.violation_details(assertions), marts.latest_run
    )
    return laws.assertion_report(assertions, violations_df, checked_tables)


def mart_assertions(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the marts for the latest run and report whether the cross-mart assertions pass."""
    marts = Marts(spark, data_dir, [resolve_run_date(None, run_dates)])
    marts.build_on(
        {"trusted_events": materialize(marts.trusted_events.drop("event_id"))}
    )
    marts.materialize("org_scores", "signal_reasons")
    scored_keys_df = Marts(spark, data_dir, run_dates).scored_keys
    return assert_marts(marts, scored_keys_df, Warehouse(spark, out_dir))


def _store_and_enforce_checks(
    results_df: DataFrame, table: str, run_dates: Sequence[date], warehouse: Warehouse
) -> DataFrame:
    """Write all check results, then raise ``CheckFailed`` if any failed. Writing first keeps every failure visible."""
    warehouse.replace_runs({table: results_df}, run_dates)
    stored_df = warehouse.read(table).where(F.col("run_date").isin(*run_dates))
    if (
        first_failed_run := stored_df.where(~F.col("passed"))
        .agg(F.min("run_date"))
        .first()[0]
    ):
        raise CheckFailed(
            f"{table} failed for {first_failed_run}; see that table in {warehouse.root}"
        )
    return stored_df


def verify_metrics(
    source_marts: Marts | StoredMarts,
    exported_marts: StoredMarts,
    warehouse: Warehouse,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Reconcile metrics served from the export with direct aggregates of the source marts, failing on any mismatch.

    All ``run_dates`` are compared in one pass. When checking only the latest run (the default), the query omits the
    run date, as consumer queries do.
    """
    latest_run = exported_marts.run_dates[-1]
    run_dates = list(run_dates or [latest_run])
    group_by_run = run_dates != [latest_run]
    score_dfs = [
        getattr(source_marts, name).where(F.col("run_date").isin(run_dates))
        for name in SCORE_MARTS
    ]
    expected = reconcile.direct_metrics(
        source_marts.clean_events,
        *[df if group_by_run else df.drop("run_date") for df in score_dfs],
    )
    comparison_df = reconcile.compare_figures(
        reconcile.served_metrics(MetricLayer(exported_marts), group_by_run),
        expected,
        run_dates,
    )
    return _store_and_enforce_checks(
        comparison_df, "metric_reconciliation", run_dates, warehouse
    )


def verify_outcomes(
    source_marts: Marts | StoredMarts,
    served_marts: Marts | StoredMarts,
    outcome_log_df: DataFrame,
    warehouse: Warehouse,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Reconcile the outcome mart with the log, and with its served metrics for ``run_dates`` (all runs by default).

    Raises ``CheckFailed`` on any mismatch.
    """
    run_dates = run_dates or served_marts.run_dates
    expected = reconcile.direct_outcomes(source_marts.org_outcomes)
    comparison_df = reconcile.compare_figures(
        reconcile.served_outcomes(MetricLayer(served_marts)), expected, run_dates
    )
    conservation_df = reconcile.outcome_conservation(
        outcome_log_df, source_marts.org_scores, source_marts.org_outcomes
    )
    conservation_df = conservation_df.withColumn("run_date", F.lit(run_dates[-1]))
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: _store_and_enforce_checks(
            conservation_df, "outcome_conservation", run_dates[-1:], warehouse
        ),
        lambda: _store_and_enforce_checks(
            comparison_df, "outcome_reconciliation", run_dates, warehouse
        ),
    )
    return stored_df.drop("run_date")


def reconcile_metrics(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a run and verify that the metrics served from the export match direct aggregates of the source marts."""
    marts = Marts(spark, data_dir, [run_date])
    warehouse = Warehouse(spark, out_dir)
    marts.materialize("trusted_events")
    marts.materialize(*SCORE_MARTS)
    exported_marts = StoredMarts(
        warehouse.folder("export"), ("clean_events", *SCORE_MARTS)
    )
    exported_marts.save(marts, marts.run_dates)
    return verify_metrics(
        marts, exported_marts, warehouse.folder("checks"), marts.run_dates
    ).drop("run_date")


def reconcile_outcomes(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Verify that no non-test call outcome is dropped or added between the log and the outcome mart."""
    marts = Marts(spark, data_dir, run_dates)
    return verify_outcomes(
        marts, marts, marts.outcome_log, Warehouse(spark, out_dir).folder("checks")
    )
