"""Predefined reports and ad hoc queries against the metric layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.operators.metrics import Filter, MetricLayer, MetricRequest, catalog
from callsheet.operators.metrics.requests import DEFAULT_LIMIT, GRANULARITIES
from callsheet.plans.marts import SCORE_MARTS, Marts, StoredMarts
from callsheet.plans.scores import keep_history
from callsheet.run_calendar import SCORED_RUNS, DateLike, resolve_run_date
from callsheet.sources.warehouse import Warehouse


def _all_measures(subject: catalog.Subject) -> list[str]:
    return [f"{subject.name}.{measure.name}" for measure in subject.measures]


_IS_PQA = Filter("org_scores.is_pqa", "equals", ["true"])
_IS_REASON = Filter("signal_reasons.is_reason", "equals", ["true"])
_IS_BUYING = Filter("events.event_name", "equals", ["visit_pricing", "start_trial"])
_EXCLUDE_LARGEST_ACCOUNT = Filter(
    "events.organization_id", "notEquals", ["org_0000001"]
)
_IN_SUMMER = Filter(
    "events.event_timestamp", "inDateRange", ["2026-06-03", "2026-08-24"]
)

# One event segment per filter operator, plus one that combines three filters.
EVENT_SEGMENTS = {
    "equals": [_IS_BUYING],
    "notEquals": [_EXCLUDE_LARGEST_ACCOUNT],
    "contains": [Filter("events.event_name", "contains", ["PIPE"])],
    **{
        name: [Filter("events.user_event_occurrence", name, ["10"])]
        for name in ("gt", "gte", "lt", "lte")
    },
    **{name: [Filter("events.user_id", name)] for name in ("set", "notSet")},
    "inDateRange": [_IN_SUMMER],
    **{
        name: [Filter("events.event_timestamp", name, ["2026-06-03"])]
        for name in ("beforeDate", "afterDate")
    },
    "combined": [_IS_BUYING, _EXCLUDE_LARGEST_ACCOUNT, _IN_SUMMER],
}

PQAS_BY_PLAN = MetricRequest(
    [
        "org_scores.pqa_count",
        "org_scores.total_pipelines_run",
        "user_scores.user_count",
    ],
    dimensions=["org_scores.plan_type"],
    filters=[_IS_PQA],
)


def _build_metric_layer(
    spark: SparkSession,
    data_dir: str,
    request: MetricRequest,
    run_dates: Sequence[DateLike],
) -> MetricLayer:
    """Build a metric layer for a request, using only the latest run if pinned and skipping unused event numbering."""
    marts = Marts(
        spark,
        data_dir,
        [resolve_run_date(None, run_dates)] if request.is_pinned else run_dates,
    )
    if "events.user_event_occurrence" not in request.members:
        marts.clean_events = marts.trusted_events
    return MetricLayer(marts)


def metric_query(
    spark: SparkSession,
    data_dir: str,
    request: MetricRequest = PQAS_BY_PLAN,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    history_dir: str | None = None,
) -> DataFrame:
    """Run a metric query. The default request counts the latest run's PQAs, their CI runs and their users by plan.

    If ``history_dir`` is set, for example to a refresh export, query the marts and runs stored there.
    """
    if not request.measures:
        raise Refused("ask for at least one measure")
    if history_dir:
        return MetricLayer(
            StoredMarts(Warehouse(spark, history_dir), SCORE_MARTS)
        ).query(request)
    return _build_metric_layer(spark, data_dir, request, run_dates).query(request)


def org_metrics(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Return all account metrics by run date and plan."""
    request = MetricRequest(
        _all_measures(catalog.ORG_SCORES),
        dimensions=["org_scores.plan_type"],
        time_dimension="org_scores.run_date",
        granularity="day",
        limit=None,
    )
    return metric_query(spark, data_dir, request, run_dates)


def user_metrics(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return all user metrics by organization quadrant for the latest run of the history in ``out_dir``."""
    request = MetricRequest(
        _all_measures(catalog.USER_SCORES),
        dimensions=["org_scores.quadrant"],
        limit=None,
    )
    history = keep_history(
        spark,
        data_dir,
        [resolve_run_date(None, run_dates)],
        out_dir,
        ["user_scores", "org_scores"],
    )
    metrics_df = MetricLayer(history).query(request)
    return metrics_df.select(
        F.coalesce("quadrant", F.lit("unscored")).alias("quadrant"),
        "pinned_run_date",
        "user_count",
        "contact_count",
        F.col("avg_user_intent_score").alias("avg_user_score"),
    )


def reason_metrics(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Return signal and reason counts by signal, quadrant and family for the latest run."""
    dimensions = [
        "signal_reasons.signal",
        "org_scores.quadrant",
        "signal_reasons.family",
    ]
    request = MetricRequest(
        _all_measures(catalog.SIGNAL_REASONS), dimensions, limit=None
    )
    metrics_df = metric_query(spark, data_dir, request, run_dates)
    return metrics_df.select(
        "signal", "quadrant", "family", "pinned_run_date", "signal_rows", "reason_count"
    )


def outcome_metrics(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Return all call outcome metrics by run date and quadrant."""
    request = MetricRequest(
        _all_measures(catalog.OUTCOMES),
        dimensions=["outcomes.quadrant"],
        time_dimension="outcomes.run_date",
        granularity="day",
        limit=None,
    )
    return metric_query(spark, data_dir, request, run_dates)


def event_metrics(
    spark: SparkSession, data_dir: str, granularities: Sequence[str] = GRANULARITIES
) -> DataFrame:
    """Return event counts and exact distinct counts of active users and organizations at each time granularity."""
    request = MetricRequest(
        _all_measures(catalog.EVENTS), time_dimension="events.event_timestamp"
    )
    layer = _build_metric_layer(spark, data_dir, request, SCORED_RUNS)
    return layer.query_grains(request.measures, request.time_dimension, granularities)


def metric_filters(
    spark: SparkSession,
    data_dir: str,
    segments: Mapping[str, Sequence[Filter]] = EVENT_SEGMENTS,
) -> DataFrame:
    """Return the event metrics for each segment, defined as a named list of filters."""
    metrics_df = MetricLayer(Marts(spark, data_dir)).query_segments(
        _all_measures(catalog.EVENTS), segments
    )
    return metrics_df.withColumnRenamed("segment", "request")


def metric_top_rows(
    spark: SparkSession, data_dir: str, min_users: int = 3, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top organizations by event count among those with at least ``min_users`` active users."""
    request = MetricRequest(
        ["events.event_count", "events.active_users"],
        dimensions=["events.organization_id"],
        filters=[
            Filter("events.organization_id", "set"),
            Filter("events.active_users", "gte", [str(min_users)]),
        ],
        order=["-events.event_count"],
        limit=limit,
    )
    metrics_df = metric_query(spark, data_dir, request)
    return metrics_df.select(
        "organization_id", "position", "event_count", "active_users", "truncated"
    )


def metric_fanout_safe(
    spark: SparkSession, data_dir: str, run_dates: Sequence[DateLike] = SCORED_RUNS
) -> DataFrame:
    """Return the latest PQA metrics by reason family and overall, counting an account with several reasons once."""
    overall_request = MetricRequest(
        [
            "signal_reasons.reason_count",
            "org_scores.eligible_orgs",
            "org_scores.total_pipelines_run",
            "org_scores.avg_usage_score",
        ],
        filters=[_IS_PQA, _IS_REASON],
        limit=None,
    )
    layer = _build_metric_layer(spark, data_dir, overall_request, run_dates)
    layer.marts.materialize("signal_reasons")
    by_family_df = layer.query(
        replace(overall_request, dimensions=["signal_reasons.family"])
    )
    return by_family_df.unionByName(
        layer.query(overall_request).withColumn("family", F.lit("all"))
    ).drop("pinned_run_date")
