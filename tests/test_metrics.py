"""Tests for metric request validation and cross-mart queries, with hand-computed expected results."""

from datetime import date

import pytest

from callsheet.errors import Refused
from callsheet.operators.metrics import Filter, MetricLayer, MetricRequest, catalog
from callsheet.plans.marts import EXPORTED_MARTS, Marts
from tests.compare import rows, to_sorted_tuples
from tests.made_up import A, B

COUNT_MEASURE = "org_scores.eligible_orgs"


@pytest.fixture(scope="module")
def layer(spark, example_dir):
    marts = Marts(spark, example_dir, ["2026-08-24", "2026-08-31"])
    marts.materialize(*EXPORTED_MARTS)
    return MetricLayer(marts)


def query_metrics(layer, *measures, **request_fields):
    return to_sorted_tuples(
        layer.query(MetricRequest(measures, limit=None, **request_fields)).drop(
            "pinned_run_date"
        )
    )


@pytest.mark.parametrize(
    "request_fields, complaint",
    [
        ({"measures": []}, "at least one"),
        ({"measures": ["org_scores.pqa_cuont"]}, "try org_scores.pqa_count"),
        ({"measures": ["org_scores.quadrant"]}, "not a measure"),
        ({"dimensions": ["org_scores.pqa_count"]}, "not a dimension"),
        ({"dimensions": ["org_scores.run_date"]}, "is a time field"),
        ({"time_dimension": "org_scores.quadrant"}, "not a time field"),
        ({"granularity": "day"}, "needs a time_dimension"),
        (
            {"time_dimension": "org_scores.run_date", "granularity": "hour"},
            "granularity is one of",
        ),
        ({"dimensions": ["events.event_name"]}, "cannot be combined"),
        ({"order": ["-org_scores.pqa_count"]}, "only requested members"),
        ({"measures": [COUNT_MEASURE, COUNT_MEASURE]}, "twice"),
        ({"limit": 0}, "from 1 to 500"),
        ({"limit": 501}, "from 1 to 500"),
    ],
)
def test_invalid_requests_are_rejected_without_spark_session(request_fields, complaint):
    with pytest.raises(Refused, match=complaint):
        MetricRequest(**{"measures": [COUNT_MEASURE], **request_fields})


@pytest.mark.parametrize(
    "condition",
    [
        ("events.revenue", "gt", ["1"]),
        ("events.event_name", "like", ["a"]),
        ("events.event_name", "equals", []),
        ("events.event_name", "equals", "signup"),
        ("events.event_name", "beforeDate", ["2026-08-01"]),
        ("events.user_event_occurrence", "gt", ["ten"]),
        ("events.user_event_occurrence", "contains", ["1"]),
        ("events.organization_was_filled", "equals", ["yes"]),
        ("events.event_timestamp", "inDateRange", ["2026-08-01"]),
        ("events.event_timestamp", "afterDate", ["yesterday"]),
    ],
)
def test_invalid_filters_are_rejected(condition):
    with pytest.raises(Refused):
        Filter(*condition)


@pytest.mark.parametrize("subject", catalog.SUBJECTS, ids=lambda subject: subject.name)
def test_every_member_is_documented_and_queryable(layer, subject):
    assert all(
        member.description for member in (*subject.measures, *subject.dimensions)
    )
    dimensions = {f"{subject.name}.{field.name}": field for field in subject.dimensions}
    measures = [f"{subject.name}.{measure.name}" for measure in subject.measures]
    non_time_dimensions = [
        name for name, field in dimensions.items() if not field.is_time
    ]
    for time_dimension in dimensions.keys() - non_time_dimensions:
        assert query_metrics(
            layer,
            *measures,
            dimensions=non_time_dimensions,
            time_dimension=time_dimension,
        )


def test_snapshots_are_pinned_to_latest_run_unless_run_date_is_referenced(layer):
    assert rows(layer.query(MetricRequest([COUNT_MEASURE], limit=None))) == [
        {"eligible_orgs": 4, "pinned_run_date": date(2026, 8, 31)}
    ]
    assert query_metrics(
        layer, COUNT_MEASURE, filters=[Filter("org_scores.run_date", "set")]
    ) == [(8,)]
    assert query_metrics(
        layer, COUNT_MEASURE, time_dimension="org_scores.run_date"
    ) == [(date(2026, 8, 1), 8)]


def test_join_fan_out_does_not_double_count_accounts(layer):
    reason_filters = [Filter("signal_reasons.is_reason", "equals", ["TRUE"])]
    measures = (
        COUNT_MEASURE,
        "org_scores.total_pipelines_run",
        "signal_reasons.reason_count",
        "user_scores.user_count",
    )
    assert query_metrics(layer, *measures, filters=reason_filters) == [(3, 6, 6, 4)]
    assert query_metrics(
        layer, *measures, filters=reason_filters, dimensions=["signal_reasons.family"]
    ) == [
        ("buying", 2, 4, 2, 3),
        ("usage", 2, 5, 4, 3),
    ]


def test_users_without_scored_account_match_only_filters_that_allow_null(layer):
    def count_users_with_filter(operator, *values):
        return query_metrics(
            layer,
            "user_scores.user_count",
            filters=[Filter("org_scores.quadrant", operator, values)],
        )

    assert count_users_with_filter("equals", "pqa") == [(2,)]
    assert count_users_with_filter("notEquals", "pqa") == [(4,)]
    assert count_users_with_filter("notSet") == [(2,)]
    assert query_metrics(
        layer, "user_scores.user_count", COUNT_MEASURE, dimensions=["org_scores.is_pqa"]
    ) == [
        (None, 2, 0),
        (False, 2, 3),
        (True, 2, 1),
    ]


def test_measure_filter_applies_after_aggregation_and_truncation_is_reported(layer):
    request = MetricRequest(
        ["events.active_users"],
        dimensions=["events.organization_id"],
        filters=[Filter("events.event_count", "lt", ["10"])],
        limit=2,
    )
    assert to_sorted_tuples(layer.query(request)) == [(A, 2, 1, True), (B, 1, 2, True)]


def test_dimensions_can_be_queried_without_measures(layer):
    assert query_metrics(layer, dimensions=["org_scores.plan_type"]) == [
        ("free",),
        ("scale",),
    ]
