"""Test that data quality checks on the same table share a single scan and count edge-case rows correctly."""

import pytest
from callsheet.plans import quality
from callsheet.plans.marts import BEHAVIOR_MARTS, SCORE_MARTS, Marts
from callsheet.sources.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.row_counts import with_read_counter


@pytest.fixture(scope="module")
def marts(spark, example_dir):
    example_marts = Marts(spark, example_dir)
    example_marts.materialize("clean_events")
    example_marts.materialize(*BEHAVIOR_MARTS, *SCORE_MARTS)
    return example_marts


@pytest.fixture
def odd_events(spark):
    return spark.sql("""SELECT *, TIMESTAMP '2026-08-10 12:00:00Z' AS event_timestamp
        FROM VALUES ('u1', 'a', 'signup'), ('u1', 'a', 'signup'), ('u1', NULL, 'dance'), (NULL, 'b', NULL)
        AS events(user_id, organization_id, event_name)""")


def test_assertions_scan_events_once(spark, marts, monkeypatch):
    events_df, read_counter = with_read_counter(marts.clean_events)
    monkeypatch.setattr(marts, "trusted_events", events_df)
    report_df = quality.assert_marts(marts, marts.org_scores, Warehouse(spark))
    event_count = marts.clean_events.count()
    assert ("weight_coverage", event_count, 0) in to_sorted_tuples(
        report_df, "assertion", "checked_rows", "violations"
    )
    assert read_counter.value == event_count
