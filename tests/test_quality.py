"""Tests that data quality checks fire on invalid input, since comparing two empty results proves nothing."""

import pytest

from callsheet.errors import CheckFailed
from callsheet.operators.quality.rules import NotNull
from callsheet.plans import quality
from callsheet.plans.marts import EXPORTED_MARTS, Marts
from tests.compare import rows, to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, A, outcome, write_tables


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    marts = Marts(
        spark,
        write_tables(
            tmp_path_factory.mktemp("data"),
            **EXAMPLE_TABLES,
            call_outcomes=[outcome(A, "not_now")]
        ),
    )
    marts.materialize(*EXPORTED_MARTS)
    return marts


def test_source_quality_report_raises_with_fail_on_error(spark, example_dir):
    with pytest.raises(CheckFailed, match="1 source rules"):
        quality.source_quality_report(
            spark,
            example_dir,
            [NotNull("product_events", "country")],
            fail_on_error=True,
        )


def test_built_marts_satisfy_declared_quality_rules(spark, example_dir):
    violated_rules = quality.mart_quality_report(spark, example_dir).where(
        "status <> 'pass'"
    )
    unseen_behavior_count = 7
    assert to_sorted_tuples(
        violated_rules, "table_name", "column_name", "violations", "status"
    ) == [("signal_weights", "behavior", unseen_behavior_count, "warn")]
