"""Test the analyses on the small example dataset against manually calculated results.

    account  users  CI runs  usage points  usage  buying  box
    A            2        3            11    8.5       7  pqa
    B            1        2             3      5       0  heavy_user
    C            1        1             0      1       2  tyre_kicker
    D            0        0             0      0       0  not_now

All of this activity is dated 10 August, so every score is 0 in the two runs before that date.
"""

import pytest

from callsheet.plans import analyses, reviews
from tests.compare import by, to_sorted_tuples
from tests.made_up import (
    EXAMPLE_TABLES,
    IN_WINDOW_TIMESTAMP,
    A,
    B,
    C,
    make_event,
    outcome,
    write_tables,
)

ORG_A_PIPELINE_ID = EXAMPLE_TABLES["ci_pipelines"][0]["pipeline_id"]
MARCH_TIMESTAMP = "2026-03-01 00:00:00"


def make_ci_job(
    job_id: str, workflow_id: str, name: str, status: str, stop_time: str
) -> dict:
    timestamps = dict(
        started_at=IN_WINDOW_TIMESTAMP, stopped_at=f"2026-08-10 {stop_time}"
    )
    return dict(
        job_id=job_id,
        workflow_id=workflow_id,
        organization_id=A,
        job_name=name,
        status=status,
        **timestamps,
    )


# Rows appended to the example dataset. None of them affects a score.
EXTRA_ROWS = {
    "product_events": [
        EXAMPLE_TABLES["product_events"][0],
        make_event("u1", A, "View_Docs"),
        make_event("u1", A, "view_docs", "2026-09-01 00:00:00"),
        make_event("u3", None, "signup", MARCH_TIMESTAMP, project_id="project_1"),
        make_event("u3", B, "first_pipeline", "2026-01-01 12:00:00"),
    ],
    "ci_workflows": [
        dict(
            workflow_id="w1",
            pipeline_id=ORG_A_PIPELINE_ID,
            project_id="project_1",
            organization_id=A,
            created_at=IN_WINDOW_TIMESTAMP,
        ),
        dict(
            workflow_id="w2",
            pipeline_id=ORG_A_PIPELINE_ID,
            project_id="project_2",
            organization_id=B,
            created_at=MARCH_TIMESTAMP,
        ),
        dict(
            workflow_id="w3",
            pipeline_id="unknown",
            project_id="project_1",
            organization_id=A,
        ),
    ],
    "ci_jobs": [
        make_ci_job("j1", "w1", "unit-tests", "success", "12:01:00"),
        make_ci_job("j2", "w2", "lint", "running", "11:00:00"),
        make_ci_job("j3", "w3", "lint", "success", "13:00:00"),
    ],
    "call_outcomes": [
        outcome(A, "not_now"),
        outcome(B, "meeting_booked"),
        outcome(A, "meeting_booked", "2026-08-24"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        table: EXAMPLE_TABLES.get(table, []) + EXTRA_ROWS.get(table, [])
        for table in EXAMPLE_TABLES | EXTRA_ROWS
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), **tables)


def test_plan_crosscheck(spark, folder):
    # The paid accounts are B and the enterprise account (one user each). The free ones are A, C and D (three in total).
    actual = {
        row[0]: row[3:]
        for row in to_sorted_tuples(analyses.plan_crosscheck(spark, folder))
    }
    assert len(actual) == 13 and actual["signup"] == (0, 0, 0, 0)
    assert actual["visit_pricing"] == (50, 66.7, 450, 66.7) and actual[
        "start_trial"
    ] == (0, 33.3, 0, 33.3)


def test_headcount_bias(spark, folder):
    # Ranks of A to D: users 4 2 2 1, points 4 3 1 1, CI runs and usage 4 3 2 1, buying 4 1 3 1.
    # Correlations: 4.75 / sqrt(4.75 * 6.75) for points and buying, 4.5 / sqrt(4.75 * 5) for CI runs and usage.
    assert to_sorted_tuples(analyses.headcount_bias(spark, folder)) == [
        (4, 0.7, 0.84, 0.92, 0.92, 0.92, 0.84, 1)
    ]


def test_cleaning_waterfall(spark, folder):
    steps = to_sorted_tuples(
        analyses.cleaning_waterfall(spark, folder),
        "step_no",
        "rows_affected",
        "rows_left",
    )
    assert steps == [
        (0, 0, 49),
        (1, 1, 48),
        (2, 1, 48),
        (3, 1, 47),
        (4, 1, 46),
        (5, 1, 45),
    ]


def test_behavior_coverage(spark, folder):
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(analyses.behavior_coverage(spark, folder))
    }
    assert actual["visit_pricing"] == (20, 4, 4 / 6, 0) and actual["start_trial"] == (
        1,
        1,
        1 / 6,
        1,
    )
    assert actual["view_docs"] == (1, 1, 1 / 6, 0) and actual["run_workflow"] == (
        0,
        0,
        0,
        0,
    )


def test_consistency_profile(spark, folder):
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(analyses.consistency_profile(spark, folder))
    } == {
        "event_before_user": (48, 1),
        "user_before_org": (6, 0),
        "pipeline_before_project": (0, 0),
        "workflow_before_pipeline": (2, 1),
        "job_before_workflow": (2, 0),
        "event_project_other_org": (1, 1),
        "workflow_other_project": (2, 1),
        "running_job_stopped": (1, 1),
        "first_pipeline_before_signup": (1, 1),
    }


def test_event_ci_corr(spark, folder):
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(analyses.event_ci_corr(spark, folder))
    }
    # Ranks of the six accounts: events 3 3 2 1 5 5, users 6 2 2 1 2 2. Correlation: 1.5 / sqrt(12.83 * 15.5).
    assert actual["total_events"] == (45, 6, 0.11)
    # One of six accounts has the event and another has the job, so the correlation is -1 / 5.
    assert actual["run_test_count"] == (1, 1, -0.2) and actual[
        "run_workflow_count"
    ] == (0, 3, None)


def test_ci_activity_rollup(spark, folder):
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(analyses.ci_activity_rollup(spark, folder))
    }
    assert (
        len(actual) == 6
        and actual[A] == (3, 1, 1, 2, 2, 60)
        and actual[C] == (1, 1, 1, 0, 0, 0)
    )


def test_score_backtest(spark, folder):
    # All four accounts tie for the top decile in the first two runs. In the other four, their deciles are 1, 3, 6 and 8.
    assert to_sorted_tuples(reviews.score_backtest(spark, folder)) == [
        (1, 12, 2, 1, 0.5, 0.5),
        (3, 4, 1, 1, 1, 1),
        (6, 4, 0, 0, None, 1),
        (8, 4, 0, 0, None, 1),
    ]


def test_quadrant_forecast(spark, folder):
    # Free accounts have nine transitions from not_now: seven to not_now, one to pqa and one to tyre_kicker.
    forecast_df = analyses.quadrant_forecast(spark, folder).where(
        "plan_type = 'free' AND weeks_ahead = 2"
    )
    org_counts = {
        quadrant: row["expected_orgs"]
        for quadrant, row in by("quadrant", forecast_df).items()
    }
    assert org_counts == pytest.approx(
        {"pqa": 97 / 81, "tyre_kicker": 97 / 81, "not_now": 49 / 81, "heavy_user": 0}
    )
