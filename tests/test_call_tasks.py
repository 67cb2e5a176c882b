"""Test call tasks and buying interest metrics against manually calculated results. All calls are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from callsheet.functions.frames import create_literal_df
from callsheet.operators import call_tasks, staging
from callsheet.plans import reviews
from callsheet.run_calendar import SCORED_RUNS
from callsheet.sources.tables import SCHEMAS
from tests.compare import to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, A, B, C, D, make_event, outcome


def test_task_spans_consecutive_pqa_runs_and_first_call_determines_status(spark):
    run_dates = dict(enumerate(SCORED_RUNS))
    pqa_weeks = {A: [0, 1, 2, 4], B: [1, 2], C: [2, 3], D: [3]}
    scores = [
        dict(
            organization_id=org_id, run_date=run_dates[n], is_pqa=n in pqa_weeks[org_id]
        )
        for org_id in pqa_weeks
        for n in run_dates
    ]
    tasks = [
        dict(
            task_key=f"{org_id} {n}",
            organization_id=org_id,
            run_date=run_dates[n],
            due_date=run_dates[n] + timedelta(7),
        )
        for org_id, n in [(A, 0), (A, 4), (B, 1), (C, 2), (D, 3)]
    ]
    calls = [
        # Logged in the last second of the due date, corrected much later, and followed by a call with a worse outcome.
        outcome(A, "no_reply", str(run_dates[0]), logged_at_utc="2026-08-03 23:59:59"),
        outcome(
            A, "meeting_booked", str(run_dates[0]), logged_at_utc="2026-08-20 09:00:00"
        ),
        outcome(A, "not_now", str(run_dates[1]), logged_at_utc="2026-08-05 09:00:00"),
        outcome(A, "meeting_booked", str(run_dates[3])),
        outcome(
            B, "wrong_person", str(run_dates[2]), logged_at_utc="2026-08-11 00:00:00"
        ),
        outcome(
            B,
            "meeting_booked",
            str(run_dates[1]),
            logged_at_utc="2026-08-04 09:00:00",
            is_test="true",
        ),
        # Retracted by a correction with a null outcome.
        outcome(C, "not_now", str(run_dates[2]), logged_at_utc="2026-08-11 09:00:00"),
        outcome(C, None, str(run_dates[2])),
        outcome(D, "maybe", str(run_dates[3]), logged_at_utc=None),
    ]
    scores = create_literal_df(
        spark, scores, "organization_id string, run_date date, is_pqa boolean"
    )
    tasks = create_literal_df(
        spark,
        tasks,
        "task_key string, organization_id string, run_date date, due_date date",
    )
    outcomes_df = staging.stage_outcomes(
        create_literal_df(spark, calls, SCHEMAS["call_outcomes"])
    )
    progress_df = call_tasks.add_task_progress(
        tasks,
        call_tasks.match_runs_to_tasks(tasks, scores, SCORED_RUNS),
        outcomes_df,
        run_dates[5],
    )
    assert to_sorted_tuples(progress_df, "task_key", *call_tasks.PROGRESS_COLUMNS) == [
        (f"{A} 0", 3, 2, "not_now", True, datetime(2026, 8, 3, 23, 59, 59), "done"),
        (f"{A} 4", 1, 0, "not_called", False, None, "open"),
        (f"{B} 1", 2, 1, "wrong_person", False, datetime(2026, 8, 11), "late"),
        (f"{C} 2", 2, 0, "not_called", False, None, "overdue"),
        (f"{D} 3", 1, 1, "maybe", False, None, "done"),
    ]


def test_single_highly_active_user_is_not_a_buying_committee(spark, data_dir):
    # A has 7 points from two users, B has 10 from its only user, C has 2 from one user and 2 with a null user_id.
    pricing_visits = [make_event("u3", B, "visit_pricing") for _ in range(5)] + [
        make_event(None, C, "visit_pricing")
    ]
    calls = [
        outcome(A, "meeting_booked"),
        outcome(B, "not_now"),
        outcome(C, "meeting_booked"),
        outcome(D, "no_reply"),
    ]
    input_dir = data_dir(
        **EXAMPLE_TABLES
        | {"product_events": EXAMPLE_TABLES["product_events"] + pricing_visits},
        call_outcomes=calls,
    )
    actual = to_sorted_tuples(
        reviews.buying_committee_review(spark, input_dir, [date(2026, 8, 31)]).drop(
            "run_date"
        )
    )
    assert [row[:-1] for row in actual] == [
        ("people", 1, 1, 1, 1, 1.0, 0.875),
        ("per_user", 1, 1, 1, 0, 0.0, 0.5),
        ("raw", 2, 2, 2, 1, 0.5, 0.5),
    ]
    # Ranks of A to D: headcount and people 4 2 2 1, per_user 2 4 3 1, raw 3 4 2 1.
    assert [row[-1] for row in actual] == pytest.approx(
        [1, 0.5 / 23.75**0.5, 2.5 / 23.75**0.5]
    )
