"""Tests for cleaning and scoring on small examples with hand-computed expected results."""

from datetime import date

import pytest
from callsheet.functions.frames import create_literal_df
from callsheet.operators.call_list import explain_accounts
from callsheet.plans import events
from callsheet.plans.marts import Marts
from tests.compare import by, rows, to_sorted_tuples
from tests.made_up import (
    ENTERPRISE,
    EXAMPLE_TABLES,
    WEIGHTS,
    A,
    B,
    C,
    D,
    make_ci_run,
    make_event,
    org,
    make_user,
)


@pytest.fixture(scope="module")
def example(spark, example_dir):
    return Marts(spark, example_dir)


def test_user_scores_and_contacts(example):
    user_scores = example.user_scores.where("user_id <= 'u4'")
    assert to_sorted_tuples(user_scores, "user_id", "intent_score", "is_contact") == [
        ("u1", 15, True),
        ("u2", 3, False),
        ("u3", 4, True),
        ("u4", 2, True),
    ]


def test_percent_rank_of_exactly_two_thirds_counts_as_high(example):
    columns = (
        "usage_score",
        "buying_score",
        "usage_pct_rank",
        "buying_pct_rank",
        "quadrant",
        "contact_user_id",
    )
    assert to_sorted_tuples(example.org_scores, "organization_id", *columns) == [
        (A, 8.5, 7, 1, 1, "pqa", "u1"),
        (B, 5, 0, 2 / 3, 0, "heavy_user", "u3"),
        (C, 1, 2, 1 / 3, 2 / 3, "tyre_kicker", "u4"),
        (D, 0, 0, 0, 0, "not_now", None),
    ]


def test_high_ranking_signals_are_flagged_as_reasons(example):
    assert to_sorted_tuples(
        example.signal_reasons.where("is_reason"),
        "organization_id",
        "reason_rank",
        "reason_text",
    ) == [
        (A, 1, "start_trial: 1 in 90 days, above 100% of eligible orgs"),
        (
            A,
            2,
            "use_parallelism: 1 in 90 days (0.5 per user), above 100% of eligible orgs",
        ),
        (A, 3, "pipelines_run: 3 in 90 days, above 100% of eligible orgs"),
        (
            B,
            1,
            "invite_member: 1 in 90 days (1.0 per user), above 100% of eligible orgs",
        ),
        (B, 2, "pipelines_run: 2 in 90 days, above 67% of eligible orgs"),
        (C, 1, "visit_pricing: 1 in 90 days, above 67% of eligible orgs"),
    ]


def test_explain_accounts_uses_latest_run_per_account(spark, example):
    requested_df = create_literal_df(
        spark,
        [{"organization_id": org_id} for org_id in (A, D, ENTERPRISE)],
        "organization_id string",
    )
    explanations = by(
        "organization_id",
        explain_accounts(
            requested_df,
            example.org_scores,
            example.signal_reasons,
            example.user_scores,
        ),
    )
    assert (
        explanations[A]["run_date"] == date(2026, 8, 31)
        and explanations[A]["previous_quadrant"] is None
    )
    assert [user["user_id"] for user in explanations[A]["top_users"]] == ["u1", "u2"]
    assert explanations[D]["top_users"] == []
    assert (
        not explanations[ENTERPRISE]["scored"]
        and explanations[ENTERPRISE]["top_users"] is None
    )


def test_lookback_window_covers_ninety_full_utc_days(spark, data_dir):
    in_window = (
        "2026-06-03 00:00:00Z",
        "2026-08-31 23:59:59.999Z",
        "2026-09-01 01:00:00+02:00",
    )
    out_of_window = (
        "2026-06-02 23:59:59Z",
        "2026-09-01 00:00:00Z",
        "2026-06-03 01:00:00+02:00",
        None,
    )
    input_dir = data_dir(
        organizations=[org(A)],
        org_users=[make_user("u1", A)],
        product_events=[
            make_event("u1", A, "visit_pricing", ts) for ts in in_window + out_of_window
        ],
        ci_pipelines=[make_ci_run(A, ts) for ts in in_window + out_of_window],
    )
    org_scores = Marts(spark, input_dir, cutoff="2027-01-01").org_scores
    assert to_sorted_tuples(
        org_scores, "pipelines_run", "buying_score", "usage_pct_rank", "quadrant"
    ) == [(3, 6, 0, "not_now")]


def test_deduplication_prefers_event_with_project_and_cutoff_is_configurable(
    spark, data_dir
):
    duplicates = [
        make_event("u1", A, "view_docs", "2026-08-01 10:00:00", event_id="e1"),
        make_event(
            "u1",
            None,
            "view_docs",
            "2026-09-05 10:00:00",
            event_id="e1",
            project_id="project_1",
        ),
    ]
    input_dir = data_dir(org_users=[make_user("u1", B)], product_events=duplicates)
    assert rows(events.clean_events(spark, input_dir)) == []
    cleaned_df = events.clean_events(spark, input_dir, cutoff="2026-10-01")
    assert to_sorted_tuples(
        cleaned_df, "event_id", "organization_id", "organization_was_filled"
    ) == [("e1", B, True)]
