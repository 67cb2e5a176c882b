"""Test that estimates stay within their stated error bounds and that segments are a good k-means solution."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsheet.functions.frames import create_literal_df
from callsheet.operators import estimates, scoring, segments
from callsheet.operators.behavior import COUNT_COLUMNS
from callsheet.plans import analyses
from callsheet.sources.warehouse import Warehouse
from tests.compare import (
    assert_same_rows,
    by,
    rows,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_rolling_active_counts_are_within_tolerance(spark, small_dir):
    events_by_date = defaultdict(list)
    for event in run_reference_sql(small_dir, "clean_events"):
        events_by_date[event["event_timestamp"].date()].append(event)
    estimated = rows(analyses.approx_active_users(spark, small_dir))
    assert sorted((row["activity_date"], row["window_days"]) for row in estimated) == [
        (day, window_days)
        for day in sorted(events_by_date)
        for window_days in (7, 30, 90)
    ]
    for row in estimated:
        window_events = [
            event
            for days_ago in range(row["window_days"])
            for event in events_by_date.get(
                row["activity_date"] - timedelta(days_ago), []
            )
        ]
        assert row["event_count"] == len(window_events)
        assert is_within_tolerance(
            row["active_users"],
            len({event["user_id"] for event in window_events} - {None}),
        )
        assert is_within_tolerance(
            row["active_orgs"],
            len({event["organization_id"] for event in window_events} - {None}),
        )


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
def test_source_profile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = """-- uses: raw_cells
        SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
               max(length(cell)) AS max_length, count(DISTINCT cell) AS distinct_values
        FROM raw_cells GROUP BY ALL"""
    actual = rows(analyses.approx_source_profile(spark, data_dir))
    expected = run_sql(data_dir, reference_sql)
    distinct_counts = {
        (row["table_name"], row["column_name"]): row.pop("distinct_values")
        for row in expected
    }
    assert all(
        is_within_tolerance(
            row.pop("distinct_values"),
            distinct_counts[row["table_name"], row["column_name"]],
        )
        for row in actual
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("accounts", [1, 2, 7, 130, 260, 30_000])
def test_estimated_ranks_are_within_tolerance_across_input_sizes(spark, accounts):
    scores_df = spark.range(accounts).selectExpr(
        "id AS organization_id",
        "date_from_unix_date(int(id * 0)) AS run_date",
        "abs(hash(id)) / 1e6 AS usage_score",
        "id % 5 DIV 3 AS buying_score",
    )
    estimated_df = estimates.estimate_ranks(scores_df).alias("guess")
    exact_df = scoring.rank_accounts(scores_df).alias("exact")
    joined_df = estimated_df.join(exact_df, "organization_id")
    errors_df = joined_df.select(
        [
            F.expr(f"max(abs(guess.{axis}_pct_rank - exact.{axis}_pct_rank))")
            for axis in ("usage", "buying")
        ]
    )
    assert max(errors_df.first()) <= 0.01


def best_k_means_cost(profiles: np.ndarray) -> float:
    costs = []
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(profiles, 4, replace=False)
        for _ in range(50):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    profiles[squared_distances.argmin(axis=1) == k].mean(axis=0)
                    for k in set(squared_distances.argmin(axis=1))
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_is_near_optimal_converged_and_deterministic(
    spark, strained, small_dir, tmp_path
):
    behavior = {
        row["organization_id"]: row
        for row in run_reference_sql(small_dir, "org_behavior")
        if row["total_events"] >= 10
    }
    assignments = rows(analyses.account_segments(spark, small_dir, str(tmp_path)))
    assert sorted(row["organization_id"] for row in assignments) == sorted(behavior)

    profiles = np.array(
        [
            [
                behavior[row["organization_id"]][column] / row["total_events"]
                for column in COUNT_COLUMNS
            ]
            for row in assignments
        ]
    )
    labels = np.array([row["segment"] - 1 for row in assignments])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row["distance"] for row in assignments] == pytest.approx(assigned_distances)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert best_k_means_cost(profiles) >= 0.8 * (assigned_distances**2).sum()

    stored_centroids = to_sorted_tuples(
        Warehouse(spark, str(tmp_path)).read("segment_centres"), "segment", "centre"
    )
    assert np.allclose([centroid for _, centroid in stored_centroids], centroids)
    assert_same_rows(analyses.account_segments(strained, small_dir), assignments)


@pytest.mark.parametrize(
    "mixes, expected",
    [
        ([], []),
        ([0, 1, 1], [2, 1, 1]),
        ([0, 0, 0, 0, 0.01, 0.5, 0.7, 1], [1, 1, 1, 1, 1, 2, 3, 4]),
    ],
)
def test_segmentation_handles_few_distinct_profiles(spark, mixes, expected):
    accounts = [
        {
            "organization_id": f"org_{index}",
            "total_events": 10,
            "profile": [event_share, 1 - event_share, *[0] * (len(COUNT_COLUMNS) - 2)],
        }
        for index, event_share in enumerate(mixes)
    ]
    assignments_df, _ = segments.segment_accounts(
        create_literal_df(
            spark,
            accounts,
            "organization_id string, total_events bigint, profile array<double>",
        )
    )
    assert [
        segment
        for _, segment in to_sorted_tuples(assignments_df, "organization_id", "segment")
    ] == expected
