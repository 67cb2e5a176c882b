"""Tests that each streaming job matches its batch equivalent across restarts and replayed micro-batches."""

import pyarrow.parquet as pq
import pytest

from callsheet.plans import live
from callsheet.sources.tables import read_table
from tests.compare import rows, to_sorted_tuples
from tests.made_up import A, make_event, org, outcome, make_user, write_table

NUM_BATCHES = 3


def test_late_arriving_events_revise_previous_results(spark, data_dir, tmp_path):
    input_dir = data_dir(org_users=[make_user("u1", A)])
    batches = [
        (
            make_event("u1", A, "signup", "2026-03-01 00:00:00", event_id="march"),
            "march",
        ),
        (
            make_event("u1", A, "signup", "2026-02-01 00:00:00", event_id="february"),
            "february",
        ),
        (
            make_event(
                "u1",
                A,
                "signup",
                "2026-04-01 00:00:00",
                event_id="february",
                project_id="project_1",
            ),
            "march",
        ),
    ]
    for batch_id, (event, expected_event_id) in enumerate(batches):
        write_table(
            tmp_path / "product_events" / f"{batch_id}.parquet",
            "product_events",
            [event],
        )
        clean_df = live.follow(
            spark, input_dir, "clean_events", str(tmp_path), str(tmp_path / "out")
        )
        assert to_sorted_tuples(clean_df, "event_id") == [(expected_event_id,)]
