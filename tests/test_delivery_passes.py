"""Test that batches are aggregated per user before merging into the mart and that edge cases match a full rebuild."""

from pyspark.sql import DataFrame

from callsheet.plans.marts import Inputs, Marts
from callsheet.sources import keyed_table
from callsheet.sources.tables import read_table
from callsheet.streaming.behavior import IncrementalBehavior
from tests.compare import to_sorted_tuples
from tests.made_up import A, make_event, make_user

USERS = [
    make_user("u1", A),
    make_user("u2", A),
    make_user("u3", None),
    make_user("idle", A),
]
JANUARY, MARCH, MAY, JULY = (f"2026-{month:02d}-01 00:00:00" for month in (1, 3, 5, 7))


def test_mart_lookup_is_per_user_and_does_not_sample_timestamp_table(
    spark, data_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    lookup_key_counts = []
    sampled_files = []
    original_prefixes = keyed_table._prefixes
    original_lookup = keyed_table.lookup

    def prefixes_spy(keys_df, key, levels):
        if keys_df.sparkSession is session and key == "user_id":
            lookup_key_counts.append(keys_df.count())
        return original_prefixes(keys_df, key, levels)

    def lookup_spy(df, *args):
        if df.sparkSession is session:
            sampled_files.extend(df.inputFiles())
        return original_lookup(df, *args)

    monkeypatch.setattr(keyed_table, "_prefixes", prefixes_spy)
    monkeypatch.setattr(keyed_table, "lookup", lookup_spy)
    mart = IncrementalBehavior(
        session, str(tmp_path), Inputs(session, data_dir(org_users=USERS)).users
    )
    for signup_ts in (JULY, JANUARY):
        events = [
            make_event("u1", A, "signup", signup_ts),
            *[make_event("u1", A, "view_docs", ts) for ts in (MARCH, MAY)],
        ]
        mart.apply(
            read_table(session, data_dir(product_events=events), "product_events")
        )
    assert max(lookup_key_counts) == 1 and not any(
        "/moments/" in path for path in sampled_files
    )
    ((total_events, last_event_at),) = to_sorted_tuples(
        mart.read().where("user_id = 'u1'"), "total_events", "last_event_at"
    )
    assert (total_events, str(last_event_at)) == (5, MAY)


def test_edge_case_batches_match_full_rebuild(spark, data_dir, tmp_path):
    reassigned_event = make_event("u2", A, "run_test", MAY)
    renamed_event = make_event("u1", A, "run_test", MARCH)
    invalid_events = [
        make_event(None, A, "signup"),
        make_event("u1", A, None),
        make_event("u1", A, "view_docs", None),
    ]
    batches = [
        [
            reassigned_event,
            reassigned_event,
            renamed_event,
            make_event("u1", A, "view_docs", JULY),
            make_event("u1", A, "signup", JULY),
            *invalid_events,
        ],
        [],
        [
            reassigned_event
            | {"user_id": "u3", "organization_id": None, "project_id": "project_1"},
            renamed_event | {"event_name": "view_docs", "project_id": "project_1"},
            make_event("u1", None, "signup", MAY),
            make_event("stranger", A, "view_docs"),
        ],
    ]
    rebuilt_marts = Marts(
        spark,
        data_dir(
            org_users=USERS, product_events=[row for batch in batches for row in batch]
        ),
    )
    mart = IncrementalBehavior(spark, str(tmp_path), rebuilt_marts.users)
    for events in batches:
        mart.apply(read_table(spark, data_dir(product_events=events), "product_events"))
    assert to_sorted_tuples(mart.read()) == to_sorted_tuples(
        rebuilt_marts.user_behavior
    )


def test_timestamps_stored_without_event_names_are_included(spark, data_dir, tmp_path):
    def make_batch(*events: dict) -> DataFrame:
        return read_table(
            spark, data_dir(product_events=list(events)), "product_events"
        )

    mart = IncrementalBehavior(
        spark, str(tmp_path), Inputs(spark, data_dir(org_users=USERS)).users
    )
    mart.apply(
        make_batch(
            make_event("u1", A, "view_docs", MAY), make_event("u1", A, "signup", JULY)
        )
    )
    schema = "user_id string, at timestamp, delivery int, times bigint"
    keys = ["user_id", "at", "delivery"]
    legacy_table = keyed_table.KeyedTable(
        spark, str(tmp_path / "nameless"), schema, keys
    )
    legacy_table.upsert(0, mart.moments.read())
    mart.moments.path = legacy_table.path

    mart.apply(make_batch(make_event("u1", A, "signup", MARCH)))
    (event_time_range,) = to_sorted_tuples(
        mart.read().where("user_id = 'u1'"), "first_event_at", "last_event_at"
    )
    assert tuple(map(str, event_time_range)) == (MARCH, MAY)
