"""Tests that physical plans have the scalability properties documented in the code's comments."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.operators import cleaning, scoring
from callsheet.plans.marts import Marts
from callsheet.sources.keyed_table import KeyedTable
from callsheet.streaming.events import BuyingSignals
from tests.compare import to_sorted_tuples


def final_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def marts(spark, tiny_dir):
    return Marts(spark, tiny_dir)


def test_events_are_scanned_once_with_column_pruning_and_no_window(marts, capsys):
    plan = final_plan(marts.trusted_events, capsys)
    assert plan.count("FileScan parquet [event_id") == 1 and "ReusedExchange" in plan
    assert "partial_min" in plan and "device_type" not in plan and "Window" not in plan


def test_report_without_contact_columns_skips_user_scoring(marts, capsys):
    assert "user_id" not in final_plan(
        marts.org_scores.groupBy("quadrant").count(), capsys
    )


def test_top_users_apply_group_limit_before_shuffle(marts, capsys):
    group_limit_lines = [
        line
        for line in final_plan(
            scoring.top_users(marts.user_points, 3), capsys
        ).splitlines()
        if "GroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in group_limit_lines)


def test_organization_lookup_uses_skew_join_for_hot_user(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = session.range(40_000).selectExpr(
        "string(id) AS event_id",
        "string(if(id % 10 = 0, id, 0)) AS user_id",
        "string(NULL) AS organization_id",
        "'view_docs' AS event_name",
        "timestamp_seconds(id) AS event_timestamp",
    )
    users = session.range(100).selectExpr(
        "string(id) AS user_id", "'org_0001' AS organization_id"
    )
    assert "skew=true" in final_plan(
        cleaning.trusted_events(materialize(events), users), capsys
    )


def test_key_lookup_scan_size_is_independent_of_table_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = F.format_string("evt_%09d", "id").alias("key")

    def count_scanned_rows(num_rows: int) -> int:
        table = KeyedTable(
            session, str(tmp_path / str(num_rows)), "key string, id bigint", ["key"]
        )
        table.upsert(0, session.range(num_rows, numPartitions=2).select(key, "id"))
        # Look up the latest IDs, plus two late-arriving IDs from the start and middle of the key range.
        batch = (
            session.range(num_rows - 300, num_rows)
            .union(session.range(5, num_rows, num_rows // 2))
            .select(key)
        )
        matched_df = table.read(matching=batch)
        assert len(matched_df.collect()) == 302
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 302 <= count_scanned_rows(200_000) == count_scanned_rows(20_000) <= 4_000


def test_buying_signals_use_salted_join_for_hot_user_without_organization(
    strained, tmp_path, capsys
):
    users = strained.range(5).select(
        F.col("id").cast("string").alias("user_id"), F.lit("o").alias("organization_id")
    )
    raw_events = strained.range(500).select(
        F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") < 5, F.col("id"))
        .otherwise(0)
        .cast("string")
        .alias("user_id"),
        F.lit(None).cast("string").alias("organization_id"),
        F.lit("visit_pricing").alias("event_name"),
        F.lit("2026-08-10 12:00:00").alias("event_timestamp"),
    )
    job = BuyingSignals(strained, str(tmp_path), users)
    batch = materialize(job.transform(raw_events))
    assert "_salt" in final_plan(job.signals(batch), capsys)
    job.merge(batch, 0)
    assert (
        to_sorted_tuples(job.table.read(), "pricing_visits", "people") == [(500, 5)]
        and job.counted.read().count() == 505
    )
