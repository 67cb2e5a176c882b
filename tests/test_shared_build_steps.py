"""Tests that the steps shared by every weekly build (staging, source checks and writes) avoid unnecessary work."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callsheet.functions import repeats
from callsheet.operators import staging
from callsheet.plans.marts import Inputs
from callsheet.sources.warehouse import Warehouse
from tests.compare import to_sorted_tuples
from tests.made_up import A, make_event


def test_staging_deduplicates_only_events_with_duplicate_keys(
    spark, data_dir, monkeypatch
):
    unique_events = [make_event("u1", A, "view_docs") for _ in range(200)]
    input_dir = data_dir(
        product_events=[*unique_events, unique_events[0] | {"project_id": "project_1"}]
    )
    dedup_input_counts = []
    expected = to_sorted_tuples(Inputs(spark, input_dir).staged_core("product_events"))
    original_dedup = staging.drop_copies

    def dedup_spy(table, raw_df):
        if table == "product_events" and any(
            input_dir in path for path in raw_df.inputFiles()
        ):
            dedup_input_counts.append(raw_df.count())
        return original_dedup(table, raw_df)

    monkeypatch.setattr(staging, "drop_copies", dedup_spy)
    inputs = Inputs(spark, input_dir)
    inputs.stage_once()
    assert (
        dedup_input_counts == [2]
        and to_sorted_tuples(inputs.staged_core("product_events")) == expected
    )


@pytest.mark.parametrize("repeated_keys", [0, 3, 30_000])
def test_bitmap_marks_all_duplicate_keys_with_few_false_positives(spark, repeated_keys):
    num_keys = 100_000
    ids_df = spark.range(num_keys).union(spark.range(repeated_keys))
    keys_df = ids_df.selectExpr("id", "if(id = 0, NULL, concat('evt_', id)) AS key")
    bitmap = repeats.DuplicateKeyBitmap(keys_df, "key")
    candidates_df = bitmap.marked(keys_df)
    unique_df = bitmap.unmarked(keys_df)
    assert unique_df.where(unique_df.id < repeated_keys).isEmpty()
    assert (
        candidates_df.count()
        == num_keys + repeated_keys - unique_df.count()
        <= 2.01 * repeated_keys
    )


def test_id_columns_are_written_without_dictionary_encoding(spark, tmp_path):
    users_df = spark.range(1000, numPartitions=1).selectExpr(
        "concat('user_', id % 50) AS user_id", "'free' AS plan_type"
    )
    Warehouse(spark, str(tmp_path)).replace("users", users_df)
    (path,) = Path(tmp_path).rglob("*.parquet")
    row_group = pq.read_metadata(path).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [False, True]
