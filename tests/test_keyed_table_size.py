"""Tests that per-event streaming state stays small on disk."""

from pyspark.sql import functions as F

from callsheet.sources.keyed_table import KeyedTable


def test_sorted_ids_take_under_three_bytes_each(spark, tmp_path):
    num_rows = 100_000
    table = KeyedTable(spark, str(tmp_path), "key string", ["key"])
    table.upsert(
        0,
        spark.range(num_rows, numPartitions=1).select(
            F.format_string("evt_%09d", "id").alias("key")
        ),
    )
    assert table.read().count() == num_rows
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * num_rows
    )
