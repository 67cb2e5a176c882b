"""Helpers for building, sizing and materializing DataFrames."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from callsheet import files
from callsheet.errors import CheckFailed
from callsheet.session import new_scratch_path, session_with

TASK_BYTES_SETTING = "spark.callsheet.taskBytes"
DEFAULT_TASK_BYTES = 8 * 2**20
# The optimizer's default estimate for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1
_BYTES_PER_SPLIT = 128 * 2**20
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, avoiding recomputation on reuse or executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_scratch_table(_scoped_tables.get(), df)


def materialize_in_small_tasks(df: DataFrame, bare_keys: bool = False) -> DataFrame:
    """Like ``materialize``, for queries that need far more memory than their compressed input or shuffle size suggests.

    By default, Spark gives each task more rows as the input grows, and hash tables or sorts of narrow rows take dozens
    of times their on-disk size. Here every shuffle gets one partition per ``spark.callsheet.taskBytes`` of input, and
    small partitions are coalesced only up to that size. Unlike ``repartition``, this still allows partial aggregation
    of hot keys before the shuffle.

    Set ``bare_keys`` if only IDs are shuffled. They compress to a few bytes each, so fewer partitions are coalesced.
    """
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_tasks = _scanned_bytes(df) // task_bytes
    if num_tasks <= 1:
        return materialize(df)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            task_bytes // 4 if bare_keys else task_bytes
        ),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
    }
    # Use a global temp view to share the DataFrame between sessions.
    view = f"frame_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    try:
        return _write_scratch_table(
            _scoped_tables.get(),
            df,
            session_with(spark, settings).table(f"{database}.{view}"),
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for high-cardinality columns (IDs and timestamps)."""
    high_cardinality_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp" or dtype == "string" and name.endswith("_id")
    ]
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in high_cardinality_cols
        }
    )


def _write_scratch_table(
    scope: list[str] | None, df: DataFrame, computed_as: DataFrame | None = None
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    table_writer(df if computed_as is None else computed_as).parquet(path)
    if scope is None:
        files.delete_on_exit(spark, path)
    else:
        scope.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized inside the block on block exit instead of application exit.

    Yields a ``materialize`` function bound to the enclosing scope, for results that must outlive the block.
    """
    scratch_paths: list[str] = []
    materialize_in_outer_scope = partial(_write_scratch_table, _scoped_tables.get())
    reset_token = _scoped_tables.set(scratch_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(reset_token)
        for path in scratch_paths:
            files.delete_scratch(spark, path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Use it only to choose between equivalent plans."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast this side of a join, avoiding a shuffle of the other side."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs. Unlike ``estimated_bytes``, it is not inflated by joins."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that is too small to use all cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if estimated_bytes(df) < parallelism * _BYTES_PER_SPLIT
        else df
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    The optimizer inlines an ordinary projection into every predicate that uses it. It cannot inline a generator, so
    exploding a one-element array ensures the expression is evaluated once per row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def typed_literal(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal of the given type from Python lists and dicts."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows without starting Python workers. Keys not in the schema are ignored."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise CheckFailed(f"{description} has more than {max_rows} rows")
    return rows


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))
