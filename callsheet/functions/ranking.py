"""Exact ranks, row numbers and running totals that handle data skew.

A standard window sorts each group in a single task. That fails for very large groups, such as all accounts in a run or
a service user with a third of all events. Each function here therefore checks group sizes first. Small groups use a
standard window. Hot groups are split into ordered slices that are processed in parallel, then combined with the
carry-over from preceding slices (one row per slice). Both paths give the same result. Intermediate results are
materialized before being joined back, so Spark has size statistics and can avoid shuffling the large side.

``sized_by`` is an optional DataFrame that is cheaper to scan for group sizes, such as the raw table. It only needs a
subset of the ``partition_by`` columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.skew import detect_hot_groups, lookup, get_shuffle_partitions

_SLICES_PER_LOG_UNIT = 1024


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one running sum per entry of ``totals``, including the current row.

    ``slice_by`` assigns the rows of a hot group to slices. It must be non-decreasing in ``order_by`` order.
    """
    if _hot_group_condition(df, partition_by, sized_by) is None:
        return _with_cumulative_sums(df, totals, partition_by, order_by)
    return _sum_across_slices(materialize(df), totals, partition_by, order_by, slice_by)


def with_previous_non_null(
    df: DataFrame,
    name: str,
    value: Column,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows. See ``with_running_totals`` for arguments."""

    def previous_non_null(
        column: Column | str, keys: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(preceding_window)

    if _hot_group_condition(df, partition_by, sized_by) is None:
        return df.withColumn(name, previous_non_null(value, partition_by, order_by))
    keys = [*partition_by, "_slice"]
    sliced_df = materialize(df.withColumns({"_slice": slice_by, "_value": value}))
    carry_df = (
        sliced_df.groupBy(*keys)
        .agg(
            F.max_by(
                "_value", F.when(F.col("_value").isNotNull(), F.struct(*order_by))
            ).alias("_value")
        )
        .select(
            F.struct(*keys).alias("_key"),
            previous_non_null("_value", partition_by, ["_slice"]).alias("_carry"),
        )
    )
    return (
        sliced_df.join(
            materialize(carry_df.dropna(subset="_carry")),
            F.struct(*keys) == F.col("_key"),
            "left",
        )
        .withColumn(
            name, F.coalesce(previous_non_null("_value", keys, order_by), "_carry")
        )
        .drop("_slice", "_value", "_key", "_carry")
    )


def with_rank_counts(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    partition_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each (name, numeric column), add a struct of ``below`` (strictly smaller row count) and ``of`` (group size).

    Values and group keys must be non-null. Hot groups are pre-aggregated by distinct value, so a value shared by most
    rows is ranked only once.
    """
    if _hot_group_condition(df, partition_by, sized_by) is None:
        window = Window.partitionBy(*partition_by)
        group_size = F.count("*").over(window).alias("of")
        rows_below = {
            name: F.rank().over(window.orderBy(value)).cast("bigint") - 1
            for name, value in rank_cols.items()
        }
        return df.withColumns(
            {
                name: F.struct(count.alias("below"), group_size)
                for name, count in rows_below.items()
            }
        )

    ranked_df = df
    for name, value in rank_cols.items():
        value_ranks_df = materialize(
            _rank_distinct_values(df, value, partition_by).withColumnRenamed(
                "standing", name
            )
        )
        ranked_df = lookup(
            ranked_df, value_ranks_df, [*partition_by, value], sized_by=df
        )
    return ranked_df.select(*df.columns, *rank_cols)


def with_percent_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    partition_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each (name, numeric column), add the fraction of the group's other rows with a strictly smaller value."""
    percent_ranks = {
        name: F.col(name)["below"] / F.greatest(F.col(name)["of"] - 1, F.lit(1))
        for name in rank_cols
    }
    return with_rank_counts(df, rank_cols, partition_by, sized_by).withColumns(
        percent_ranks
    )


def with_row_number(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    is_hot = _hot_group_condition(df, partition_by, sized_by)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("bigint")
    )
    if is_hot is None:
        return df.withColumn(name, row_number)
    df = materialize(df)
    hot_df = _row_number_across_ranges(df.where(is_hot), name, partition_by, order_by)
    return df.where(~is_hot).withColumn(name, row_number).unionByName(hot_df)


def log_scale_bucket(value: Column) -> Column:
    """Map a number to an order-preserving bucket about 0.1% wide, suitable for long-tailed scores."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _SLICES_PER_LOG_UNIT)


def _hot_group_condition(
    df: DataFrame, partition_by: Sequence[str], sized_by: DataFrame | None
) -> Column | None:
    sizing_df = df if sized_by is None else sized_by
    return detect_hot_groups(
        sizing_df, [key for key in partition_by if key in sizing_df.columns]
    )


def _preceding_slices_window(partition_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_cumulative_sums(
    df: DataFrame,
    totals: Mapping[str, Column],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in totals.items()}
    )


def _sum_across_slices(
    df: DataFrame,
    totals: Mapping[str, Column],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    keys = [*partition_by, "_slice"]
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys)
    sliced_df = df.withColumn("_slice", slice_by)
    carry_cols = {
        f"_carry_{name}": F.sum(name).over(_preceding_slices_window(partition_by))
        for name in totals
    }
    # A group's first slice has no carry-over, so single-slice groups are excluded from the lookup table.
    carry_df = (
        sliced_df.groupBy(*keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(carry_cols)
        .select(join_key.alias("_key"), *carry_cols)
        .dropna(how="all", subset=list(carry_cols))
    )
    return (
        _with_cumulative_sums(sliced_df, totals, keys, order_by)
        .join(materialize(carry_df), join_key == F.col("_key"), "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carry_{name}", F.lit(0))
                for name in totals
            }
        )
        .drop("_slice", "_key", *carry_cols)
    )


def _rank_distinct_values(
    df: DataFrame, value: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return the rank counts for each distinct value in each group as a ``standing`` struct."""
    keys = [*partition_by, "_slice"]
    counts_df = df.groupBy(*partition_by, value).agg(F.count("*").alias("rows"))
    counts_df = materialize(
        counts_df.withColumn("_slice", log_scale_bucket(F.col(value)))
    )
    window_sums = {
        "carry": F.sum("rows").over(_preceding_slices_window(partition_by)),
        "of": F.sum("rows").over(Window.partitionBy(*partition_by)),
    }
    slice_stats_df = (
        counts_df.groupBy(*keys)
        .agg(F.sum("rows").alias("rows"))
        .withColumns(window_sums)
        .drop("rows")
    )
    rows_below = F.coalesce("carry", F.lit(0)) + F.col("up_to") - F.col("rows")
    return (
        _with_cumulative_sums(counts_df, {"up_to": F.col("rows")}, keys, [value])
        .join(slice_stats_df, keys)
        .select(
            *partition_by,
            value,
            F.struct(rows_below.alias("below"), "of").alias("standing"),
        )
    )


def _row_number_across_ranges(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number the rows of hot groups across range partitions, materialized so that task retries see the same ranges.

    The offsets are broadcast because they have at most one row per hot group plus one per task.
    """
    sort_cols = [*partition_by, *order_by]
    keys = [*partition_by, "_slice"]
    partitioned_df = materialize(
        df.repartitionByRange(get_shuffle_partitions(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    preceding_row_count = F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(partition_by)), F.lit(0)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.min("_row").alias("_first_row"), F.count("*").alias("_rows"))
        .select(
            F.struct(*keys).alias("_key"),
            (preceding_row_count - F.col("_first_row") + 1).alias("_offset"),
        )
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), F.struct(*keys) == F.col("_key"))
        .withColumn(name, F.col("_row") + F.col("_offset"))
        .drop("_slice", "_row", "_key", "_offset")
    )
