"""Skew detection and salted joins for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import estimated_bytes, typed_literal

HOT_GROUP_ROWS_SETTING = "spark.callsheet.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000
MAX_HOT_GROUPS = 10_000
_SALTS_PER_HOT_GROUP = 8
_SAMPLED_ROWS_PER_HOT_GROUP = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_skew_ratios(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot group's key hash to the ratio of its row count to the threshold, largest group first.

    A DataFrame whose size in bytes is below the row threshold is assumed to have no hot groups. Otherwise group sizes
    are estimated from a sample. The estimate affects only partitioning, never results: a group that is missed, or that
    is not among the largest, takes the regular code path, which is equally exact.
    """
    row_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    keys_df = df.select(*keys)
    if estimated_bytes(keys_df) < row_threshold:
        return {}
    sample_threshold = min(row_threshold, _SAMPLED_ROWS_PER_HOT_GROUP)
    hot_groups = (
        keys_df.sample(sample_threshold / row_threshold, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
        .where(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_GROUPS)
    )
    return {
        key_hash: sample_count / sample_threshold
        for key_hash, sample_count in hot_groups
    }


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches groups too large for one task, or None if there are none."""
    skew_ratios = _estimate_skew_ratios(df, keys)
    return F.xxhash64(*keys).isin(list(skew_ratios)) if skew_ratios else None


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension (many-to-one), salting hot keys to spread their rows across tasks.

    ``how`` is inner, left, left_semi or left_anti. Each hot key gets salts in proportion to its row count, and only
    dimension rows with hot keys are replicated. ``sized_by`` is a cheaper DataFrame to estimate skew from. It should
    have roughly the same keys, such as the raw table that ``facts`` is derived from.
    """
    skew_ratios = _estimate_skew_ratios(facts if sized_by is None else sized_by, keys)
    if not skew_ratios:
        return facts.join(dimension, list(keys), how)
    key_hash = F.xxhash64(*keys)
    salt_counts = [
        round(ratio * _SALTS_PER_HOT_GROUP) for ratio in skew_ratios.values()
    ]
    salt_count_map = F.map_from_arrays(
        typed_literal(list(skew_ratios), "array<bigint>"),
        typed_literal(salt_counts, "array<int>"),
    )
    n_salts = F.when(
        key_hash.isin(list(skew_ratios)), salt_count_map[key_hash]
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), n_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")
