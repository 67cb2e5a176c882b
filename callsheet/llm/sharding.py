"""Range-partition documents into shards of equal byte size using histogram sort.

Instead of sampling, each round counts the exact bytes between a set of split points, and adds new ones only where a
shard boundary is not yet precise enough. The documents themselves are shuffled once, after the boundaries are final.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

SAMPLES_PER_BOUNDARY = 32
# A shard is sorted as many key ranges, each by one task. Past MAX_RANGES, ranges grow in size rather than in number.
RANGE_BYTES = 64 * 2**20
MAX_RANGES = 2**17
# Rows with the same key stay in one shard, unless they exceed this fraction of a shard or are too large for one task.
LARGE_GROUP_SHARE = 0.05


def _with_range(keyed: DataFrame, split_points: set[float]) -> DataFrame:
    """Add ``range``: the number of split points at or below ``key``, found by binary search."""
    splits = [-math.inf, *sorted(split_points), math.inf]
    return Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(keyed)


def _refine_ranges(
    keyed: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[Row], list[float]]:
    """Return sorted key ranges (min key, max key, row count and bytes) fine enough to place the shard boundaries.

    Also returns the skewed keys that have too many rows for that, since a single-key range cannot be split.
    """
    n_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_points = {0.0}
    while True:
        grouped = _with_range(keyed, split_points).groupBy("range")
        histogram = grouped.agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
        )
        ranges = sorted(histogram.collect(), key=lambda r: r.low)
        if not ranges:
            return ranges, []
        offsets = [0, *accumulate(r.size for r in ranges)]
        total_bytes = offsets[-1]
        max_range_bytes = max(
            min(RANGE_BYTES, total_bytes / (2 * n_partitions)), total_bytes / MAX_RANGES
        )
        part_counts = {
            i: math.ceil(2 * r.size / max_range_bytes)
            for i, r in enumerate(ranges)
            if r.size > max_range_bytes
        }
        for boundary in (
            total_bytes * shard / n_shards for shard in range(1, n_shards)
        ):
            i = bisect_right(offsets, boundary) - 1
            if (
                min(boundary - offsets[i], offsets[i + 1] - boundary)
                > tolerance * total_bytes / n_shards
            ):
                part_counts[i] = max(part_counts.get(i, 0), SAMPLES_PER_BOUNDARY)
        # A multi-key range is guaranteed to split, since its max key is one of the new split points.
        coarse_ranges = [(ranges[i], n_parts) for i, n_parts in part_counts.items()]
        new_points = [
            np.linspace(r.low, r.high, n_parts + 1)
            for r, n_parts in coarse_ranges
            if r.low < r.high
        ]
        if not new_points:
            max_key_bytes = min(
                LARGE_GROUP_SHARE * total_bytes / n_shards,
                max(RANGE_BYTES, total_bytes / MAX_RANGES),
            )
            return ranges, [
                r.low for r, _ in coarse_ranges if r.rows > 1 and r.size > max_key_bytes
            ]
        split_points = {r.low for r in ranges}.union(
            np.concatenate(new_points).tolist()
        )


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.0005
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` and ``slot`` (a gapless, 0-based position in the shard).

    Rows are ordered by ``key``, a finite number representable as a double, with null treated as 0. The default is a
    hash of the text, which randomizes the corpus order and keeps identical texts together. Each boundary is within
    ``tolerance`` (a fraction of a shard's bytes) of its ideal position, or else at the nearest key boundary. Rows with
    the same key, such as duplicates, are ordered by ``doc_id`` and go to one shard. Only skewed keys, over 5% of a
    shard or too large for one task, may have their rows ordered randomly and split across shards.

    A null text has size 1, and texts are never split. With few or very unevenly sized documents some shards are empty.
    Empty input gives empty output. Existing columns with the three output names are overwritten.
    """
    if key is None:
        key = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 11)
    keyed = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"),
        F.coalesce(key.cast("double"), F.lit(0.0)).alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
    )
    sizes = materialize(keyed.drop("row"))
    ranges, skewed_keys = _refine_ranges(sizes, n_shards, tolerance)
    if skewed_keys:
        # Salt the skewed keys, staying below the next key. Materialize so that a retry sees the same salted keys.
        next_key = {r.high: next_range.low for r, next_range in pairwise(ranges)}
        max_salt = min(next_key.get(k, 2 * abs(k) + 1) - k for k in skewed_keys) / 2
        is_skewed = F.col("key").isin(skewed_keys)
        salted = materialize(
            keyed.where(is_skewed).withColumn(
                "key", F.col("key") + max_salt * F.rand(0)
            )
        )
        keyed = keyed.where(~is_skewed).unionByName(salted)
        ranges, _ = _refine_ranges(
            sizes.where(~is_skewed).unionByName(salted.drop("row")), n_shards, tolerance
        )

    # Assign each range to the shard that contains its byte midpoint.
    total_bytes = sum(r.size for r in ranges)
    offset = 0
    shard_rows = [0] * n_shards
    assignments = []
    for range_id, r in enumerate(ranges, 1):
        shard = (2 * offset + r.size) * n_shards // (2 * total_bytes)
        assignments.append(
            {"range": float(range_id), "shard": shard, "first_slot": shard_rows[shard]}
        )
        offset, shard_rows[shard] = offset + r.size, shard_rows[shard] + r.rows
    schema = pa.schema(
        {"range": pa.float64(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    assignments = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments, schema)
    )

    sharded = _with_range(keyed, {r.low for r in ranges} or {0.0}).join(
        F.broadcast(assignments), "range"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id"))
        - 1
    )
    return sharded.select("row.*", "size", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents to the new directory ``path``, partitioned by shard, with each file sorted by slot."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Return a shard manifest with each document's shard, slot, size and text checksum.

    The sharding strategy (``law``) is ``bytes``. Changing the shard count recomputes all boundaries, so
    ``grown_shard`` cannot be guaranteed and is null.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
