"""Near-duplicate detection helpers for any similarity metric: bounded comparison tiles and connected components.

A *node* is the ID of a distinct text, so exact duplicates are compared only once.

Here and in the callers, aggregates are materialized before being joined back to their input rows. Spark then knows
their size and can split a skewed group across tasks, which it cannot do when the join reads the aggregate directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def build_comparison_tiles(members: DataFrame, *payload_cols: str) -> DataFrame:
    """Split candidate groups into bounded-size tiles, one per row, so that every pair to compare shares a tile.

    ``members`` has ``group``, ``node``, ``load`` (the fraction of a block that the member fills) and ``settled``.
    Settled members are already linked to each other, so they are paired only with unsettled (open) ones, which keeps
    large groups of near-duplicates cheap. A tile holds the ``members`` of blocks ``low`` and ``high``, with their
    ``payload_cols``. A group's tiles are assigned to tasks round-robin, so per-task counts differ by at most one.
    """
    settled = F.col("settled")
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(settled, 0).otherwise(F.col("load")))).alias("open_blocks"),
        F.ceil(F.sum(F.when(settled, F.col("load")).otherwise(0))).alias(
            "settled_blocks"
        ),
    )
    node_hash = F.xxhash64("node")
    block_id = F.when(settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    last_partner = F.when(settled, n_open).otherwise(n_open + n_settled) - 1
    # Tiles are small but compute-heavy, so fix the partition count instead of letting Spark coalesce by size.
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Block b forms a tile with each open block <= b, which gives a group's tiles contiguous indices.
    triangle_rows = F.least("high", n_open)
    tile_index = (
        F.shiftright(triangle_rows * (triangle_rows + 1), 1)
        + (F.col("high") - triangle_rows) * n_open
        + F.col("low")
    )
    return (
        members.join(materialize(block_counts.where(n_open > 0)), "group")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .withColumn(
            "task", F.pmod(F.hash("group") + tile_index, F.lit(n_tasks)).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "group", "low", "high")
        .agg(F.collect_list(F.struct("node", "block", *payload_cols)).alias("members"))
        .drop("task")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Link ``left`` to ``right`` by vectorized union-find and return the updated ``roots`` (each set's minimum)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in ``edges`` with its component's lowest node, ``root``. Edges must point to the lower node.

    In each iteration, every task reduces its partition of the edges to star graphs, and each node is then repointed to
    its root's root. The first iteration partitions the edges evenly, which leaves each node at most one edge per task.
    Later iterations partition by that node, so neither a high-degree node nor a large component's root causes skew.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if endpoints := [
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            for batch in batches
        ]:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = nodes[
                union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    edges = materialize(edges.select("node", "root"))
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned_edges = edges.repartition(n_tasks)
    while True:
        edges = materialize(partitioned_edges.mapInArrow(reduce_to_stars, EDGE_SCHEMA))
        # Converged once the edges form disjoint stars: no node has two roots, and no root points to another node.
        endpoints = edges.select(
            F.posexplode(F.array("root", "node")).alias("outer", "end")
        )
        conflict_flags = endpoints.groupBy("end").agg(
            ((F.max("outer") == 1) & (F.count("*") > 1)).alias("tangled")
        )
        if not conflict_flags.where(F.col("tangled")).count():
            return edges.unionByName(
                edges.select(F.col("root").alias("node"), "root").distinct()
            )
        parents = materialize(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        edges = edges.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        partitioned_edges = edges.repartition(n_tasks, "node")
