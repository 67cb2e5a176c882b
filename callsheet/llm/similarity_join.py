"""Near-duplicate detection by Jaccard similarity of word shingles, using a chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018):

1. Each distinct text gets a signature of 128 MinHash tokens. Two texts match on each token with probability equal to
   their similarity.
2. A run splits the texts into buckets on a few of those tokens. An oversized bucket samples its own tokens and is
   split recursively until it is small or its texts are so similar that a split would save no comparisons. Deep splits
   branch so that similar pairs are not lost. The number of runs is derived from the target recall.
3. The final buckets are searched by brute force on compact sketches, and the candidate matches form clusters.
4. Candidates are verified on their exact shingle sets, so there are no false positives or double-counted links. Dense
   clusters are compared in tiles without materializing their pairs as rows. A text with few bucket collisions, as in a
   chain of revisions, is compared only with the texts it collided with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm.batches import split_words, iter_text_slices
from callsheet.llm.linking import (
    EDGE_SCHEMA,
    connected_components,
    union_sets,
    build_comparison_tiles,
)

N_MINHASHES = 128
# A sketch packs four bits of each token into eight 64-bit integers: one per bit plane for each half of the tokens.
SKETCH_BITS = 4
BLOCK_SHINGLES = 500_000
# Below the planned levels, an oversized bucket is split along this many independent branches.
N_BRANCHES = 6
_MAX_BRANCH_MINHASHES = 8
# Tiling compares a text with every block of its cluster: wasteful if its buckets have under this many texts per block.
SPARSE_BUCKET_PER_BLOCK = 4
MAX_BROADCAST_TEXTS = 2_000_000

_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(bytes([n])) | 1 for n in range(N_MINHASHES)], np.uint32
)[:, None]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Floating-point tolerance for similarity comparisons, so that a pair exactly at the threshold is linked.
_ROUNDING_TOLERANCE = 1e-12


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's shingles of ``width`` lowercased words. A shorter text is one shingle."""
    for chunk in iter_text_slices(texts):
        words = split_words(chunk)
        lowercase_vocab = (
            pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )
        padding = np.maximum(width - words.counts, 0)
        ends = np.cumsum(words.counts + padding)
        padded = np.zeros(ends[-1], np.uint64)
        padded[
            np.arange(len(words.codes)) + (np.cumsum(padding) - padding)[words.owners]
        ] = hashes[words.codes]
        shingles = np.ones(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles + padded[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        for start, end in pairwise([0, *ends]):
            yield shingles[start : end - width + 1]


def _pair_survival_probability(collision_prob: float) -> float:
    """Return the probability that a pair shares a bucket at every depth, given the per-branch ``collision_prob``."""
    separation_prob = 0.0
    while (
        next_prob := (1 - collision_prob * (1 - separation_prob)) ** N_BRANCHES
    ) - separation_prob > 1e-9:
        separation_prob = next_prob
    return 1 - next_prob


def plan_runs(threshold: float, recall: float, depth: int) -> tuple[int, int, int]:
    """Return the number of runs, minimum matching sketch tokens and tokens per branching split needed to find a pair
    at the threshold with probability ``recall``. The last value is 0 if the threshold is too low for branching splits.

    Assumes the worst case: the pair's bucket is oversized in every run, is split on all ``depth`` tokens, and then
    branches indefinitely.
    """
    pmf = [
        math.comb(N_MINHASHES, k) * threshold**k * (1 - threshold) ** (N_MINHASHES - k)
        for k in range(N_MINHASHES + 1)
    ]
    min_matches = next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf > (1 - recall) / 10
    )
    # Even the least similar candidates must collide in clearly more than one branch on average.
    branch_tokens = sum(
        N_BRANCHES * (min_matches / N_MINHASHES) ** n > 1.25
        for n in range(1, _MAX_BRANCH_MINHASHES + 1)
    )
    recall_per_run = {
        k: (k / N_MINHASHES) ** depth
        * _pair_survival_probability((k / N_MINHASHES) ** branch_tokens)
        for k in range(min_matches, N_MINHASHES + 1)
    }
    for n_runs in range(1, 10_000):
        if (
            sum(
                pmf[k] * (1 - (1 - prob) ** n_runs)
                for k, prob in recall_per_run.items()
            )
            >= recall
        ):
            return n_runs, min_matches, branch_tokens
    raise ValueError(f"a recall of {recall} is out of reach; split on fewer tokens")


def _compute_minhashes(docs: DataFrame, width: int) -> DataFrame:
    """Materialize one row per distinct text: node, digest, copies, min ``doc_id``, shingle count, tokens and sketch."""

    @F.arrow_udf("n_shingles long, tokens binary, sketch array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_counts = []
        minhashes = np.full((len(texts), N_MINHASHES), 2**32 - 1, np.uint32)
        for row, shingles in zip(minhashes, shingle_hashes(texts, width)):
            shingle_counts.append(len(shingles))
            for start in range(0, len(shingles), 1024):
                np.minimum(
                    row,
                    (
                        _MINHASH_MULTIPLIERS
                        * shingles[start : start + 1024].astype(np.uint32)
                    ).min(axis=1),
                    out=row,
                )
        tokens = minhashes.astype("<u2")
        bits = (
            tokens.reshape(-1, 2, 1, 64)
            >> np.arange(SKETCH_BITS, dtype=np.uint16)[:, None]
            & 1
        )
        sketches = (
            np.packbits(bits.astype(np.uint8), axis=3)
            .view("<i8")
            .reshape(len(texts), -1)
        )
        columns = [shingle_counts, [row.tobytes() for row in tokens], list(sketches)]
        return pa.StructArray.from_arrays(
            map(pa.array, columns), ["n_shingles", "tokens", "sketch"]
        )

    signatures = docs.select(
        "doc_id", "digest", compute_signatures("text").alias("sample")
    )
    deduplicated = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("sample").alias("sample"),
    )
    node = F.monotonically_increasing_id().alias("node")
    return materialize(
        deduplicated.select(node, "digest", "first_id", "copies", "sample.*")
    )


def _extend_bucket_paths(members: DataFrame, n_tokens: int) -> DataFrame:
    """Extend each text's bucket path by ``n_tokens``. The bucket ID is a hash of the path and selects the next token."""
    for _ in range(n_tokens):
        position = 2 * F.pmod("group", F.lit(N_MINHASHES)).cast("int") + 1
        members = members.withColumn(
            "group", F.xxhash64("group", F.substring("tokens", position, F.lit(2)))
        )
    return members.drop("tokens")


def _find_shared_buckets(paths: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize one row per bucket of two or more texts, with its ``size`` and a ``pivot`` node."""
    sizes = paths.groupBy("group", *extra_columns).agg(
        F.count("*").alias("size"), F.min_by("node", F.xxhash64("node")).alias("pivot")
    )
    return materialize(sizes.where(F.col("size") > 1))


def _split_oversized_buckets(
    crowded: DataFrame, tokens: DataFrame, n_tokens: int, bucket_size: int
) -> list[DataFrame]:
    """Recursively split oversized buckets while doing so halves their pair count, and return the final buckets.

    Each split is first evaluated on counts alone, so near-duplicate groups, which it would only replicate, stay intact.
    """
    branches = F.array(
        *[F.xxhash64("group", F.lit(branch)) for branch in range(N_BRANCHES)]
    )
    parent_columns = F.col("group").alias("parent"), F.col("size").alias("parent_size")
    branched = crowded.join(tokens, "node").select(
        "node", "tokens", *parent_columns, F.explode(branches).alias("group")
    )
    paths = _extend_bucket_paths(branched, n_tokens)
    children = _find_shared_buckets(paths, "parent", "parent_size")
    pair_ratios = children.groupBy("parent").agg(
        F.sum((F.col("size") / F.col("parent_size")) ** 2).alias("left")
    )
    unsplittable = materialize(pair_ratios.where(F.col("left") > 0.5).select("parent"))
    unsplit = crowded.join(unsplittable.toDF("group"), "group", "left_semi")
    children = materialize(
        children.join(unsplittable, "parent", "left_anti").select(
            "group", "size", "pivot"
        )
    )
    if not children.count():
        return [unsplit]
    buckets = materialize(paths.select("group", "node").join(children, "group"))
    oversized = buckets.where(F.col("size") > bucket_size)
    sub_buckets = (
        []
        if oversized.isEmpty()
        else _split_oversized_buckets(oversized, tokens, n_tokens, bucket_size)
    )
    return [unsplit, buckets.where(F.col("size") <= bucket_size), *sub_buckets]


def _split_into_buckets(
    signatures: DataFrame,
    n_runs: int,
    splits: tuple[int, ...],
    branch_tokens: int,
    bucket_size: int,
) -> DataFrame:
    """Return all runs' final buckets of two or more texts: ``group``, ``node``, ``size`` and a ``pivot`` node."""
    tokens = signatures.select("node", "tokens")
    to_split = tokens.withColumn(
        "group", F.explode(F.array(*[F.xxhash64(F.lit(run)) for run in range(n_runs)]))
    )
    final_buckets = []
    for n_tokens in splits:
        paths = _extend_bucket_paths(to_split, n_tokens)
        buckets = materialize(paths.join(_find_shared_buckets(paths), "group"))
        oversized = buckets.where(F.col("size") > bucket_size)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, buckets)
        final_buckets.append(buckets.where(F.col("size") <= bucket_size))
        to_split = oversized.select("group", "node").join(tokens, "node")
    sub_buckets = (
        _split_oversized_buckets(oversized, tokens, branch_tokens, bucket_size)
        if branch_tokens
        else [oversized]
    )
    return reduce(
        DataFrame.unionByName,
        final_buckets,
        materialize(reduce(DataFrame.unionByName, sub_buckets)),
    )


def _sketches_agree(one: Column, other: Column, min_matches: int) -> Column:
    planes = [one[n].bitwiseXOR(other[n]) for n in range(2 * SKETCH_BITS)]
    halves = planes[:SKETCH_BITS], planes[SKETCH_BITS:]
    return (
        sum(F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), half)) for half in halves)
        <= N_MINHASHES - min_matches
    )


def _find_sparse_nodes(clustered: DataFrame, n_runs: int, block_size: int) -> DataFrame:
    """Return each ``node`` that is cheaper to compare with the texts in its buckets than with its whole cluster.

    This covers all texts in a cluster with small buckets, and the peripheral texts of a dense cluster.
    """
    blocks = F.col("blocks")
    collisions = F.col("company")
    clusters = clustered.groupBy("group").agg(
        F.sum(_block_load(block_size)).alias("blocks"),
        (F.avg(collisions) / n_runs).alias("mean_bucket"),
    )
    multi_block = clustered.join(materialize(clusters.where(blocks > 1)), "group")
    return materialize(
        multi_block.where(
            F.least("mean_bucket", collisions) < SPARSE_BUCKET_PER_BLOCK * blocks
        ).select("node")
    )


def _candidate_pairs(
    buckets: DataFrame,
    sparse_nodes: DataFrame,
    signatures: DataFrame,
    min_matches: int,
    bucket_size: int,
) -> DataFrame:
    """Return distinct pairs of ``node`` and lower ``root`` sharing a bucket and at least ``min_matches`` sketch tokens.

    Pairs with neither side in ``sparse_nodes`` are left to the tiled comparison.
    """
    members = buckets.join(
        materialize(buckets.join(sparse_nodes, "node").select("group").distinct()),
        "group",
    )
    members = members.join(
        sparse_nodes.withColumn("is_thin", F.lit(True)), "node", "left"
    ).join(signatures.select("node", "sketch"), "node")
    members = members.withColumns(
        {"settled": F.isnull("is_thin"), "load": F.lit(1 / bucket_size)}
    )
    tiles = build_comparison_tiles(materialize(members), "sketch", "settled")
    member = F.col("one")

    def is_candidate(other: Column) -> Column:
        needs_comparison = (other["node"] < member["node"]) & ~(
            member["settled"] & other["settled"]
        )
        return needs_comparison & _sketches_agree(
            member["sketch"], other["sketch"], min_matches
        )

    exploded = tiles.select("members", F.explode("members").alias("one"))
    return exploded.select(
        "one.node", F.explode(F.filter("members", is_candidate)["node"]).alias("root")
    ).distinct()


def _candidate_edges(
    buckets: DataFrame, signatures: DataFrame, min_matches: int, bucket_size: int
) -> DataFrame:
    """Return edges connecting all texts that share a bucket and at least ``min_matches`` sketch tokens."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            nodes, node_indices = np.unique(
                members.field("node").to_numpy(), return_inverse=True
            )
            sketches = (
                members.field("sketch")
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, 2, SKETCH_BITS)
            )
            roots = np.arange(len(nodes))
            rows = np.arange(len(members))
            tile_ends = np.repeat(np.cumsum(sizes), sizes)
            # Vectorized over all tiles: compare members at increasing offsets, skipping pairs already connected.
            for offset in count(1):
                rows = rows[rows + offset < tile_ends[rows]]
                if not len(rows):
                    break
                unconnected = rows[
                    roots[node_indices[rows]] != roots[node_indices[rows + offset]]
                ]
                mismatch_bits = np.bitwise_or.reduce(
                    sketches[unconnected] ^ sketches[unconnected + offset], axis=2
                )
                matched = unconnected[
                    np.bitwise_count(mismatch_bits).sum(axis=1)
                    <= N_MINHASHES - min_matches
                ]
                roots = union_sets(
                    roots, node_indices[matched], node_indices[matched + offset]
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
            )

    # A bucket that is still oversized is mostly near-duplicates. Texts that match its pivot are connected through it.
    sketches = signatures.select("node", "sketch")
    pivot_sketches = sketches.toDF("pivot", "pivot_sketch")
    oversized = (
        buckets.where(F.col("size") > bucket_size)
        .join(sketches, "node")
        .join(pivot_sketches, "pivot")
    )
    matches_pivot = _sketches_agree(F.col("sketch"), F.col("pivot_sketch"), min_matches)
    oversized = oversized.select(
        "group", "node", "pivot", "sketch", matches_pivot.alias("settled")
    )
    small = (
        buckets.where(F.col("size") <= bucket_size)
        .join(sketches, "node")
        .withColumn("settled", F.lit(False))
    )
    members = materialize(oversized.unionByName(small.drop("size")))

    pivot_edges = members.where(
        F.col("settled") & (F.col("node") != F.col("pivot"))
    ).select(
        F.greatest("node", "pivot").alias("node"),
        F.least("node", "pivot").alias("root"),
    )
    tiles = build_comparison_tiles(
        members.withColumn("load", F.lit(1 / bucket_size)), "sketch"
    )
    return (
        tiles.select("members")
        .mapInArrow(compare_sketches, EDGE_SCHEMA)
        .unionByName(pivot_edges)
    )


def _pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard similarity of each left set to each right set using incidence matrix products."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    chunk_size = max(1, 4_000_000 // max(len(left), len(right)))

    def iter_incidence_chunks(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        for start in range(0, len(shared), chunk_size):
            columns = shared[start : start + chunk_size]
            chunk = np.zeros((len(sets), len(columns)), np.float32)
            for row, shingles in zip(chunk, sets):
                in_range = shingles[
                    shingles.searchsorted(columns[0]) : shingles.searchsorted(
                        columns[-1], "right"
                    )
                ]
                indices = columns.searchsorted(in_range)
                row[indices[columns[indices] == in_range]] = 1
            yield chunk

    intersection_sizes = np.zeros((len(left), len(right)))
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right)
    ):
        intersection_sizes += left_chunk @ right_chunk.T
    return intersection_sizes / (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersection_sizes
    )


def _jaccard_similarity(text: str, pivot_text: str, width: int) -> Column:
    """Return the exact Jaccard similarity of two text columns, or 0 where the second is null."""

    @F.arrow_udf("double")
    def compute_similarity(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        similarities = np.zeros(len(texts))
        has_pivot = pivots.is_valid()
        encoded = pivots.filter(has_pivot).dictionary_encode()
        pivot_sets = [
            np.unique(shingles)
            for shingles in shingle_hashes(encoded.dictionary, width)
        ]
        rows = zip(
            np.flatnonzero(has_pivot),
            shingle_hashes(texts.filter(has_pivot), width),
            encoded.indices.to_numpy(),
        )
        for row, shingles, pivot in rows:
            text_set = np.unique(shingles)
            pivot_set = pivot_sets[pivot]
            intersection_size = len(
                np.intersect1d(text_set, pivot_set, assume_unique=True)
            )
            similarities[row] = intersection_size / (
                len(text_set) + len(pivot_set) - intersection_size
            )
        return pa.array(similarities)

    return compute_similarity(text, pivot_text)


def _verified_pairs(
    pairs: DataFrame, members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify only the given candidate pairs, returning the same schema as ``_verified_links``."""
    texts = members.select("node", "text", "copies")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("root", "root_text", "root_copies"), "root"
    )
    linked = text_pairs.where(
        _jaccard_similarity("text", "root_text", width)
        >= threshold - _ROUNDING_TOLERANCE
    )
    linked = materialize(
        linked.select("node", "root", "copies", F.col("root_copies").alias("links"))
    )
    return linked.drop("copies").union(linked.select("root", "root", "copies"))


def _block_load(block_size: int) -> Column:
    """Return the fraction of a block that a text occupies."""
    return F.least(
        F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_size)),
        F.lit(1.0),
    )


def _verified_links(
    members: DataFrame, width: int, threshold: float, core: float, block_size: int
) -> DataFrame:
    """Verify links within each cluster. Return ``node``, a ``root`` it is connected to, and a partial ``links`` count.

    In a large cluster, texts with a similarity of at least ``core`` to the pivot (its most central text) are treated
    as linked to each other, and are compared only with the remaining texts.
    """

    def compare_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sizes = (
                batch["members"].flatten(),
                pc.list_value_length(batch["members"]).to_numpy(),
            )
            nodes, blocks, copies = (
                members.field(name).to_numpy() for name in ("node", "block", "copies")
            )
            shingles = shingle_hashes(members.field("text"), width)
            roots = nodes.copy()
            links = np.zeros(len(nodes), np.int64)
            bounds = pairwise([0, *np.cumsum(sizes)])
            for (start, end), low, high in zip(
                bounds, batch["low"].to_numpy(), batch["high"].to_numpy()
            ):
                sets = {row: np.unique(next(shingles)) for row in range(start, end)}
                rows = start + np.argsort(nodes[start:end])
                left, right = np.flatnonzero(blocks[rows] == low), np.flatnonzero(
                    blocks[rows] == high
                )
                if len(left) and len(right):
                    similarities = _pairwise_jaccard(
                        [sets[row] for row in rows[left]],
                        [sets[row] for row in rows[right]],
                    )
                    adjacency = similarities >= threshold - _ROUNDING_TOLERANCE
                    adjacency = np.triu(adjacency, 1) if low == high else adjacency
                    links[rows[left]] += adjacency @ copies[rows[right]]
                    links[rows[right]] += copies[rows[left]] @ adjacency
                    left_idx, right_idx = np.nonzero(adjacency)
                    roots[rows] = nodes[
                        rows[
                            union_sets(
                                np.arange(len(rows)), left[left_idx], right[right_idx]
                            )
                        ]
                    ]
            yield pa.record_batch(
                {
                    "node": nodes[links > 0],
                    "root": roots[links > 0],
                    "links": links[links > 0],
                }
            )

    load = _block_load(block_size)
    pivot_text = F.max_by("text", F.struct("company", "copies", "node"))
    clusters = members.groupBy("group").agg(
        F.sum(load).alias("blocks"), pivot_text.alias("pivot_text")
    )
    pivots = materialize(clusters.where(F.col("blocks") > 1).drop("blocks"))
    is_core = (
        _jaccard_similarity("text", "pivot_text", width) >= core - _ROUNDING_TOLERANCE
    )
    members = members.join(pivots, "group", "left").withColumns(
        {"settled": is_core, "load": load}
    )
    members = materialize(members.drop("pivot_text"))

    core_members = members.where(F.col("settled"))
    core_sizes = core_members.groupBy("group").agg(
        F.sum("copies").alias("core_copies"), F.min("node").alias("root")
    )
    core_links = core_members.join(materialize(core_sizes), "group").select(
        "node", "root", (F.col("core_copies") - F.col("copies")).alias("links")
    )
    tile_links = build_comparison_tiles(members, "copies", "text").mapInArrow(
        compare_shingle_sets, f"{EDGE_SCHEMA}, links long"
    )
    return materialize(tile_links.unionByName(core_links))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    splits: tuple[int, ...] = (4, 4),
    bucket_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, adding ``class_id``, ``class_key`` and ``n_links`` to every document.

    Two rows are linked if the shingles of their full texts have a Jaccard similarity of at least ``threshold``.
    ``n_links`` counts the other rows that a row is linked to, and ``class_id`` is the lowest ``doc_id`` in its
    connected component. ``recall`` is the minimum probability of finding a link; links above the threshold or outside
    oversized buckets are almost always found. ``splits`` gives the number of tokens each initial level uses to split
    buckets larger than ``bucket_size``; buckets that remain oversized branch recursively to any depth.
    If ``count_links`` is false, ``n_links`` is omitted and a huge group of duplicates costs one comparison per text.

    Null texts are treated as empty. Texts shorter than a shingle are linked if their words are identical, and repeated
    rows are linked like any exact duplicates. With duplicate or null IDs, two clusters can share a ``class_id``;
    ``class_key``, which is null for unlinked rows, distinguishes them. Existing columns with these names are
    overwritten. Texts are never truncated, and a very long one gets its own block. Empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.drop("class_id", "class_key", "n_links").select(
        "doc_id",
        text.alias("text"),
        F.unhex(F.md5(text)).alias("digest"),
        F.struct("*").alias("row"),
    )
    signatures = _compute_minhashes(keyed, shingle_words)

    n_runs, min_matches, branch_tokens = plan_runs(threshold, recall, sum(splits))
    buckets = _split_into_buckets(
        signatures, n_runs, splits, branch_tokens, bucket_size
    )
    clusters = connected_components(
        _candidate_edges(buckets, signatures, min_matches, bucket_size)
    )

    # Fetch only the texts in a candidate cluster. The more bucket collisions a text has, the more central it is.
    collisions = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = clusters.withColumnRenamed("root", "group").join(
        signatures.drop("tokens", "sketch"), "node"
    )
    candidates = materialize(candidates.join(collisions, "node"))
    candidate_docs = keyed.join(
        (
            F.broadcast(candidates)
            if candidates.count() <= MAX_BROADCAST_TEXTS
            else candidates
        ),
        "digest",
    )
    candidate_docs = candidate_docs.where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    members = materialize(
        candidate_docs.select(
            "group", "node", "copies", "n_shingles", "company", "text"
        ).distinct()
    )
    # Jaccard distance is a metric, so texts within half the allowed distance of a pivot are all linked to each other.
    # For cluster membership alone, it is enough that each is linked to the pivot.
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    sparse_nodes = _find_sparse_nodes(candidates, n_runs, bucket_size)
    if sparse_nodes.count():
        pairs = _candidate_pairs(
            buckets, sparse_nodes, signatures, min_matches, bucket_size
        )
        dense_members = materialize(members.join(sparse_nodes, "node", "left_anti"))
        links = _verified_links(
            dense_members, shingle_words, threshold, core_threshold, bucket_size
        )
        links = links.unionByName(
            _verified_pairs(pairs, members, shingle_words, threshold)
        )
    else:
        links = _verified_links(
            members, shingle_words, threshold, core_threshold, bucket_size
        )

    components = connected_components(links.where(F.col("node") != F.col("root")))
    components = components.join(candidates.select("node", "first_id"), "node")
    class_ids = materialize(
        components.groupBy("root").agg(F.min("first_id").alias("class_id"))
    )
    linked = components.join(class_ids, "root").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    duplicates = signatures.join(linked.drop("first_id"), "node", "left").select(
        "digest",
        F.coalesce("root", "node").alias("class_key"),
        F.coalesce("class_id", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    duplicates = materialize(duplicates.where(F.col("n_links") > 0))
    labelled = keyed.join(
        (
            F.broadcast(duplicates)
            if duplicates.count() <= MAX_BROADCAST_TEXTS
            else duplicates
        ),
        "digest",
        "left",
    )
    count_columns = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    )
    return labelled.select(
        "row.*",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        "class_key",
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster: the lowest ``doc_id``, with ties broken by lowest text."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    clustered = cluster_near_duplicates(
        rows, threshold, shingle_words, count_links=False
    )
    singletons = clustered.where(F.col("class_key").isNull()).select("row")
    min_id_rows = clustered.where(
        F.col("class_key").isNotNull() & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    representatives = min_id_rows.groupBy("class_key").agg(
        F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    )
    return singletons.unionByName(representatives.select("row")).select("row.*")


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster ID and link count."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "n_links")
