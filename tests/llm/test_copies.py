"""Test shingle-based and edit-distance near-duplicate detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm import edit_distance, fingerprints, linking, similarity_join
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, prose


def find_connected_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def all_pairs_join(rows):
    """Compare all pairs of rows and return a Counter of the expected (doc_id, class_id, n_links) tuples."""
    word_lists = [(row[1] or "").lower().encode().split() for row in rows]
    shingles = [
        {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    pairs = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if 9 * len(shingles[i] & shingles[j])
        >= 4 * (len(shingles[i]) + len(shingles[j]))
    ]
    link_counts = Counter(node for pair in pairs for node in pair)
    roots = find_connected_components(len(rows), pairs)
    ids = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in set(roots)
    }
    return Counter(
        (row[0], min(ids[roots[n]], default=None), link_counts[n])
        for n, row in enumerate(rows)
    )


def collect_similarity_join(docs, **options):
    clusters = similarity_join.cluster_near_duplicates(docs, **options).select(
        "doc_id", "class_id", "n_links"
    )
    return Counter(map(tuple, clusters.collect()))


def mutate_words(text, n_changes, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def test_similarity_join_handles_skewed_buckets_chains_and_shared_passages(
    strained, monkeypatch
):
    monkeypatch.setattr(similarity_join, "MAX_BROADCAST_TEXTS", 0)
    rng = random.Random(0)
    chain_words = prose(2, 400).split()
    texts = [prose(1, 200)] * 30 + [
        mutate_words(prose(1, 200), rng.choice([1, 1, 2, 3, 5, 8]), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[pos : pos + 120]) for pos in range(0, 200, 8)]
    texts += [
        prose(3, 80) + " " + prose(100 + n, rng.randint(3, 60)) for n in range(80)
    ]
    # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 79 falls below it.
    texts += [
        prose(4, 104),
        prose(4, 84),
        prose(5, 104),
        prose(5, 83),
        "Two  WORDS",
        "two words",
        "two more words",
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_similarity_join(
        make_documents(strained, rows), bucket_size=12, recall=0.99999
    ) == all_pairs_join(rows)


def test_revision_chain_comparisons_scale_with_link_count(spark, monkeypatch):
    words = prose(7, 13_000).split()
    n_revisions = 1_500
    verify = similarity_join._verified_pairs
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    # Each revision shares 188 of its 196 shingles with the next and 180 with the one after; the third is not a match.
    rows = [(n, " ".join(words[8 * n : 8 * n + 200])) for n in range(n_revisions)]
    monkeypatch.setattr(similarity_join, "_verified_pairs", count_and_verify)
    expected = Counter(
        (n, 0, min(n, 2) + min(n_revisions - 1 - n, 2)) for n in range(n_revisions)
    )
    assert (
        collect_similarity_join(make_documents(spark, rows), recall=0.9999) == expected
    )
    assert 2 * n_revisions < sum(pair_counts) < 8 * n_revisions


def test_chain_connected_to_dense_group_is_excluded_from_tiling(spark, monkeypatch):
    rng = random.Random(3)
    words = prose(7, 2_600).split()
    verify = similarity_join._verified_links
    member_counts = []

    def count_and_verify(members, *args):
        member_counts.append(members.count())
        return verify(members, *args)

    chain = [" ".join(words[8 * n : 8 * n + 200]) for n in range(300)]
    rows = list(
        enumerate(chain + [f"{chain[0]} new{rng.random()}" for _ in range(800)])
    )
    monkeypatch.setattr(similarity_join, "_verified_links", count_and_verify)
    # Use small blocks to simulate a large cluster: with few blocks, tiling is cheap and would include the chain too.
    assert collect_similarity_join(
        make_documents(spark, rows), bucket_size=12
    ) == all_pairs_join(rows)
    assert 800 <= sum(member_counts) < 830


def test_branching_splits_skewed_buckets_but_keeps_similar_pairs_and_duplicates_together(
    spark,
):
    # Synthetic data: 3,000 texts that take two thirds of their tokens from one passage, 50 of which have a
    # near-duplicate matching 80% of their tokens, plus 40 exact duplicates.
    rng = np.random.default_rng(0)
    n_tokens = similarity_join.N_MINHASHES

    def make_variants(tokens, n_rows, similarity):
        return np.where(
            rng.random((n_rows, n_tokens)) < similarity,
            tokens,
            rng.integers(0, 2**16, (n_rows, n_tokens)),
        )

    skewed_tokens = make_variants(1, 3_000, 2 / 3)
    tokens = np.vstack(
        [
            skewed_tokens,
            make_variants(skewed_tokens[:50], 50, 0.8),
            make_variants(2, 40, 1),
        ]
    ).astype("<u2")
    texts = spark.createDataFrame(
        [(n, row.tobytes()) for n, row in enumerate(tokens)], "node long, tokens binary"
    )
    n_runs, _, branch_tokens = similarity_join.plan_runs(0.8, 0.99, 2)
    members = similarity_join._split_into_buckets(
        materialize(texts), n_runs, (2,), branch_tokens, 30
    )
    buckets = [
        set(row.nodes)
        for row in members.groupBy("group")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    ]
    assert [nodes for nodes in buckets if 3_050 in nodes] == n_runs * [
        set(range(3_050, 3_090))
    ]
    # Without branching, the planned split leaves four ninths of the 3,000 texts in a single bucket per run.
    assert (
        sum(len(nodes) ** 2 for nodes in buckets) < n_runs * (3_000 * 4 / 9) ** 2 / 10
    )
    assert (
        len(
            {
                node
                for nodes in buckets
                for node in nodes
                if node < 50 and node + 3_000 in nodes
            }
        )
        >= 49
    )


def test_tiles_are_evenly_partitioned_in_one_shuffle(spark):
    members = spark.range(400).selectExpr(
        "0L AS group", "id AS node", "id >= 160 AS settled", "1 / 32 AS load"
    )
    tiles = linking.build_comparison_tiles(members)
    tiles_per_partition = Counter(
        row[0] for row in tiles.select(F.spark_partition_id()).collect()
    )
    # The five unsettled blocks form 15 tiles among themselves and 40 with the eight settled blocks.
    assert tiles_per_partition.total() == 55 and set(tiles_per_partition.values()) == {
        6,
        7,
    }


def test_disabling_link_counts_preserves_clusters(spark):
    rng = random.Random(1)
    rows = [(n, mutate_words(prose(1, 200), rng.randrange(7), rng)) for n in range(80)]
    clusters = similarity_join.cluster_near_duplicates(
        make_documents(spark, rows), bucket_size=12, recall=0.99999, count_links=False
    )
    assert sorted(clusters.select("doc_id", "class_id").collect()) == sorted(
        row[:2] for row in all_pairs_join(rows)
    )


def test_sample_clusters_match_brute_force_with_default_settings(spark, tiny_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    assert Counter(
        map(tuple, similarity_join.near_duplicate_clusters(spark, tiny_dir).collect())
    ) == all_pairs_join(rows)


def test_similarity_join_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_similarity_join(odd_docs) == all_pairs_join(EDGE_CASE_ROWS)
    assert not collect_similarity_join(no_docs)


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated = similarity_join.drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, 6, 7, 8, 8, None]
    )


def test_higher_recall_or_deeper_splits_require_more_runs():
    run_counts = [
        similarity_join.plan_runs(0.8, recall, depth)[0]
        for recall, depth in [(0.9, 4), (0.99, 4), (0.99, 8)]
    ]
    assert (
        run_counts == sorted(set(run_counts))
        and 1 - (1 - 0.8**8) ** run_counts[-1] >= 0.99
    )


def test_connected_components_merge_across_tasks(strained):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    pairs = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 66),
        (65, 66),
    ]
    edges = strained.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], linking.EDGE_SCHEMA
    )
    roots = find_connected_components(100, pairs)
    nodes = sorted({node for pair in pairs for node in pair})
    components = linking.connected_components(edges, edges_per_task=30)
    assert sorted(components.collect()) == [(node, roots[node]) for node in nodes]


def walked_tick_by_tick(text):
    (tape, starts, char_offsets), (breakpoints, sampled_ticks) = (
        fingerprints._random_bit_tape(),
        fingerprints._sampled_ticks(),
    )
    multipliers = iter(fingerprints._deterministic_random("bits", 512, "<u4").tolist())
    bits = []
    for start in starts.tolist():
        embedding, pos = [], 0
        while pos < len(text):
            char_offset = int(char_offsets[ord(text[pos])])
            pos += int(tape[(start + len(embedding) + char_offset) % len(tape)])
            embedding.append(char_offset)
        for tick in sampled_ticks[np.flatnonzero(breakpoints < len(embedding))[-1]]:
            bits.append(embedding[tick] * (next(multipliers) | 1) % 2**32 >> 31)
    return np.packbits(bits).tobytes().hex()


def test_fingerprints_match_reference_on_edge_cases(odd_docs, no_docs):
    actual = [
        row.fingerprint for row in fingerprints.add_fingerprints(odd_docs).collect()
    ]
    assert actual == [
        walked_tick_by_tick(row[1]) if row[1] else "0" * 128 for row in EDGE_CASE_ROWS
    ]
    assert fingerprints.add_fingerprints(no_docs).collect() == []
    assert fingerprints.fingerprint_texts([""]) == ["0" * 128]


def test_fingerprints_match_reference_with_skewed_text_lengths():
    texts = [prose(n, 5 * n * n) for n in range(1, 20)]
    assert fingerprints.fingerprint_texts(texts) == list(
        map(walked_tick_by_tick, texts)
    )


def test_fingerprint_similarity_reflects_text_overlap(spark):
    text = prose(1, 20_000)
    other_text = prose(2, 20_000)
    versions = [text, "x" + text, text[:60_000] + other_text[60_000:], other_text]
    pairs_df = make_documents(spark, list(enumerate(versions))).withColumn(
        "original", F.lit(text)
    )
    fingerprinted = fingerprints.add_fingerprints(
        pairs_df, {"text": "one", "original": "other"}
    )
    scores = fingerprinted.select(
        fingerprints.fingerprint_similarity(fingerprinted.one, fingerprinted.other)
    ).collect()
    identical, shifted, half_shared, unrelated = (row[0] for row in scores)
    assert (
        identical == 1
        and shifted > 0.9
        and half_shared == pytest.approx(0.55, abs=0.15)
        and unrelated < 0.25
    )


def test_edit_distance_clustering_finds_and_verifies_near_duplicates(strained):
    rng, rows, expected = random.Random(3), [], []
    for seed in range(8):
        original = prose(seed, 500)
        original_id = len(rows)
        for n in range(40 if seed == 0 else 3):
            pos = rng.randrange(len(original))
            edited = original[:pos] + rng.choice(["", "x", "xy"]) + original[pos + 1 :]
            rows.append((len(rows), edited if n else original))
            expected.append(original_id)
        # The fingerprint is nearly identical, but the edit distance exceeds the limit.
        rows.append((len(rows), original[:-12] + "q" * 12))
        expected.append(len(rows) - 1)
    clusters = fingerprints.cluster_by_edit_distance(
        make_documents(strained, rows), max_edits=4, block_size=8
    )
    assert [row.class_id for row in clusters.orderBy("doc_id").collect()] == expected


def reference_edit_distance(left, right):
    code_points = np.array(list(map(ord, right)))
    positions = np.arange(len(right) + 1)
    row = positions
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row[-1])


def add_typos(text, n_edits, rng):
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("", 1), ("x", 1), ("😀", 0)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def test_bounded_edit_distance_matches_reference_and_bounds_parity_differences():
    rng = random.Random(4)
    short_texts = [
        "".join(chars) for n in range(5) for chars in product("ab", repeat=n)
    ]
    pairs = [
        *product(short_texts, short_texts),
        *((prose(n, 9), add_typos(prose(n, 9), n % 12, rng)) for n in range(300)),
    ]
    for left, right in pairs:
        distance = reference_edit_distance(left, right)
        for limit in (0, 2, 8):
            assert edit_distance.bounded_edit_distance(left, right, limit) == (
                distance if distance <= limit else None
            )
        parity_diff = fingerprints.bigram_parities(left) ^ fingerprints.bigram_parities(
            right
        )
        assert np.bitwise_count(parity_diff.view(np.uint64)).sum() <= 4 * distance
    assert edit_distance.bounded_edit_distance("ab" * 10**6, "ba" * 10**6, 8) == 2


@pytest.mark.parametrize(
    "shortest, longest",
    [(80, 120), (120, 300), (300, 1_000), (1_000, 2_000), (2_000, 6_000)],
)
def test_banding_achieves_90_percent_recall_at_eight_edits(shortest, longest):
    rng = random.Random(5)
    originals = [
        prose(n, longest // 4)[: rng.randint(shortest, longest)] for n in range(200)
    ]
    texts = [*originals, *(add_typos(text, 8, rng) for text in originals)]
    bands = [
        {
            *fingerprints.short_text_bands(text, 8).tolist(),
            *((pos, fingerprint[pos : pos + 8]) for pos in range(0, 128, 8)),
        }
        for text, fingerprint in zip(texts, fingerprints.fingerprint_texts(texts))
    ]
    assert sum(bool(bands[n] & bands[n + 200]) for n in range(200)) >= 180
    assert sum(bool(bands[n] & bands[n + 1]) for n in range(199)) <= 4


def test_short_text_clusters_approximate_all_pairs_edit_distance(spark):
    rng = random.Random(6)
    originals = [prose(n, 60)[: 80 + 3 * n] for n in range(50)]
    texts = [
        *originals,
        *(add_typos(text, 8 if n % 5 else 16, rng) for n, text in enumerate(originals)),
    ]
    candidates = [
        (i, j)
        for i, j in combinations(range(100), 2)
        if abs(len(texts[i]) - len(texts[j])) <= 8
    ]
    expected_links = {
        (i, j)
        for i, j in candidates
        if reference_edit_distance(texts[i], texts[j]) <= 8
    }
    rows = fingerprints.cluster_by_edit_distance(
        make_documents(spark, list(enumerate(texts)))
    ).collect()
    actual_links = {
        (row.class_id, row.doc_id) for row in rows if row.class_id != row.doc_id
    }
    assert (
        actual_links <= expected_links
        and len(actual_links) >= 0.9 * len(expected_links) >= 36
    )


def test_compare_versions_bands_and_verifies_pairs(spark):
    text = prose(1, 2_000)
    pairs = [
        (text, text[:900] + text[902:]),
        (text, text[:-9] + "q" * 9),
        (text, text[::-1]),
        ("ab", None),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprint_columns = {"one": "of_one", "other": "of_other"}
    compared_df = fingerprints.compare_versions(pairs_df, fingerprint_columns)
    assert (
        compared_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    actual = compared_df.collect()
    assert [row.edits for row in actual] == [2, None, None, 2, 0]
    assert [row[:-1] for row in actual] == fingerprints.add_fingerprints(
        pairs_df, fingerprint_columns
    ).collect()


def test_edit_distance_clustering_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = Counter(
        (row.doc_id, row.class_id)
        for row in fingerprints.cluster_by_edit_distance(odd_docs, 2).collect()
    )
    singletons = [(5, 5), (6, 6), (7, 7), (8, 8), (8, 8), (None, None)]
    assert actual == Counter(
        [(1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (None, 3), *singletons]
    )
    assert fingerprints.cluster_by_edit_distance(no_docs).collect() == []
