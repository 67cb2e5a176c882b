"""Test the invariants of source mixing and shard assignment."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, count

import pytest
import xxhash
from pyspark.sql import functions as F

from callsheet.llm import mixing, sharding
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, prose

SOURCE_ROW_COUNTS = {"hot": 1500, "middling": 400, None: 150, "small": 60}


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    sources = [source for source, n in SOURCE_ROW_COUNTS.items() for _ in range(n)]
    return [
        (n, prose(n, rng.randint(1, 40)), "aa", source)
        for n, source in enumerate(sources)
    ]


def test_solve_exponent_matches_hand_computed_values():
    # With 900 and 100 tokens, the exponent 0.5 gives the weights 3/4 and 1/4, and so 2.5 epochs of the small source.
    entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    assert mixing.solve_exponent({900: 1, 100: 1}, 1000, entropy, 10) == pytest.approx(
        0.5
    )
    assert mixing.solve_exponent({900: 1, 100: 1}, 1000, 1.0, 2.5) == pytest.approx(0.5)
    assert mixing.solve_exponent({900: 1, 100: 1}, 1000, 0.1, 10) == 1
    with pytest.raises(ValueError, match="epochs"):
        mixing.solve_exponent({900: 1, 100: 1}, 5000, None, 4)


def test_mix_meets_target_entropy_and_source_budgets(spark, skewed_rows):
    mix = mixing.mix_sources(
        make_documents(spark, skewed_rows),
        target_entropy=1.8,
        budget=30_000,
        block_tokens=500,
    )
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()
    rows = mix.collect()
    weights = {row.source: row.weight for row in rows}
    sample_counts = Counter(row.doc_id for row in rows)
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.8)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and all(
        0 <= row.progress <= 1 for row in rows
    )
    for source, weight in weights.items():
        assert sum(
            row.n_tokens for row in rows if row.source == source
        ) == pytest.approx(weight * 30_000, abs=21)
        counts = [sample_counts[row[0]] for row in skewed_rows if row[3] == source]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4


def spark_hash(*values):
    """Reproduce Spark's ``xxhash64`` over the seed 0 followed by the given longs and strings."""
    state = xxhash.xxh64_intdigest(bytes(4), 42)
    for value in values:
        if value is not None:
            encoded = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little")
            )
            state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def read_until_quota(source, texts, quota, block_tokens):
    """Yield (doc_id, epoch) for each document in shuffled block order until the token quota is reached."""
    n_blocks = sum(len(text.split()) for text in texts.values()) // block_tokens + 1
    doc_hashes = {doc_id: spark_hash(doc_id, text) for doc_id, text in texts.items()}
    for epoch in count():
        sort_keys = [
            (spark_hash(source, epoch, h % n_blocks) % 2**64, h, doc_id)
            for doc_id, h in doc_hashes.items()
        ]
        for *_, doc_id in sorted(sort_keys):
            n_words = len(texts[doc_id].split())
            if n_words / 2 > quota:
                return
            quota -= n_words
            yield doc_id, epoch


def test_mix_matches_reference_sampler(spark, skewed_rows):
    by_source = {
        source: {row[0]: row[1] for row in skewed_rows if row[3] == source}
        for source in SOURCE_ROW_COUNTS
    }
    sqrt_sizes = {
        source: math.sqrt(len(" ".join(texts.values()).split()))
        for source, texts in by_source.items()
    }
    weights = {
        source: sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    expected = [
        sample
        for source, texts in by_source.items()
        for sample in read_until_quota(
            source, texts, round(weights[source] * 40_000), 500
        )
    ]
    entropy = -sum(weight * math.log2(weight) for weight in weights.values())
    mix = mixing.mix_sources(
        make_documents(spark, skewed_rows), entropy, budget=40_000, block_tokens=500
    )
    assert sorted(mix.select("doc_id", "epoch").collect()) == sorted(expected)


def test_unsegmented_scripts_count_one_token_per_character(spark):
    # Three synthetic sources of 900 tokens each.
    texts = {
        "japanese": "これは日本語の文章" * 100,
        "spaced": prose(0, 900),
        "both": "naïve—word 日本 " * 300,
    }
    docs = make_documents(
        spark,
        [(n, text, None, source) for n, (source, text) in enumerate(texts.items())],
    )
    actual = mixing.mix_sources(docs).select("n_tokens", "epoch", "weight").collect()
    assert actual == 3 * [(900, 0, pytest.approx(1 / 3))]


def test_mix_depends_on_seed_but_not_on_partitioning(
    spark, strained, skewed_rows, monkeypatch
):
    def collect_mix(docs, seed):
        return sorted(
            mixing.mix_sources(docs, max_epochs=2, seed=seed)
            .select("doc_id", "epoch", "progress")
            .collect()
        )

    baseline, reseeded = (
        collect_mix(make_documents(spark, skewed_rows), seed) for seed in (1, 2)
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert (
        collect_mix(make_documents(strained, skewed_rows[::-1]).repartition(5), 1)
        == baseline
        != reseeded
    )
    assert max(row.epoch for row in baseline) == 1


def test_mix_samples_edge_case_rows_once_when_exponent_is_one(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs, target_entropy=0).collect()
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS) and {
        row.note for row in rows
    } == {"extra"}
    assert mixing.mix_sources(odd_docs.where(F.col("text").isNull())).count() == 2
    assert mixing.mix_sources(no_docs).collect() == []


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 1
        )
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("id_step", [1, 0], ids=["copies", "repeated rows"])
def test_shards_are_balanced_despite_duplicate_text_skew(spark, skewed_rows, id_step):
    rows = skewed_rows + [(10_000 + n * id_step, prose(0, 20)) for n in range(1100)]
    shards = group_by_shard(
        sharding.assign_shards(make_documents(spark, rows), 8).collect()
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert sorted(row.doc_id for shard in shards.values() for row in shard) == [
        row[0] for row in rows
    ]
    assert max(abs(size - sum(sizes) / 8) for size in sizes) <= max(
        len(row[1]) + 1 for row in rows
    )


def test_shard_boundaries_match_global_sort_and_keep_small_groups_together(
    spark, large_dir
):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    # Every text appears three times, so each shard boundary falls on a group of duplicates.
    copies = docs.withColumn("copy", F.explode(F.lit([0, 1, 2])))
    key = F.shiftrightunsigned(F.xxhash64("text"), 11)
    groups = (
        sharding.assign_shards(copies, 8, tolerance=0)
        .groupBy(key)
        .agg(F.sum("size"), F.collect_set("shard"))
    )
    _, sizes, group_shards = zip(*sorted(groups.collect()))
    midpoints = [end - size / 2 for size, end in zip(sizes, accumulate(sizes))]
    assert list(group_shards) == [
        [int(midpoint // (sum(sizes) / 8))] for midpoint in midpoints
    ]


def test_shards_follow_custom_sort_key(strained, skewed_rows):
    sharded = sharding.assign_shards(
        make_documents(strained, skewed_rows),
        5,
        key=-F.pow("doc_id", 4),
        tolerance=0.05,
    )
    shards = group_by_shard(sharded.collect())
    assert [row.doc_id for shard in range(5) for row in shards[shard]] == [
        row[0] for row in skewed_rows
    ][::-1]
    sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.1)


def test_write_shards_round_trips_edge_case_rows(spark, odd_docs, no_docs, tmp_path):
    sharding.write_shards(odd_docs, 3, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert set(shards) <= {0, 1, 2}
    assert Counter(row[:4] for shard in shards.values() for row in shard) == Counter(
        EDGE_CASE_ROWS
    )
    assert sharding.assign_shards(no_docs, 3).collect() == []
