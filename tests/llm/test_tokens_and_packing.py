"""Test token counts and packed sequences against the tokenizers library."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from callsheet.llm import packing, token_counts
from tests.llm.made_up import EDGE_CASE_ROWS

# Combinations of these fragments cover every boundary case in the pre-tokenization rules.
FRAGMENTS = [
    *"'''srelvtmd   \n\n\t\ra1!.,é×\u00a0\u3000日😀\x1c\x85\x00²",
    "<|endoftext|>",
    "ll",
    "aaaa",
    "=====",
    "the",
]


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(0)
    fragment_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20))) for _ in range(20_000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    unicode_texts = [
        "a".join(map(chr, rng.choices(code_points, k=9))) for _ in range(1000)
    ]
    return [
        *fragment_texts,
        *unicode_texts,
        "x" + "'" * 1000 + "s",
        " " * 1001 + "'s",
        "'l" * 700 + "l",
        "a" * 3001,
    ]


def test_token_counter_matches_tokenizers_library(
    tokenizer_file, encode, awkward_texts
):
    counter = token_counts.TokenCounter(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    assert counter.count(awkward_texts).tolist() == [
        len(encode(text)) for text in awkward_texts
    ]


@pytest.mark.parametrize("chunk", [1, 2, 7])
def test_counts_are_independent_of_chunk_and_cache_size(
    tokenizer_file, encode, awkward_texts, monkeypatch, chunk
):
    monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", chunk)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_PIECES", 5)
    counter = token_counts.TokenCounter(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = awkward_texts[:3000]
    assert counter.count(texts).tolist() == [len(encode(text)) for text in texts]


def test_rejects_non_byte_level_tokenizers(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    for cls in (token_counts.TokenCounter, packing.WordEncoder):
        with pytest.raises(ValueError, match="byte-level"):
            cls(tokenizer_json)


def test_count_tokens_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, tokenizer_file, encode
):
    rows = token_counts.count_tokens(odd_docs, tokenizer_file).collect()
    assert [row.n_tokens for row in rows] == [
        len(encode(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert token_counts.count_tokens(no_docs, tokenizer_file).collect() == []


def test_document_token_counts_on_sample_data(spark, tiny_dir, encode):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n := len(encode(doc["text"])),
            n > 512,
        )
        for doc in docs
    ]
    assert sorted(
        token_counts.document_token_counts(spark, tiny_dir).collect()
    ) == sorted(expected)


def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_file, encode, awkward_texts
):
    encoder = packing.WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    expected = [encode(text) for text in awkward_texts]
    for _ in ("unknown", "remembered"):
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(awkward_texts))
        ] == expected
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


def search(lengths, capacity):
    bins = packing.pack_best_fit(np.argsort(lengths)[::-1].tolist(), lengths, capacity)
    n_best_fit_bins, sum_squares = len(bins), 0
    while packing.improve_bins_by_swaps(bins, lengths, capacity):
        sum_squares, prev_sum_squares = (
            sum(sum(lengths[item] for item in items) ** 2 for items in bins),
            sum_squares,
        )
        assert sum_squares > prev_sum_squares
    bins = packing.minimize_bins(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= capacity for items in bins)
    return n_best_fit_bins, len(bins)


def test_swaps_save_one_bin_over_best_fit():
    assert search([4, 4, 3, 3, 3, 3], 10) == (3, 2)


def test_swaps_approach_lower_bound_where_best_fit_does_not():
    rng = random.Random(1)
    lengths = [rng.randint(300, 900) for _ in range(5000)]
    n_best_fit_bins, n_optimized_bins = search(lengths, 2048)
    assert (
        n_optimized_bins <= 1.005 * sum(lengths) / 2048
        and n_best_fit_bins > 1.02 * n_optimized_bins
    )


def test_packing_preserves_token_ids_of_edge_case_rows(
    odd_docs, tokenizer_file, encode
):
    pieces = packing.tokenize_and_split(odd_docs, tokenizer_file, capacity=100)
    packed = packing.pack_pieces(pieces, capacity=100, group_pieces=300).cache()
    rows = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed).collect()
    }
    assert all(len(ids) <= 100 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(row.length for row in rows)

    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*encode(text), 0]
        bounds = [0, *range(len(ids) % 100 or 100, len(ids) + 1, 100)]
        expected.update(
            (doc_id, n, bounds[n], tuple(ids[bounds[n] : bounds[n + 1]]))
            for n in range(len(bounds) - 1)
        )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in rows
    )
    assert actual == expected


def test_sample_data_packs_contiguously_into_near_minimum_sequence_count(
    spark, small_dir
):
    sequences = defaultdict(list)
    for row in packing.packed_documents(spark, small_dir).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    sequence_lengths = []
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        sequence_lengths.append(sum(lengths))
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    )


def test_packing_plan_is_empty_for_empty_input(no_docs):
    assert packing.build_packing_plan(no_docs).collect() == []


def brute_force_min_bins(lengths, free_space, capacity):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidates = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
        if free >= first
    ]
    candidates.append((*free_space, capacity - first))
    return min(
        brute_force_min_bins(rest, candidate, capacity) for candidate in candidates
    )


def test_minimize_bins_nearly_always_matches_brute_force():
    rng, optimality_gaps = random.Random(0), Counter()
    for _ in range(300):
        lengths = [rng.randint(15, 60) for _ in range(8)]
        optimality_gaps[
            len(packing.minimize_bins(lengths, 100))
            - brute_force_min_bins(lengths, (), 100)
        ] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[1] <= 6
