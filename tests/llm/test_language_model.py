"""Test Katz backoff scores against a dict-based reference model, verified to sum to one in every context."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsheet.llm import count_tables, language_model
from callsheet.llm.language_model import FIXED_POINT_SCALE
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents

START, END = "<start>", "<end>"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.histories(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        count_of_counts = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.freed = [
            language_model.good_turing_discounts(
                [count_of_counts[k, n] for n in range(7)]
            )
            / FIXED_POINT_SCALE
            for k in range(order)
        ]
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.weight = cache(self.weight)

    def histories(self, text):
        tokens = [START, *tokenize(text)]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def weight(self, context):
        seen = self.followers.get(context, ())
        leftover_mass = 1 - math.fsum(
            self.probability(context, token) for token in seen
        )
        return (
            leftover_mass
            / (1 - math.fsum(self.probability(context[1:], token) for token in seen))
            if context
            else leftover_mass
        )

    def probability(self, context, token):
        if count := self.followers.get(context, {}).get(token):
            return (count - self.freed[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def scores(self, text):
        counts = self.followers[()]
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (self.totals.get((), 0) + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(self.probability(*ngram)) for ngram in self.histories(text)
        )
        return len(tokens), sum(token in counts for token in tokens), base_score, score


def assert_scores_match(actual, reference, rows):
    def sort_scores(scores):
        return sorted(scores, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))

    actual = sort_scores(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    )
    expected = sort_scores((row[0], *reference.scores(row[1])) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array([row[3:] for row in actual]) == pytest.approx(
        np.array([row[3:] for row in expected]), rel=1e-9
    )


def generate_trigram_texts(seed, n_texts):
    """Generate synthetic (doc_id, text) rows in which each word depends on the previous two."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        words = [0, 0]
        for _ in range(rng.randrange(30)):
            words.append((3 * words[-1] + words[-2] + int(rng.paretovariate(1.2))) % 40)
        texts.append(
            " ".join(
                f"w{word}" if rng.random() < 0.98 else f"Rare{rng.randrange(99)}"
                for word in words[2:]
            )
        )
    return list(enumerate(texts, 1000 * seed))


def test_good_turing_discounts_sum_to_singleton_mass():
    n = [0, 1200, 300, 120, 60, 36, 20]
    discounts = language_model.good_turing_discounts(n) / FIXED_POINT_SCALE
    # Good-Turing adjusts a count of 1 to 2 * 300 / 1200, and the Katz cutoff correction is 6 * 20 / 1200.
    assert discounts[1] == pytest.approx(
        1 - (0.5 - 0.1) / (1 - 0.1), abs=1 / FIXED_POINT_SCALE
    )
    assert (
        discounts[:6] @ n[:6] == pytest.approx(n[1], rel=1e-3)
        and discounts[6] == 1 / FIXED_POINT_SCALE
    )
    assert list(
        language_model.good_turing_discounts([0, 0, 9, 0, 0, 0, 0])[1:6]
    ) == 5 * [FIXED_POINT_SCALE // 2]


@pytest.mark.parametrize("starts", [[0], [0, 1], [0, 1, 2]])
def test_pack_entries_round_trip(starts):
    entries = np.array([[0, 255, 256], [0, 0, 0], [2**62, 1, 2**32]])
    packed = pa.concat_arrays(
        [
            count_tables.pack_entries(entries, starts),
            count_tables.pack_entries(0 * entries),
        ]
    )
    assert np.array_equal(
        count_tables.unpack_entries(packed), np.hstack([entries, 0 * entries])
    )


@pytest.mark.parametrize("bits", [0, 3, 17, 26, 36])
def test_key_grouping_matches_lexsort_for_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    keys = rng.choice(rng.integers(2**bits, size=6), (4, 3000))
    order, is_first = count_tables._sort_and_group_keys(keys)
    assert np.array_equal(order, np.lexsort(keys[::-1]))
    assert np.array_equal(keys[:, order[is_first]], np.unique(keys, axis=1))


@pytest.mark.parametrize("order", [1, 4])
def test_sharded_scores_match_normalized_reference_model(strained, order):
    train_rows = generate_trigram_texts(1, 150) + [(7, "w1 w2 w3")] * 80
    rows = train_rows + generate_trigram_texts(2, 400)
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    corpus = train_rows + generate_trigram_texts(3, 20)
    model, scores = language_model.train_and_score(
        make_documents(strained, corpus), F.col("doc_id") < 3000, order, 3_000
    )
    assert_scores_match(scores.collect(), reference, corpus)
    assert model.vocabulary.layout.n_shards > 3
    assert_scores_match(
        language_model.score_texts(
            make_documents(strained, rows), model, 1_500
        ).collect(),
        reference,
        rows,
    )
    vocabulary = [*reference.followers[()], b"unknown"]
    for context in [*reference.followers, (b"never", b"seen", b"w1")[4 - order :]]:
        assert math.fsum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1, abs=1e-9)


def test_held_out_trigram_score_exceeds_unigram_and_reversed_text_scores():
    reference = ReferenceKatzModel(
        [text for _, text in generate_trigram_texts(1, 2000)], 3
    )
    held_out = [text for _, text in generate_trigram_texts(2, 100)]
    _, _, base_score, score = np.sum(
        [reference.scores(text) for text in held_out], axis=0
    )
    reversed_score = sum(
        reference.scores(" ".join(text.split()[::-1]))[3] for text in held_out
    )
    assert reversed_score < base_score < 1.5 * score


def test_document_likelihoods_match_reference_with_one_seventh_held_out(
    spark, tiny_dir
):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    actual = language_model.document_likelihoods(spark, tiny_dir).collect()
    assert_scores_match(actual, reference, rows)
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert {row.train_tokens for row in actual} == {reference.totals[()]}


def test_scoring_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model, scores = language_model.train_and_score(
        odd_docs, F.col("doc_id") < 8, order=2
    )
    reference = ReferenceKatzModel(
        [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id in range(8)], 2
    )
    assert_scores_match(scores.collect(), reference, EDGE_CASE_ROWS)
    assert (
        language_model.score_texts(no_docs, model).isEmpty()
        and language_model.train_and_score(no_docs)[1].isEmpty()
    )
    untrained_scores = language_model.train_and_score(odd_docs, F.lit(False), order=2)[
        1
    ].collect()
    assert [
        (row.n_known, row.base_score, row.score, row.perplexity)
        for row in untrained_scores
    ] == [(0, 0, 0, 1)] * 12
