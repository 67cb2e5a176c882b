"""Score text likelihood with an n-gram language model using Katz backoff.

Based on Katz, "Estimation of probabilities from sparse data" (1987). A token observed after its context gets its
relative frequency in that context, minus a Good-Turing discount. Any other token gets its probability under the next
shorter context, times a backoff weight that redistributes exactly the discounted probability mass.

A text is tokenized into ASCII-lowercased words followed by an end token, which is also the context of the first word.
Words are identified by a 64-bit hash. Neither words nor n-grams are pruned, so the model grows with the corpus: it is
stored as one partitioned table per n-gram length and is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize, scratch_scope
from callsheet.llm.batches import split_words, iter_text_slices
from callsheet.llm.count_tables import (
    BLOCK_SCHEMA,
    LookupResults,
    CountTable,
    Entries,
    TableLayout,
    count_and_look_up,
    look_up,
    map_blocks,
    pack_entries,
    aggregate_counts,
    unpack_entries,
)
from callsheet.session import session_settings

UNKNOWN, END, FIRST_WORD = range(3)
# Counts above this threshold are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Discounts are fixed-point integers with this many units per count, so their sums are exact in any order.
FIXED_POINT_SCALE = 2**10
# A task needs about 40 times this much memory. Every block sends a shuffle record to every shard, so for terabytes of
# text use the largest blocks that fit in executor memory.
BLOCK_BYTES = 6 * 2**20
# Every step materializes its output, so its shuffle files can be cleaned up immediately.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_TEXT_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, doc_ids array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MATCHED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, scores array<struct<{_SCORE_SCHEMA}>>"


class Discounts(NamedTuple):
    """Discounts and summary statistics for all n-grams of one length."""

    freed: (
        np.ndarray
    )  # fixed-point discount, indexed by count; the last entry applies to all reliable counts
    n_distinct: int
    n_total: int
    freed_total: int

    def split(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split n-gram counts into discounted counts and discounts, both in fixed-point units."""
        discounts = self.freed.take(counts, mode="clip")
        return counts * FIXED_POINT_SCALE - discounts, discounts


class KatzModel(NamedTuple):
    """A Katz backoff model. ``vocabulary`` maps words to ids; each sequence has one item per n-gram length, from 1.

    A context's backoff weight is stored as two exact sums over the tokens observed after it: their discounts, and their
    discounted counts under the next shorter context.
    """

    vocabulary: CountTable
    counts: Sequence[CountTable]
    discounts: Sequence[Discounts]
    backoffs: Sequence[CountTable]


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Compute fixed-point Good-Turing discounts, indexed by count, from the number of n-grams with each count.

    Falls back to half a count when the data is too sparse or irregular to give a valid discount. Reliable counts are
    discounted by a single fixed-point unit, only so that every context reserves some mass for unseen tokens.
    """
    n = np.asarray(counts_of_counts, float)
    max_count = MAX_DISCOUNTED_COUNT
    counts = np.arange(1, max_count + 1)
    with np.errstate(all="ignore"):
        correction = (max_count + 1) * n[max_count + 1] / n[1]
        ratios = ((counts + 1) * n[counts + 1] / (counts * n[counts]) - correction) / (
            1 - correction
        )
    discounts = np.where(
        (ratios > 0) & (ratios < 1) & (correction < 1), counts * (1 - ratios), 0.5
    )
    return np.array(
        [
            0,
            *np.clip(
                np.rint(discounts * FIXED_POINT_SCALE),
                1,
                counts * FIXED_POINT_SCALE - 1,
            ),
            1,
        ],
        np.int64,
    )


def _build_text_blocks(
    docs: DataFrame, train_filter: Column, block_bytes: int
) -> DataFrame:
    """Tokenize whole texts into materialized blocks, with each block's distinct words as its entries.

    ``codes`` holds the dictionary code of the word at each position and whether it is used for training.
    """

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"], block_bytes // 8):
                buffer.append(
                    batch.slice(offset, len(texts)).set_column(0, "text", texts)
                )
                offset += len(texts)
                if sum(chunk.nbytes for chunk in buffer) >= block_bytes:
                    yield pa.concat_batches(buffer)
                    buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches):
            words = split_words(pc.ascii_lower(block["text"]))
            # The end token has code 0 and is represented by the empty string, which is never a word.
            vocabulary = [b"", *words.vocabulary.cast(pa.binary()).to_numpy(False)]
            codes = np.insert(words.codes + 1, np.cumsum(words.counts), 0)
            train_mask = np.repeat(block["learned"].to_numpy(), words.counts + 1)
            hashes = (
                np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "<u8")
                .view("<u4")
                .reshape(-1, 2)
                .T
            )
            entries = [*hashes.astype(np.int64), np.bincount(codes)]
            doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
            yield pa.record_batch(
                {
                    "entries": pack_entries(entries),
                    "codes": pack_entries([codes, train_mask]),
                    "doc_ids": doc_ids,
                }
            )
            pa.default_memory_pool().release_unused()

    projected = docs.select(
        "text",
        F.col("doc_id").cast("long"),
        F.when(train_filter, 1).otherwise(0).alias("learned"),
    )
    blocks = projected.mapInArrow(
        tokenize, "entries binary, codes binary, doc_ids array<long>"
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _assign_word_ids(counts: np.ndarray, shard: int, n_shards: int) -> np.ndarray:
    """Assign ids within a vocabulary shard by descending count, so frequent words take fewer bytes."""
    return (
        FIRST_WORD + np.argsort(np.argsort(-counts, kind="stable")) * n_shards + shard
    )


def _encode_blocks(text_blocks: DataFrame, word_ids: LookupResults) -> DataFrame:
    """Re-encode each block's entries as two rows: token ids in text order, and a training flag for each token."""

    def encode_block(
        block: pa.Table, words: np.ndarray, block_word_ids: np.ndarray
    ) -> pa.Table:
        codes, train_mask = unpack_entries(block["codes"])
        tokens = np.append(END, block_word_ids[0, 1:]).take(codes)
        return pa.table(
            {
                "block": block["block"],
                "entries": pack_entries([tokens, train_mask]),
                "doc_ids": block["doc_ids"],
            }
        )

    return map_blocks(text_blocks, encode_block, _TEXT_BLOCK_SCHEMA, [word_ids])


def _extract_ngrams(length: int, entries: np.ndarray) -> Entries:
    """Return the n-gram ending at each token of a block. The first text's context wraps around to the block's end."""
    tokens = np.pad(entries[0], (length - 1, 0), "wrap")
    return [tokens[start : start + entries.shape[1]] for start in range(length)]


def _training_occurrences(length: int, entries: np.ndarray) -> Entries:
    """Return a block's n-grams, each with a count of 1 if it lies within a single training text and 0 otherwise."""
    ngrams = _extract_ngrams(length, entries)
    return [
        *ngrams,
        reduce(
            lambda mask, inner_tokens: mask * (inner_tokens != END),
            ngrams[1:-1],
            entries[1],
        ),
    ]


def _compute_discounts(table: CountTable) -> Discounts:
    n_keys = table.layout.n_keys
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histogram(shard: pa.Table, entries: np.ndarray) -> pa.Table:
        bins = np.minimum(entries[n_keys], n_bins - 1)
        totals = np.bincount(bins, entries[n_keys]).astype(np.int64)
        return pa.table(
            {"times": np.arange(len(totals)), "n": np.bincount(bins), "total": totals}
        )

    histograms = map_blocks(
        table.shards, build_histogram, "times long, n long, total long"
    )
    n, totals = np.zeros((2, n_bins), np.int64)
    for count, *sums in histograms.groupBy("times").sum("n", "total").collect():
        n[count], totals[count] = sums
    discounts = good_turing_discounts(n)
    return Discounts(
        discounts,
        int(n.sum()),
        int(totals.sum()),
        int(n @ discounts.take(range(n_bins), mode="clip")),
    )


def _compute_backoff_sums(
    ngrams: CountTable,
    lower_ngrams: CountTable,
    discounts: Discounts,
    lower_discounts: Discounts,
) -> CountTable:
    """Compute and materialize the sums that define the backoff weight of each context in ``ngrams``."""
    length = ngrams.layout.n_keys
    layout = TableLayout(length - 1, n_values=2, n_shards=ngrams.layout.n_shards)

    def compute_terms(entries: np.ndarray, suffixes: np.ndarray) -> Entries:
        return [
            *entries[: length - 1],
            discounts.split(entries[length])[1],
            lower_discounts.split(suffixes[0])[0],
        ]

    with scratch_scope(ngrams.shards.sparkSession) as persist:
        suffix_counts = look_up(
            ngrams.shards, lambda entries: entries[1:length], lower_ngrams
        )
        return CountTable(
            persist(
                aggregate_counts(ngrams.shards, compute_terms, layout, suffix_counts)
            ),
            layout,
        )


def _longest_match_probabilities(
    counts: Sequence[np.ndarray], discounts: Sequence[Discounts]
) -> np.ndarray:
    """Return each token's discounted probability under the longest context it was observed after.

    ``counts`` holds the counts of the n-grams ending at each token, from length 1 up, so a context's count is found at
    the previous token.
    """
    is_seen = counts[-1] > 0
    discounted_counts = discounts[-1].split(counts[-1])[0]
    stats = discounts[-1]
    if len(counts) > 1:
        lower_probs = _longest_match_probabilities(counts[:-1], discounts[:-1])
        return np.divide(
            discounted_counts,
            FIXED_POINT_SCALE * np.roll(counts[-2], 1),
            out=lower_probs,
            where=is_seen,
        )
    if not stats.n_total:
        return np.ones(len(is_seen))
    return np.where(is_seen, discounted_counts, stats.freed_total) / (
        FIXED_POINT_SCALE * stats.n_total
    )


def _score_longest_matches(
    blocks: DataFrame, counts: Sequence[LookupResults], discounts: Sequence[Discounts]
) -> DataFrame:
    """Compute each block's ``scores`` before backoff weights, with the tokens that backed off as its entries.

    The entry rows are: the context, its counts from length 1 up, the longest match length, and the text index.
    """

    def score_block(
        block: pa.Table, entries: np.ndarray, *lookups: np.ndarray
    ) -> pa.Table:
        ngram_counts = [values[0] for values in lookups]
        starts = np.flatnonzero(np.roll(entries[0], 1) == END)
        per_token = {
            "n_tokens": np.ones_like(ngram_counts[0]),
            "n_known": np.sign(ngram_counts[0]),
            "base_score": np.log10(
                (ngram_counts[0] + 1)
                / (discounts[0].n_total + discounts[0].n_distinct + 1)
            ),
            "score": np.log10(_longest_match_probabilities(ngram_counts, discounts)),
        }
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        per_text = pa.record_batch(
            {"doc_id": block["doc_ids"][0].values, **sums}
        ).to_struct_array()
        unseen_indices = np.flatnonzero(ngram_counts[-1] == 0)
        backoff_entries = [
            *(
                words[unseen_indices]
                for words in _extract_ngrams(len(ngram_counts), entries)[:-1]
            ),
            *(order_counts[unseen_indices - 1] for order_counts in ngram_counts[:-1]),
            sum(np.sign(order_counts[unseen_indices]) for order_counts in ngram_counts),
            starts.searchsorted(unseen_indices, "right") - 1,
        ]
        scores = pa.ListArray.from_arrays([0, len(starts)], per_text)
        return pa.table(
            {
                "block": block["block"],
                "entries": pack_entries(backoff_entries),
                "scores": scores,
            }
        )

    return map_blocks(blocks, score_block, _MATCHED_BLOCK_SCHEMA, counts)


def _apply_backoff_weights(matched: DataFrame, model: KatzModel) -> DataFrame:
    """Apply the backoff weight of every context a token was not observed after, and materialize the final scores."""
    max_context_length = len(model.backoffs)
    n_total = model.discounts[0].n_total

    def extract_context(length: int, backoff_entries: np.ndarray) -> Entries:
        return backoff_entries[max_context_length - length : max_context_length]

    def finalize_scores(
        block: pa.Table, backoff_entries: np.ndarray, *sums: np.ndarray
    ) -> pa.Table:
        *context_counts, longest_match, text_indices = backoff_entries[
            max_context_length:
        ]
        totals = [np.full(len(text_indices), n_total), *context_counts]
        log_weights = np.zeros(len(text_indices))
        for length, (discount_sum, lower_sum) in enumerate(sums, 1):
            # A context with no observed continuations has weight 1.
            idx = np.flatnonzero((longest_match <= length) & (discount_sum > 0))
            remaining_mass = (
                FIXED_POINT_SCALE * totals[length - 1][idx] - lower_sum[idx]
            ) / totals[length - 1][idx]
            log_weights[idx] += np.log10(
                discount_sum[idx] / totals[length][idx] / remaining_mass
            )
        scores = pa.Table.from_struct_array(block["scores"][0].values)
        score = scores["score"].to_numpy() + np.bincount(
            text_indices, log_weights, len(scores)
        )
        return scores.drop_columns("score").append_column("score", [score])

    with scratch_scope(matched.sparkSession) as persist:
        sums = [
            look_up(matched, partial(extract_context, length), table)
            for length, table in enumerate(model.backoffs, 1)
        ]
        scores = persist(map_blocks(matched, finalize_scores, _SCORE_SCHEMA, sums))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def train_and_score(
    docs: DataFrame,
    train_filter: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Train a model on the full texts matching ``train_filter`` (default: all) and score every row like ``score_texts``.

    All n-grams of up to ``order`` tokens are counted in the same shuffle that looks up their counts for each text.
    Duplicate rows are counted each time they occur. With no training data, the model has no known tokens and assigns
    every text probability 1. The result is independent of input partitioning.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    lengths = range(1, order + 1)
    with session_settings(spark, _SPARK_CONF):
        with scratch_scope(spark) as persist:
            with scratch_scope(spark) as persist_tokens:
                text_blocks = _build_text_blocks(
                    docs,
                    F.lit(True) if train_filter is None else train_filter,
                    block_bytes,
                )
                vocabulary, word_ids = count_and_look_up(
                    text_blocks, lambda words: words, 2, persist, _assign_word_ids
                )
                blocks = persist_tokens(_encode_blocks(text_blocks, word_ids))
            counts, lookups = zip(
                *[
                    count_and_look_up(
                        blocks, partial(_training_occurrences, n), n, persist
                    )
                    for n in lengths
                ]
            )
            discounts = list(map(_compute_discounts, counts))
            matched = persist(_score_longest_matches(blocks, lookups, discounts))
        # Process the longest contexts first because they need the most scratch space.
        backoffs = [
            _compute_backoff_sums(
                counts[n], counts[n - 1], discounts[n], discounts[n - 1]
            )
            for n in lengths[-2::-1]
        ]
        model = KatzModel(vocabulary, counts, discounts, backoffs[::-1])
        return model, _apply_backoff_weights(matched, model)


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary token count, and the log10 probability of its text.

    ``score`` is the log10 probability under the model, which maps all unknown words to one token, and ``perplexity`` is
    the corresponding per-token perplexity. ``base_score`` is a baseline from a unigram model with add-one smoothing.

    Null text is treated as empty, i.e. just the end token. Duplicate rows and null ids each produce an output row,
    empty input returns no rows, and other columns are not read. Texts are never split across blocks, so a text larger
    than ``block_bytes`` produces an oversized block.
    """
    spark = docs.sparkSession
    with session_settings(spark, _SPARK_CONF):
        with scratch_scope(spark) as persist:
            with scratch_scope(spark) as persist_tokens:
                text_blocks = _build_text_blocks(docs, F.lit(False), block_bytes)
                blocks = persist_tokens(
                    _encode_blocks(
                        text_blocks,
                        look_up(text_blocks, lambda words: words[:2], model.vocabulary),
                    )
                )
            lookups = [
                look_up(blocks, partial(_extract_ngrams, table.layout.n_keys), table)
                for table in model.counts
            ]
            matched = persist(_score_longest_matches(blocks, lookups, model.discounts))
        return _apply_backoff_weights(matched, model)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model. One seventh of the documents are ``held_out`` from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model, scores = train_and_score(docs, ~held_out)
    train_tokens = F.lit(model.discounts[0].n_total).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
