"""Document quality filtering with per-text counts, two fixed rules and an isolation forest.

The forest is trained on documents labelled good. Random splits isolate a text with unusual statistics in few steps,
so a short mean path length gives a high anomaly score. The rejection threshold is then tuned on all labels.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm.batches import (
    CAPITAL,
    DIGIT,
    LETTER,
    character_kinds,
    code_points,
    split_words,
    iter_text_slices,
)
from callsheet.llm.sampling import bottom_k_sample

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # characters inside words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words inside a repeated trigram
    "n_lines",  # non-blank lines
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_letterless_words",
    "n_doubled_words",  # words equal to the previous word
)

N_TREES = 64
ROWS_PER_TREE = 256
TREE_DEPTH = 8
MAX_BROADCAST_LABELS = 5_000_000
_SCORE_STEPS = 1000


def compute_quality_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text."""
    words, n_texts = split_words(texts), len(texts)
    vocab_size = len(words.vocabulary)
    char_codes, char_word_ids = code_points(words.vocabulary)
    char_flags = character_kinds()[char_codes]

    def count_per_word(char_mask: np.ndarray) -> np.ndarray:
        return np.bincount(char_word_ids[char_mask], minlength=vocab_size)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values[words.codes], n_texts).astype(np.int64)

    # Encode each text's bigrams, then its trigrams, as integers so that equal codes mean equal n-grams.
    bigram_codes, _ = pd.factorize(
        (words.owners[:-1] * vocab_size + words.codes[:-1]) * vocab_size
        + words.codes[1:]
    )
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    repeated = starts[
        pd.Index(
            bigram_codes[starts] * vocab_size + words.codes[starts + 2]
        ).duplicated(keep=False)
    ]
    in_repeated_trigram = np.zeros(len(words.codes), bool)
    in_repeated_trigram[repeated[:, None] + np.arange(3)] = True
    is_doubled = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_text_ids = (
        pc.list_parent_indices(lines).filter(is_nonblank).to_numpy().astype(np.int64)
    )
    line_codes = (
        lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    )
    is_duplicate_line = pd.Index(
        line_text_ids * len(line_codes) + line_codes
    ).duplicated()

    letter_counts = count_per_word(char_flags & LETTER > 0)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": sum_per_text(
            count_per_word(np.isin(char_codes, list(SYMBOLS.encode())))
        ),
        "n_dup_lines": np.bincount(line_text_ids[is_duplicate_line], minlength=n_texts),
        "n_repeat_words": np.bincount(
            words.owners[in_repeated_trigram], minlength=n_texts
        ),
        "n_lines": np.bincount(line_text_ids, minlength=n_texts),
        "n_letters": sum_per_text(letter_counts),
        "n_capitals": sum_per_text(count_per_word(char_flags & CAPITAL > 0)),
        "n_digits": sum_per_text(count_per_word(char_flags & DIGIT > 0)),
        "n_letterless_words": sum_per_text(letter_counts == 0),
        "n_doubled_words": np.bincount(words.owners[1:][is_doubled], minlength=n_texts),
    }


def _compute_count_structs(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            pa.record_batch(compute_quality_counts(chunk)).to_struct_array()
            for chunk in iter_text_slices(texts)
        ]
    )


def _compute_rate_features(counts: pa.StructArray) -> np.ndarray:
    """Build the forest's feature matrix: ratios from 0 to 1 that do not grow with text length."""
    columns = {name: counts.field(name).to_numpy() for name in COUNT_COLUMNS}
    n_words, n_chars, n_lines = (
        np.maximum(columns[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    ratios = [
        columns["n_words"] / n_chars,
        np.minimum(columns["n_symbols"] / n_words, 1),
        columns["n_dup_lines"] / n_lines,
        columns["n_repeat_words"] / n_words,
        columns["n_letterless_words"] / n_words,
        columns["n_doubled_words"] / n_words,
        columns["n_letters"] / n_chars,
        columns["n_capitals"] / n_chars,
        columns["n_digits"] / n_chars,
    ]
    return np.column_stack(ratios).astype(np.float32)


def _average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the mean depth at which random splits isolate one of ``n_rows`` rows."""
    harmonic = np.concatenate([[1], np.cumsum(1 / np.arange(1, ROWS_PER_TREE + 1))])
    return 2 * (harmonic[n_rows] - 1)


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest in arrays indexed by tree and node. Node 1 is the root; node n has children 2n and 2n + 1."""

    feature: np.ndarray  # -1 for a leaf
    split: np.ndarray
    rows: np.ndarray
    low: np.ndarray  # low and high define the bounding box of a node's training rows
    high: np.ndarray
    threshold: float = np.inf

    @classmethod
    def grow(cls, samples: np.ndarray, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        shape = (N_TREES, 2 << TREE_DEPTH)
        feature = np.full(shape, -1)
        split = np.zeros(shape, np.float32)
        rows = np.zeros(shape, np.int64)
        low, high = np.zeros((2, *shape, samples.shape[1]), np.float32)
        for tree in range(N_TREES):
            queue = [
                (
                    1,
                    rng.choice(
                        samples, min(ROWS_PER_TREE, len(samples)), replace=False
                    ),
                )
            ]
            for node, node_samples in queue:
                idx = tree, node
                rows[idx], low[idx], high[idx] = (
                    len(node_samples),
                    node_samples.min(axis=0),
                    node_samples.max(axis=0),
                )
                splittable_features = np.flatnonzero(low[idx] < high[idx])
                if len(splittable_features) and node < 1 << TREE_DEPTH:
                    feature[idx] = split_feature = rng.choice(splittable_features)
                    min_value = low[idx][split_feature]
                    max_value = high[idx][split_feature]
                    split[idx] = min(
                        rng.uniform(min_value, max_value),
                        np.nextafter(max_value, min_value),
                    )
                    right_mask = node_samples[:, split_feature] > split[idx]
                    queue += [
                        (2 * node, node_samples[~right_mask]),
                        (2 * node + 1, node_samples[right_mask]),
                    ]
        return cls(feature, split, rows, low, high)

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, based on each row's expected path length had it been a training row.

        Splits fall only between training rows, so a distant outlier would otherwise get the same path length as the
        most extreme of them. To correct this, each node isolates it with a probability that grows with its distance.
        """
        path_lengths = np.zeros(len(samples))
        for feature, split, rows, low, high in zip(
            self.feature, self.split, self.rows, self.low, self.high
        ):
            box_extent = (high - low).sum(axis=1)
            remaining_depth = _average_path_length(rows)
            active = np.arange(len(samples))
            node = np.ones(len(samples), np.int64)
            survival = np.ones(len(samples))
            while len(active):
                values = samples[active]
                distance = np.abs(values - np.clip(values, low[node], high[node])).sum(
                    axis=1
                )
                is_internal = feature[node] >= 0
                path_lengths[active] += survival * np.where(
                    is_internal, 1, remaining_depth[node]
                )
                survival = survival * (
                    1 - distance / np.maximum(distance + box_extent[node], 1e-9)
                )
                node = 2 * node + (
                    values[np.arange(len(node)), feature[node]] > split[node]
                )
                active = active[is_internal]
                node = node[is_internal]
                survival = survival[is_internal]
        return 2 ** (-path_lengths / N_TREES / _average_path_length(self.rows[0, 1]))


def _fails_fixed_rules(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def fit_forest(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = N_TREES * ROWS_PER_TREE,
    loss_ratio: float = 2,
    seed: int = 0,
) -> IsolationForest | None:
    """Fit an isolation forest and tune its threshold on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The trees are trained on a deduplicated sample of at most ``max_fit_rows`` good documents. The threshold minimizes
    the loss over all labelled documents that pass the fixed rules, where rejecting a good one costs ``loss_ratio``
    times as much as keeping a bad one. Null labels are ignored, and conflicting labels for a document resolve to the
    higher one.

    Returns None if there are fewer than two distinct good documents to split. If no threshold beats keeping
    everything, for example when no document is labelled bad, the forest rejects nothing. Both cases log a warning.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    if labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    counts_udf = F.arrow_udf(
        _compute_count_structs, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(doc_labels, "doc_id")
        .select("good", counts_udf("text").alias("counts"))
    )
    labelled = materialize(labelled).where(~_fails_fixed_rules(F.col("counts")))

    good_counts = labelled.where(F.col("good")).select("counts").distinct()
    sample = bottom_k_sample(
        good_counts, F.xxhash64(F.lit(seed), "counts"), max_fit_rows
    ).toArrow()
    if len(sample) < 2:
        log.warning(
            "No two good documents to grow a forest from: only the fixed rules apply"
        )
        return None
    forest = IsolationForest.grow(
        _compute_rate_features(sample["counts"].combine_chunks()), seed
    )

    @F.arrow_udf("long")
    def compute_score_bin(counts: pa.Array) -> pa.Array:
        return pa.array(
            (forest.score(_compute_rate_features(counts)) * _SCORE_STEPS).astype(
                np.int64
            )
        )

    # Compute the loss of rejecting each score bin and all higher ones, relative to rejecting nothing.
    bin_loss = np.zeros(_SCORE_STEPS + 1)
    for score_bin, is_good, n_docs in (
        labelled.groupBy(compute_score_bin("counts"), "good").count().collect()
    ):
        bin_loss[score_bin] += n_docs * (loss_ratio if is_good else -1)
    loss = np.cumsum(bin_loss[::-1])[::-1]
    if loss.min() >= 0:
        log.warning(
            "The labels support no anomaly threshold: only the fixed rules reject documents"
        )
        return forest
    best_bins = np.flatnonzero(loss == loss.min())
    return replace(forest, threshold=best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def apply_quality_rules(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full ``text``, plus ``base_failed``, ``anomaly`` and the ``kept`` flag.

    A document fails the fixed rules if it has under 50 words (including null and empty texts) or over half of its words
    are in repeated trigrams. The rest are kept if their anomaly score is below the threshold; without a forest the
    score is 0. Rows are evaluated independently, with no shuffle, in time and memory linear in the text length.
    Empty input gives empty output. Existing columns with the output names are overwritten.
    """

    @F.arrow_udf(
        ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", anomaly double"
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = _compute_count_structs(texts)
        anomaly = (
            forest.score(_compute_rate_features(counts))
            if forest
            else np.zeros(len(counts))
        )
        return pa.StructArray.from_arrays(
            [*counts.flatten(), pa.array(anomaly)], [*COUNT_COLUMNS, "anomaly"]
        )

    metrics = compute_metrics("text")
    base_failed = _fails_fixed_rules(metrics)
    is_inlier = metrics["anomaly"] < float(forest.threshold if forest else np.inf)
    result_columns = {
        "base_failed": base_failed,
        "anomaly": metrics["anomaly"],
        "kept": ~base_failed & is_inlier,
    }
    return docs.withColumns(
        {name: metrics[name] for name in COUNT_COLUMNS} | result_columns
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts and whether it passes the quality filter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = apply_quality_rules(docs, fit_forest(docs, labels))
    return scored.select("doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "anomaly")
