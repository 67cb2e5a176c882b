"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over character n-grams, counted from all labelled texts; a word's likelihood
is computed from its n-grams. Each document is modelled as a mixture of languages, with the shares estimated by
expectation-maximisation (EM). A language is assigned to a document only if it raises the likelihood by more than a
penalty, so that a loanword or a name does not make a text bilingual.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm.batches import (
    LETTER,
    SLICE_BYTES,
    character_kinds,
    code_points,
    split_words,
    iter_text_slices,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 17
# Caps the model at 2**MODEL_BITS cells. With 512 or more languages, each gets fewer hash buckets.
MODEL_BITS = 26
# EM has converged for a document once every share changes by less than this in one iteration.
TOLERANCE = 1e-5
_MAX_CANDIDATE_LANGUAGES = 32
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# Lower bound on a word's likelihood under any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-3
_LETTERS_PER_WORD = 5
_RESULT_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "languages": "map<string, double>",
}


class LanguageModel(NamedTuple):
    """Log-probabilities by language and n-gram bucket. The last row is uniform and represents unknown languages."""

    languages: list[str]
    log_probabilities: np.ndarray


def _hash_char_ngrams(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character n-gram's hash bucket and word index, and each word's letter count.

    Letters are lower-cased, and all other characters are treated as spaces.
    """
    chars, word_indices = code_points(pc.utf8_lower(vocabulary))
    is_letter = character_kinds()[chars] & LETTER > 0
    padded = np.pad(
        np.where(is_letter, chars, ord(" ")),
        (LONGEST_NGRAM, 0),
        constant_values=ord(" "),
    )
    ends = np.flatnonzero(is_letter | (padded[LONGEST_NGRAM - 1 : -1] != ord(" ")))
    hashes = np.zeros(len(ends), np.uint32)
    in_word = np.ones(len(ends), bool)
    buckets = []
    for lag in range(LONGEST_NGRAM):
        lagged_chars = np.where(
            in_word, padded[ends + (LONGEST_NGRAM - lag)], np.uint32(ord(" "))
        )
        in_word = (lagged_chars != ord(" ")) | (lag == 0)
        hashes = (hashes ^ hashes >> 15 ^ lagged_chars) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> 33 - n_buckets.bit_length())
    return (
        np.array(buckets, np.int64),
        word_indices[ends],
        np.bincount(word_indices[is_letter], minlength=len(vocabulary)),
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full text of all documents with a ``lang`` label, for any number of languages.

    Duplicate rows are counted each time they occur. Empty input produces a model with no languages.
    """
    labelled = docs.where(
        F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED)
    ).select("lang", "text")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    n_buckets = 2 ** min(BUCKET_BITS, MODEL_BITS - len(languages).bit_length())
    shape = (len(languages), n_buckets)
    row_offsets = {name: row * n_buckets for row, name in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = defaultdict(lambda: np.zeros(n_buckets))

        def flush_counts(language: str) -> pa.RecordBatch:
            counts = partial_counts.pop(language).astype(np.int64)
            return pa.record_batch(
                {
                    "cell": row_offsets[language] + np.flatnonzero(counts),
                    "n": counts[counts > 0],
                }
            )

        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    words = split_words(texts)
                    buckets, word_indices, _ = _hash_char_ngrams(
                        words.vocabulary, n_buckets
                    )
                    occurrences = np.tile(
                        np.bincount(words.codes)[word_indices], LONGEST_NGRAM
                    )
                    partial_counts[language] += np.bincount(
                        buckets.ravel(), occurrences, n_buckets
                    )
                if len(partial_counts) > _MAX_CANDIDATE_LANGUAGES:
                    yield flush_counts(language)
        yield from map(flush_counts, list(partial_counts))

    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[nonempty_rows] / counts[nonempty_rows].sum(
        axis=1, keepdims=True
    )
    uniform = np.full((1, shape[1]), 1 / shape[1], np.float32)
    probabilities = np.vstack(
        [(1 - SMOOTHING) * frequencies + SMOOTHING * uniform, uniform]
    )
    return LanguageModel(
        [languages[row] for row in nonempty_rows], np.log(probabilities)
    )


def _fit_mixture_em(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    word_counts: np.ndarray,
    shares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their language shares and log-likelihoods.

    ``likelihoods`` has shape (languages, words), with documents concatenated and their lengths in ``word_counts``.
    ``shares`` has shape (languages, documents) and holds the initial values; a share initialised to 0 stays 0. Each
    document is iterated until it converges and is then dropped from the active set.
    """
    estimates = shares / shares.sum(axis=0)
    log_liks = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    while len(active):
        starts = np.cumsum(word_counts) - word_counts
        joint = np.repeat(estimates[:, active].astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint *= weights / marginal
        shares = np.add.reduceat(joint, starts, axis=1)
        shares[shares < 1e-9] = 0
        shares /= shares.sum(axis=0)
        unconverged = np.abs(shares - estimates[:, active]).max(axis=0) >= TOLERANCE
        estimates[:, active] = shares
        if not unconverged.all():
            log_liks[active] = np.add.reduceat(
                weights * np.log(marginal), starts, dtype=np.float64
            )
            word_mask = np.repeat(unconverged, word_counts)
            likelihoods = likelihoods.compress(word_mask, axis=1)
            weights = weights[word_mask]
            word_counts = word_counts[unconverged]
            active = active[unconverged]
    return estimates, log_liks


def estimate_language_shares(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares by model row and the index of its top known language (-1 if it has no letters)."""
    words = split_words(texts)
    n_rows = len(model.log_probabilities)
    shares = np.zeros((n_rows, len(texts)))
    top_lang = np.full(len(texts), -1)
    buckets, word_indices, n_letters = _hash_char_ngrams(
        words.vocabulary, model.log_probabilities.shape[1]
    )
    if not model.languages or not n_letters.any():
        return shares, top_lang
    # Average over n-gram lengths: n-grams overlap, so a sum would count each character once per length.
    word_log_liks = [
        np.bincount(word_indices, row.take(buckets).mean(axis=0), len(n_letters))
        for row in model.log_probabilities
    ]
    relative_liks = np.maximum(
        np.exp(word_log_liks - np.max(word_log_liks, axis=0)), _MIN_LIKELIHOOD
    ).astype(np.float32)

    has_letters = n_letters[words.codes] > 0
    codes = words.codes[has_letters]
    word_counts = np.bincount(words.owners[has_letters], minlength=len(texts))
    nonempty_docs = np.flatnonzero(word_counts)
    word_counts = word_counts[word_counts > 0]
    likelihoods = relative_liks.take(codes, axis=1)
    weights = (n_letters / _LETTERS_PER_WORD).astype(np.float32)[codes]
    starts = np.cumsum(word_counts) - word_counts
    doc_penalties = penalty * np.log(np.e + np.add.reduceat(weights, starts))

    mono_log_liks = np.add.reduceat(np.log(likelihoods) * weights, starts, axis=1)
    best_shares = (np.arange(n_rows)[:, None] == mono_log_liks.argmax(axis=0)).astype(
        float
    )
    best_scores = mono_log_liks.max(axis=0)
    full_shares, full_log_liks = _fit_mixture_em(
        likelihoods, weights, word_counts, np.ones_like(best_shares)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    # Refit with the top 2, 3, ... languages, skipping documents where even the full mixture cannot offset the penalty.
    for n_extra in range(1, n_rows):
        can_improve = full_log_liks - n_extra * doc_penalties > best_scores
        if not can_improve.any():
            break
        word_mask = np.repeat(can_improve, word_counts)
        initial_shares = np.where(ranks <= n_extra, full_shares, 0)[:, can_improve]
        refit_shares, scores = _fit_mixture_em(
            likelihoods[:, word_mask],
            weights[word_mask],
            word_counts[can_improve],
            initial_shares,
        )
        scores -= n_extra * doc_penalties[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved_docs], best_scores[improved_docs] = (
            refit_shares[:, is_better],
            scores[is_better],
        )

    shares[:, nonempty_docs] = best_shares
    top_lang[nonempty_docs] = np.where(
        best_shares[:-1].any(axis=0),
        best_shares[:-1].argmax(axis=0),
        mono_log_liks[:-1].argmax(axis=0),
    )
    return shares, top_lang


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4
) -> DataFrame:
    """Add ``languages`` (detected language to share), ``lang_pred`` (the top language) and ``score`` (its share).

    Each additional language must raise the log-likelihood by ``penalty`` times the log of the text's length. Text in
    an unknown language is attributed to "und"; a document with only such text gets the closest known language with a
    score of 0. If the text is null or has no letters, or the model has no languages, the result is "und" with a score
    of 0. Ties are broken alphabetically. Each row is classified from its text alone, and existing output columns are
    overwritten. Texts are never truncated, so memory scales with words times languages. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def identify(texts: pa.Array) -> pa.Array:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        slices = iter_text_slices(
            texts, min(SLICE_BYTES, 8 * SLICE_BYTES // len(labels))
        )
        shares, top_lang = map(
            np.hstack,
            zip(
                *(
                    estimate_language_shares(chunk, broadcast_model.value, penalty)
                    for chunk in slices
                )
            ),
        )
        rows, lang_indices = np.nonzero(shares.T)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        share_maps = pa.MapArray.from_arrays(
            offsets, labels.take(lang_indices), shares[lang_indices, rows]
        )
        scores = np.minimum(shares[top_lang, np.arange(len(texts))], 1)
        return pa.StructArray.from_arrays(
            [labels.take(top_lang % len(labels)), scores, share_maps],
            list(_RESULT_TYPES),
        )

    prediction = identify("text")
    return docs.withColumns({name: prediction[name] for name in _RESULT_TYPES})


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    predictions = identify_languages(docs, train_language_model(docs.where(fold != 1)))
    return predictions.select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )
