"""Score toxicity with gradient-boosted trees over a small set of dense, document-level features.

The lexicon is learned from the labelled documents, so it covers whichever languages they contain. Features measure
lexicon term density, proximity to second-person pronouns, capitalization, punctuation and word obfuscation.
Isotonic regression on a held-out split calibrates the model's output into a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm.batches import (
    CAPITAL,
    LETTER,
    TokenizedTexts,
    character_kinds,
    code_points,
    split_subwords,
    split_words,
    iter_text_slices,
)
from callsheet.llm.sampling import bottom_k_sample

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi ton vous votre tú tus usted".split()
# Character substitutions used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
STEM_LETTERS = 5
# Longer words are treated as unsegmented text, where a term can start at any offset.
MAX_WORD_LENGTH = 30
CONTEXT_WINDOW_WORDS = 5
# A term's strength is the fraction of documents containing it that are toxic, smoothed with this clean pseudocount.
PRIOR_CLEAN = 3
STRENGTH_TIERS = (0.4, 0.6, 0.75, 0.9)


class ToxicityModel(NamedTuple):
    """Fitted toxicity model. If training lacked either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: pa.Table | None = (
        None  # Terms with their toxic and clean document frequencies
    )
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _split_at_punctuation(words: TokenizedTexts) -> TokenizedTexts:
    """Split on non-letter characters, except those that may be leetspeak or inserted to obfuscate a word."""
    separated = pc.replace_substring_regex(
        words.vocabulary, r"(\pL{3})[!*._]+(\pL{3})", r"\1 \2"
    )
    return split_subwords(
        words, pc.split_pattern_regex(separated, r"[^\pL\pM0-9@$!*._]+")
    )


def _with_embedded_terms(words: TokenizedTexts, lexicon: pa.Table) -> TokenizedTexts:
    """After each word longer than ``MAX_WORD_LENGTH``, insert the lexicon terms it contains as separate words."""
    is_long = pc.greater(pc.utf8_length(words.vocabulary), MAX_WORD_LENGTH)
    long_words = pc.utf8_lower(words.vocabulary.filter(is_long)).to_pylist()
    if not long_words or not len(lexicon):
        return words
    automaton = ahocorasick.Automaton()
    for term in lexicon["term"].to_pylist():
        automaton.add_word(term, term)
    automaton.make_automaton()
    expanded = [
        " ".join([word, *(term for _, term in automaton.iter(word) if term != word)])
        for word in long_words
    ]
    return split_subwords(
        words,
        pc.split_pattern(
            pc.replace_with_mask(words.vocabulary, is_long, pa.array(expanded)), " "
        ),
    )


def _extract_terms(vocabulary: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """Return each word's normalized form and stem (marked by a trailing space), plus a mask of obfuscated words."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary), string.punctuation + "¡¿«»“”„‘’…"
    )
    non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    decoded = candidates = normalized.filter(non_alpha)
    for leet_char, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    obfuscated = np.zeros(len(normalized), bool)
    obfuscated[non_alpha.to_numpy(False)] = pc.match_substring_regex(
        candidates, r"\pL[0-9@$!*._]+\pL"
    ).to_numpy(False)
    normalized = pc.replace_with_mask(
        normalized, non_alpha, pc.replace_substring_regex(decoded, r"[*._]", "")
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS), "", " "
    )
    return [normalized, stems], obfuscated


def dense_features(
    texts: pa.Array, training_labels: np.ndarray, lexicon: pa.Table
) -> np.ndarray:
    """Return a feature matrix with one row per text.

    ``training_labels`` holds the label each text had when the lexicon was built, or -1 if it was not used. Each text's
    own contribution is subtracted (leave-one-out) to avoid target leakage, so training features resemble those of
    unseen text.
    """
    raw_words = split_words(texts)
    n_texts = len(texts)
    words = _with_embedded_terms(_split_at_punctuation(raw_words), lexicon)
    n_words = np.maximum(words.counts, 1)
    terms, obfuscated = _extract_terms(words.vocabulary)
    chars, word_indices = code_points(raw_words.vocabulary)
    kinds = character_kinds()[chars]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values[words.codes], n_texts)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        counts_per_word = np.bincount(
            word_indices[mask], minlength=len(raw_words.vocabulary)
        )
        return np.bincount(raw_words.owners, counts_per_word[raw_words.codes], n_texts)

    is_second_person = pc.is_in(terms[0], pa.array(SECOND_PERSON)).to_numpy(False)
    pronouns = np.flatnonzero(is_second_person[words.codes])
    in_window = np.zeros(len(words.codes), bool)
    windows = np.clip(
        pronouns[:, None] + np.arange(-CONTEXT_WINDOW_WORDS, CONTEXT_WINDOW_WORDS + 1),
        0,
        len(in_window) - 1,
    )
    in_window[windows[words.owners[windows] == words.owners[pronouns, None]]] = True
    is_repeated_letter = (
        (chars == np.roll(chars, 1))
        & (chars == np.roll(chars, 2))
        & (kinds & LETTER > 0)
    )
    features = [
        np.log1p(words.counts),
        sum_per_text(is_second_person) / n_words,
        count_chars(kinds & CAPITAL > 0)
        / np.maximum(count_chars(kinds & LETTER > 0), 1),
        count_chars((chars == ord("!")) | (chars == ord("?"))) / n_words,
        count_chars(is_repeated_letter) / n_words,
        sum_per_text(obfuscated) / n_words,
    ]

    toxic = lexicon["toxic"].to_numpy()
    clean = lexicon["clean"].to_numpy()
    for forms in terms:
        term_ids = (
            pc.index_in(forms, lexicon["term"]).fill_null(-1).to_numpy()[words.codes]
        )
        matches = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[matches]
        text_ids = words.owners[matches]
        labels = training_labels[text_ids]
        strength = (toxic[term_ids] - (labels == 1)) / (
            toxic[term_ids] + clean[term_ids] - (labels >= 0) + PRIOR_CLEAN
        )
        max_strength = np.zeros(n_texts)
        np.maximum.at(
            max_strength, text_ids, np.where(strength >= STRENGTH_TIERS[0], strength, 0)
        )
        features += [
            max_strength,
            np.bincount(
                text_ids, in_window[matches] & (strength >= STRENGTH_TIERS[0]), n_texts
            ),
        ]
        for tier in STRENGTH_TIERS:
            count = np.bincount(text_ids, strength >= tier, n_texts)
            features += [count, count / n_words]
    return np.column_stack(features).astype(np.float64)


def _feature_vector(
    spark: SparkSession, lexicon: pa.Table, training_label: Column
) -> Column:
    lexicon_bc = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array, labels: pa.Array) -> pa.Array:
        rows = []
        for batch in iter_text_slices(texts):
            rows.extend(
                dense_features(
                    batch,
                    labels[len(rows) : len(rows) + len(batch)].to_numpy(),
                    lexicon_bc.value,
                )
            )
        return pa.array(rows, pa.list_(pa.float64()))

    return array_to_vector(extract_features_udf("text", training_label))


def _build_lexicon(examples: DataFrame) -> pa.Table:
    """Return the terms that reach the lowest strength tier, or would with one clean example left out.

    Each term occurs in at least two toxic examples, so capping the number of examples also bounds the lexicon size.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    words = _split_at_punctuation(split_words(texts))
                    for forms in _extract_terms(words.vocabulary)[0]:
                        terms = forms.dictionary_encode()
                        pairs = pd.unique(
                            terms.indices.to_numpy()[words.codes] * np.int64(len(texts))
                            + words.owners
                        )
                        doc_freq = np.bincount(
                            pairs // len(texts), minlength=len(terms.dictionary)
                        )
                        toxic = doc_freq * label
                        yield pa.record_batch(
                            {
                                "term": terms.dictionary,
                                "toxic": toxic,
                                "clean": doc_freq - toxic,
                            }
                        )

    counts = examples.mapInArrow(count_terms, "term string, toxic long, clean long")
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    strength = F.col("toxic") / (
        F.col("toxic") + F.greatest(F.col("clean") - 1, F.lit(0)) + PRIOR_CLEAN
    )
    return totals.where(strength >= STRENGTH_TIERS[0]).toArrow().combine_chunks()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 500_000, n_trees: int = 30
) -> ToxicityModel:
    """Fit the lexicon, classifier and calibration model to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``max_examples`` distinct labelled texts and reserves a quarter for calibration. Null labels and
    IDs are ignored, and a text with conflicting labels is treated as toxic.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("draw")
    )
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = texts.drop("text").join(doc_labels, "doc_id")
    deduped = labelled.groupBy("draw").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("label")
    )
    sample = materialize(bottom_k_sample(deduped, F.col("draw"), max_examples))
    is_holdout = F.pmod("draw", F.lit(4)) == 0
    base_rate, n_classes = sample.agg(
        F.avg("label"), F.count_distinct(F.when(~is_holdout, F.col("label")))
    ).first()
    if n_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    examples = texts.join(F.broadcast(sample), ["doc_id", "draw"])
    lexicon = _build_lexicon(examples.select("text", "label"))
    features = _feature_vector(spark, lexicon, F.col("label")).alias("features")
    # Repartition and sort so that training is deterministic regardless of input partitioning.
    dataset = examples.select("draw", "label", features).repartition(
        1 + sample.count() // 20_000, "draw"
    )
    dataset = materialize(dataset.sortWithinPartitions("draw"))
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=3, stepSize=0.2, maxBins=64, seed=0
    ).fit(dataset.where(~is_holdout))

    holdout = gbt.transform(dataset.where(is_holdout)).select(
        vector_to_array("probability")[1].alias("raw"), "label"
    )
    # Anchor points at (0, 0) and (1, 1) keep the calibration curve from flattening where data is sparse.
    anchors = spark.range(2, numPartitions=1).select(
        F.col("id").alias("raw"), F.col("id").alias("label")
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        holdout.unionByName(anchors)
    )
    return ToxicityModel(base_rate, lexicon, gbt, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is labelled toxic, and ``predicted`` (1 if score >= 0.5).

    Scores depend only on the text, so duplicate rows get the same score. Null text is treated as empty. No shuffle is
    needed. Text is never truncated; time and memory are linear in its length. Empty input returns an empty DataFrame.
    Existing ``score`` and ``predicted`` columns are replaced.
    """
    docs = docs.drop("score", "predicted")
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.base_rate))
    else:
        features = _feature_vector(docs.sparkSession, model.lexicon, F.lit(-1))
        preds = model.trees.transform(
            docs.select(F.struct("*").alias("row"), features.alias("features"))
        )
        calibrated = model.calibration.transform(
            preds.select("row", vector_to_array("probability")[1].alias("raw"))
        )
        # The isotonic curve has flat regions, so blend in a small fraction of the raw score to break ties.
        scored = calibrated.select(
            "row.*", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score")
        )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score. 20% of the documents are ``held_out`` from training for evaluation."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~is_holdout)))
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")
