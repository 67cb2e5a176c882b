"""Build training sequences from raw documents: filter, remove near-duplicates, mix sources and pack.

    spark-submit corpus_pipeline.py <directory with documents.parquet and labels.parquet> <new output directory>

Each stage consumes the full output of the previous one. Intermediate results are materialized as Parquet, so losing
an executor does not recompute earlier stages. Every stage except the last returns only the ``documents`` columns, and
empty input produces empty output. ``run`` returns the packing plan; the CLI writes the sequences with their token ids.

Stages return lazily evaluated DataFrames, so they lower the session's Arrow batch limit to 4 MB and never restore it.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.ranking import with_row_number
from callsheet.llm import languages, mixing, packing, quality, similarity_join
from callsheet.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SHARE = 0.5
# Each text batch sent to Python is held in several off-heap copies, so the 64 MB default is too large.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or flagged as low-quality outliers by the isolation forest.

    Each row is evaluated on its own text, so duplicate rows are either all kept or all dropped.
    """
    spark.conf.set(*ARROW_BATCH_LIMIT)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored_docs = quality.apply_quality_rules(docs, quality.fit_forest(docs, labels))
    return scored_docs.where(F.col("kept")).select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters, or with less than half of their content in languages labelled in the corpus.

    ``lang`` may be null or incorrect and is passed through unchanged. If the corpus has no labels, nothing is dropped.
    Duplicate rows are either all kept or all dropped. A text with a known-language share of exactly half is kept.
    """
    spark.conf.set(*ARROW_BATCH_LIMIT)
    model = languages.train_language_model(docs)
    if not model.languages:
        return docs.select(DOCUMENT_COLUMNS)
    unknown_share = F.coalesce(
        F.try_element_at("languages", F.lit(languages.UNDETERMINED)), F.lit(0)
    )
    is_known = (F.col("lang_pred") != languages.UNDETERMINED) & (
        1 - unknown_share >= MIN_LANGUAGE_SHARE
    )
    return (
        languages.identify_languages(docs, model)
        .where(is_known)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each class of exact and near copies, repeated rows included, keep the one with the lowest ``doc_id``."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return similarity_join.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size.

    A document sampled twice produces two rows. Duplicate rows are sampled equally often, and sources of equal size get
    equal weights. Size is measured in words, or in characters for scripts without spaces.
    """
    return mixing.mix_sources(docs).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each row to a sequence and offset. Null text is treated as an empty string.

    Source mixing emits one identical row per document per epoch, so ``epoch`` numbers the repeats of a piece from 0,
    ordered by sequence and offset. ``doc_id``, ``piece`` and ``epoch`` form a unique key. Rows with a null id are
    treated as one document.
    """
    spark.conf.set(*ARROW_BATCH_LIMIT)
    plan = materialize(packing.build_packing_plan(docs))
    numbered_plan = with_row_number(
        plan, "epoch", ["doc_id", "piece"], ["sequence_id", "offset"]
    )
    return numbered_plan.select(*plan.columns, (F.col("epoch") - 1).alias("epoch"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _apply_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packing plan."""
    return _apply_stages(spark, sf_dir, STAGES)


def training_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the pipeline like ``run``, but return one training-ready row per sequence, including its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = packing.tokenize_and_split(
        _apply_stages(spark, sf_dir, STAGES[:-1]), tokenizer_file
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    training_sequences(build_session(), data_dir).write.parquet(out_dir)
