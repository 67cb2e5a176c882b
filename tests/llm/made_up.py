"""Synthetic documents shared by the corpus operator tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size shard slot range score predicted kept n_words n_tokens class_id n_links digest node root group draw "
    "weight epoch block features label toxic good counts languages fingerprint id length offset sample"
).split()
SYLLABLES = "ba be bi do du fa ka ko la li mo na ne pu ra ri so ta ve zu"


def prose(seed: int, n_words: int, syllables: str = SYLLABLES) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


EDGE_CASE_ROWS = [
    (1, prose(1, 80), "aa", "web"),
    (1, prose(1, 80), "aa", "web"),
    (2, prose(1, 80), None, "web"),
    (3, None, "aa", None),
    (4, "", "aa", "books"),
    (5, " \n\t ", "aa", "books"),
    (6, prose(6, 30_000), "aa", "books"),
    (7, "x" * 50_000, None, None),
    (8, "Ünïcödé 日本語 😀 it's <|endoftext|> done", "bb", "forum"),
    (8, "12345 !!! ###", "bb", "forum"),
    (None, prose(9, 70), "aa", "web"),
    (None, None, None, None),
]
