"""Shared DataFrame and file fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.dotted name", "note"]
    }
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
