"""Test the filter audit against a reference that runs every permutation of the filters."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callsheet.llm import filter_audit
from tests.llm.made_up import make_documents, prose

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def run_reference_sql(docs, labels):
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "text", "source").toArrow()
        )
        connection.register("labels", labels.toArrow())
        return Counter(
            connection.sql(filter_audit.DOCUMENT_FILTER_AUDIT_SQL).fetchall()
        )


@pytest.mark.parametrize("n", [1, 5, 10])
def test_path_counts_match_shapley_weights(n):
    edges = filter_audit.lattice_edges(n)
    assert len(edges) == n * 2 ** (n - 1)
    for edge in edges:
        n_applied = edge["applied"].bit_count()
        assert edge["orders"] == math.factorial(n_applied) * math.factorial(
            n - 1 - n_applied
        )


def test_two_filter_audit_matches_hand_computed_results(spark):
    # From 1 to 12, four numbers are divisible by 2 but not 3, two by 3 but not 2, and two by both.
    drop_conditions = {
        "even": F.col("id") % 2 == 0,
        "threefold": F.when(F.col("id") % 3 == 0, True),
    }
    edges = filter_audit.count_edges(
        spark.range(1, 13),
        drop_conditions,
        F.lit(None).cast("int"),
        {"high": F.col("id") > 9},
    )
    assert sorted(
        map(
            tuple,
            filter_audit.expand_filter_orders(
                edges, list(drop_conditions), ", "
            ).collect(),
        )
    ) == [
        (None, "even, threefold", 1, 6, 6, 0, 4, 2, 10),
        (None, "even, threefold", 2, 4, 2, 2, 2, 0, 6),
        (None, "threefold, even", 1, 8, 4, 0, 2, 1, 6),
        (None, "threefold, even", 2, 4, 4, 2, 4, 1, 10),
    ]


def test_sample_audit_matches_reference_sql(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    actual = filter_audit.document_filter_audit(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == run_reference_sql(docs, labels)
    assert {row.filter_order[row.step - 1] for row in actual if row.removed} == set(
        "ABCDE"
    )


def test_audit_handles_edge_cases_thresholds_and_large_duplicate_group(
    strained, odd_docs, no_docs
):
    words = [f"w{n}" for n in range(100)]
    texts = [
        words[:49],
        words[:50],
        words[:65] + ["w0"] * 35,
        words[:64] + ["w0"] * 36,
        words[:64] + ["W0"] * 36,
    ]
    texts = [
        *map(" ".join, texts),
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É" * 9,
        "a b\x1cc\x0bd|",
    ]
    rows = [(100 + n, text, None, "") for n, text in enumerate(texts)]
    rows += [(300 - n, prose(5, 60), None, f"source {n % 3}") for n in range(40)]
    docs = make_documents(strained, rows).unionByName(
        strained.createDataFrame(odd_docs.toArrow()), allowMissingColumns=True
    )
    docs = docs.withColumns(
        {name: F.lit("extra") for name in ("A", "E", "part", "words", "failed")}
    )
    label_rows = [
        (2, 1, 0),
        (2, 0, 1),
        (2, 0, 1),
        (4, None, 1),
        (None, 1, 1),
        (100, 1, None),
        (290, 1, 1),
        (999, 1, 1),
    ]
    labels = strained.createDataFrame(
        pa.table(list(zip(*label_rows)), schema=LABEL_SCHEMA)
    )
    assert Counter(
        map(tuple, filter_audit.audit_standard_filters(docs, labels).collect())
    ) == run_reference_sql(docs, labels)
    empty_labels = no_docs.sparkSession.createDataFrame(LABEL_SCHEMA.empty_table())
    assert filter_audit.audit_standard_filters(no_docs, empty_labels).collect() == []
