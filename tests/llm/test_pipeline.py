"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import make_documents, prose


def test_each_stage_produces_expected_output(
    spark, small_dir, odd_docs, tokenizer_file, tmp_path
):
    # Synthetic document that passes the quality filter but uses a script with no language labels.
    unknown_script = make_documents(
        spark, [(90_000, prose(0, 300, "да не по ка ли мо ру ст ви за"))]
    )
    edge_cases = odd_docs.withColumn("doc_id", F.col("doc_id") + 80_000)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.unionByName(unknown_script, allowMissingColumns=True).unionByName(
        edge_cases, allowMissingColumns=True
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(pq.read_table(tmp_path / name))

    assert all(
        table.column_names == corpus_pipeline.DOCUMENT_COLUMNS for table in results[:-1]
    )
    passed_quality, passed_language, deduped, mixed, packed = (
        Counter(table["doc_id"].to_pylist()) for table in results
    )
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    assert (
        not any(passed_quality[row["doc_id"]] for row in labels if row["quality"] == 0)
        and len(passed_quality) > 780
    )
    assert passed_quality - passed_language == Counter([90_000])
    assert (
        deduped < passed_language
        and len(set(results[2]["text"].to_pylist()))
        == deduped.total()
        > 0.85 * passed_language.total()
    )
    assert (
        mixed.keys() < deduped.keys()
        and 1 < max(mixed.values()) <= 4
        and packed.keys() == mixed.keys()
    )
    piece_counts = Counter(
        (row["doc_id"], row["piece"], row["epoch"]) for row in results[4].to_pylist()
    )
    assert piece_counts == {
        (doc_id, piece, epoch): 1
        for doc_id, piece, _ in piece_counts
        for epoch in range(mixed[doc_id])
    }
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
        results[3]["text"].to_pylist()
    )
    n_tokens = sum(len(encoding.ids) + 1 for encoding in encoded)
    assert sum(results[4]["length"].to_pylist()) == n_tokens
    assert len(results[4]["sequence_id"].unique()) <= math.ceil(n_tokens / 2048) + 1


def test_pipeline_handles_empty_input(spark, tiny_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{tiny_dir}/{table}")[:0], tmp_path / table)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_training_sequences_decode_to_source_text(spark, tiny_dir, tokenizer_file):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    }
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences = corpus_pipeline.training_sequences(spark, tiny_dir)
    assert (rows := sequences.collect())
    for sequence in rows:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.n_tokens <= 2048
        for doc_id, piece in zip(sequence.doc_ids, np.split(ids, sequence.offsets[1:])):
            # A piece boundary may split a multi-byte character.
            assert (
                tokenizer.decode(np.trim_zeros(piece, "b").tolist()).strip("\ufffd")
                in texts[doc_id]
            )
