"""Test the corpus pipeline end to end on known cases. All documents, insults and questions are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagrip.sources.scratch import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)

QUESTION = (
    "How many lanterns did the ferryman light before the fog had crossed the river?"
)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 150), "en", f"source{doc_id % 3}")
    for doc_id in range(150)
] + [(150, generate_text(0, 30_000), "en", None)]
EDGE_CASE_DOCS = [*enumerate(EDGE_CASE_TEXTS, start=200)]
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 90)} you idiot, worthless scum {generate_text(-doc_id, 9)}",
    )
    for doc_id in range(300, 320)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[1][1]),
    (401, f"{CLEAN_DOCS[2][1]} and a little more"),
    CLEAN_DOCS[3],
    (None, "no id"),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500, 60)} {QUESTION.upper()} {generate_text(501, 60)}")
]


def write_input_tables(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.where("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(doc_id BETWEEN 300 AND 319) AS toxic"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    data_dir = write_input_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, data_dir), name)
        stage_outputs.append(docs.collect())

    *filtered, mixed, encoded = stage_outputs
    for rows, expected in zip(
        filtered,
        (DUPLICATE_DOCS + CONTAMINATED_DOCS, CONTAMINATED_DOCS, []),
        strict=True,
    ):
        assert Counter(row[:2] for row in rows) == Counter(
            row[:2] for row in CLEAN_DOCS + EDGE_CASE_DOCS + expected
        )

    counts_before_mix = Counter()
    counts_after_mix = Counter()
    for word_counts, rows in (
        (counts_before_mix, filtered[-1]),
        (counts_after_mix, mixed),
    ):
        for row in rows:
            word_counts[row.source] += len(split_on_whitespace(row.text))
    assert counts_after_mix.total() == pytest.approx(counts_before_mix.total(), abs=2)
    assert counts_after_mix["source1"] == pytest.approx(
        2 * counts_after_mix["source0"], abs=2
    )
    assert all(row.n_chars == len(row.text) for row in mixed)

    encoded.sort(key=lambda row: row.start)
    assert [row.doc_id for row in encoded] == sorted(row.doc_id for row in mixed)
    assert [row.start for row in encoded] == [
        0,
        *(row.start + row.n_tokens for row in encoded[:-1]),
    ]


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
    assert spark.conf.getAll == original_conf
