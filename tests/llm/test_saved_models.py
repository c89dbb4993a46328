"""Test that a model saved by one command and loaded by another gives the same results as a freshly fitted model."""

from tagrip.llm import commands, queries
from tagrip.llm.toxicity import THRESHOLD, fit_toxicity
from tagrip.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_saved_language_model_gives_same_ratings(spark, tables, tmp_path):
    data_dir = tables("sf0.001")
    commands.train_quality(spark, data_dir, str(tmp_path))
    assert_same_rows(
        commands.rate_quality(spark, data_dir, str(tmp_path)),
        queries.document_quality(spark, data_dir).collect(),
    )


def test_saved_classifier_drops_same_documents(spark, tables, tmp_path):
    data_dir = tables("sf0.001")
    commands.train_toxicity(spark, data_dir, str(tmp_path))
    scores = (
        fit_toxicity(
            read_table(spark, data_dir, "documents"),
            read_table(spark, data_dir, "labels"),
        )
        .scores()
        .collect()
    )
    non_toxic_ids = [(row.doc_id,) for row in scores if row.score < THRESHOLD]
    assert 0 < len(non_toxic_ids) < len(scores)
    assert_same_rows(
        commands.drop_toxic(spark, data_dir, str(tmp_path)).select("doc_id"),
        non_toxic_ids,
    )


def test_saved_index_finds_same_neighbours(spark, tables, tmp_path):
    data_dir = tables("sf0.001")
    commands.build_index(spark, data_dir, str(tmp_path))
    neighbours_df = (
        commands.search_index(spark, data_dir, str(tmp_path))
        .where("query_id % 100 = 0")
        .drop("partition")
    )
    assert_same_rows(
        neighbours_df, queries.nearest_embeddings(spark, data_dir).collect()
    )
