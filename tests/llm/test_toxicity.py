"""Test weakly supervised toxicity detection, from the label model to held-out accuracy. Toxic texts are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagrip.llm import queries
from tagrip.llm.label_model import fit_label_model
from tagrip.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tagrip.llm.toxic_terms import Evidence, mine_terms
from tagrip.llm.toxicity import _distinct_texts, drop_toxic, fit_toxicity
from tagrip.llm.voters import LabellingFunctions
from tests.helpers import assert_same_rows, work_done
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
SLANG = [f"zorg{suffix}" for suffix in "ab ec id of un".split()]


def generate_toxic_text(seed, toxic_terms, num_words=80):
    rng = random.Random(seed)
    return f"{generate_text(seed, num_words)} {', '.join(rng.sample(toxic_terms, 3)).title()}! {generate_text(-seed, 5)}"


def test_evidence_counts_each_word_once_at_any_position():
    texts = pa.array(
        ["«ZORGAB»,zorgx zorgab zor", "", generate_text(1, 100_000) + " Zorg. Shut up"]
    )
    evidence = Evidence.in_texts(texts, ["zorgab", "zorg*"]).to_arrow().to_pylist()
    assert [tuple(row.values()) for row in evidence] == [
        (4, [0, 1], [2, 1], 0),
        (0, [], [], 0),
        (100_003, [1], [1], 4),
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(3)
    toxic = rng.random(60_000) < 0.2
    rates = np.array(
        [[0.3, 0.02, 0.05, 0.1, 0.03, 0.05, 0.4], [0.6, 0.8, 0.7, 0.9, 0.6, 0.8, 0.4]]
    )
    votes = rng.random((len(toxic), 7)) < rates[toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 0]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior[1] == pytest.approx(0.2, abs=0.01) and model.rates[
        :, :7
    ] == pytest.approx(rates, abs=0.02)
    assert model.accuracies == pytest.approx(
        [toxic[flagged].mean() for flagged in votes.T], abs=0.02
    )
    assert model.correlations[0, 7] > 0.99 and abs(model.correlations[1, 2]) < 0.05
    assert ((model.posterior(votes) > 0.5) == toxic).mean() > (
        (votes.sum(axis=1) > 3) == toxic
    ).mean() + 0.02


def test_logistic_regression_recovers_true_weights():
    dense = np.random.default_rng(1).normal(size=(500, 4))
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    weights = fit_logistic(features, sigmoid(dense @ [3, -2, 0, 1]), np.full(4, 1e-6))
    assert weights == pytest.approx([3, -2, 0, 1], abs=1e-3)


def test_learns_slang_from_few_labels_despite_near_duplicates(spark):
    duplicated_text = f"{generate_toxic_text(0, SLANG)} quince jackdaw fjord"
    texts = [
        generate_toxic_text(seed, SLANG) if seed % 8 == 0 else generate_text(seed, 80)
        for seed in range(1, 800)
    ]
    texts = [*(f"{duplicated_text} {i}" for i in range(20)), *texts]
    labels = [
        (doc_id, int("zorg" in text.lower())) for doc_id, text in enumerate(texts[:250])
    ]
    labels += [labels[0], (1, 0), (None, 1), (300, None), (301, 7), (10**6, 1)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (None, "no id"),
        (1003, "one"),
        (2000, "quince jackdaw fjord"),
    ]
    docs = documents(
        spark,
        [
            *enumerate(texts),
            *edge_case_rows,
            (None, generate_toxic_text(1, ["zorgunseen", "zorgnew", "zorgtoo"])),
        ],
    )

    fit = fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), training_rows=600
    )
    clean_rows = [row for row in enumerate(texts) if "zorg" not in row[1].lower()]
    assert_same_rows(
        drop_toxic(docs, fit), documents(spark, clean_rows + edge_case_rows).collect()
    )
    assert_same_rows(
        fit.scores().drop("version"),
        docs.select("doc_id", fit.model.score("text")).collect(),
    )


@pytest.mark.parametrize("training_rows", [0, 50])
def test_uses_all_labels_when_corpus_exceeds_training_sample(spark, training_rows):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, SLANG)
                if doc_id % 8 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(1, 6001)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(1, 161)], LABEL_SCHEMA
    )
    fit = fit_toxicity(documents(spark, rows), labels, training_rows=training_rows)
    flagged_ids = {row.doc_id for row in fit.scores().where("score >= 0.5").collect()}
    toxic_ids = set(range(8, 6001, 8))
    assert (len(flagged_ids & toxic_ids), len(flagged_ids - toxic_ids)) == (
        len(toxic_ids),
        0,
    )


def test_lexicons_exclude_terms_labelled_clean_outside_mining_sample(spark):
    texts = ["zorg"] * 3 + ["quince"] * 10
    evidence = Evidence.in_texts(pa.array(texts), ["zorg", "quince"]).to_arrow()
    labelled_df = spark.createDataFrame(
        pa.table({"evidence": evidence, "toxic": [1] * 5 + [0] * 8})
    )
    assert (
        LabellingFunctions.choose({}, np.ones(2), labelled_df).lexicon_of >= 0
    ).tolist() == [True, False]


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    rare_words = generate_text(
        1, 3000, "ba ce di fo gu ha je ki ly mu ny pa qe ri so ty va we xi yo"
    ).split()
    rare_words = [f"{word}{i}x" for i, word in enumerate(rare_words)]
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, SLANG)
                if doc_id % 8 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(1, 801)
    ]
    near_duplicates = [
        (1000 + i, f"{' '.join(rare_words)} idiot {i}") for i in range(100)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(1, 401)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    docs = documents(
        spark, [*rows, *near_duplicates, (2000, " ".join(rare_words[:500]))]
    )

    fit = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    flagged_ids = {row.doc_id for row in fit.scores().where("score >= 0.5").collect()}
    slang_ids = set(range(8, 801, 8))
    assert len(flagged_ids & slang_ids) == len(slang_ids)
    assert flagged_ids - slang_ids == {doc_id for doc_id, _ in near_duplicates} and set(
        rare_words
    ).isdisjoint(fit.model.terms)


def test_mines_all_terms_associated_with_toxic_labels(spark):
    words = [f"w{i:05}" for i in range(5000)]
    rows = [
        (" ".join(words), 1),
        (" ".join(reversed(words)), 1),
        ("plain", 0),
        ("simple", 0),
    ]
    assert len(
        mine_terms(spark.createDataFrame(rows, "text string, toxic int")).keys() & words
    ) == len(words)


def test_mining_sample_deduplication_shuffles_only_duplicate_texts(spark):
    rows = [(generate_text(seed, 2000), seed % 2) for seed in range(100)]
    rows += [rows[0], rows[0], (rows[0][0], 1), ("", 0), ("", 0), ("", 1), (" ", 0)]
    with work_done(spark) as metrics:
        assert_same_rows(
            _distinct_texts(spark.createDataFrame(rows, "text string, toxic int")),
            set(rows),
        )
    assert 0 < metrics["bytes_shuffled"] < sum(len(text) for text, _ in rows) / 10


def test_builtin_labelling_functions_work_without_labels(spark):
    insults = ["idiot", "moron", "scum", "vermin", "loser", "bastard"]
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, insults)
                if doc_id % 10 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(1, 400)
    ]
    docs = documents(spark, rows)
    clean_df = drop_toxic(
        docs, fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        doc_id for doc_id, _ in rows if doc_id % 10
    ]


def test_handles_empty_training_data(spark):
    fit = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    scores = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .select(fit.model.score("text"))
        .collect()
    )
    assert fit.scores().collect() == [] and all(0 <= score < 0.5 for (score,) in scores)


def test_held_out_recall_and_false_positive_rate(spark, tables):
    data_dir = tables("sf0.1")
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    held_out = scores.query("held_out")
    assert held_out.query("toxic == 1")["predicted"].mean() > 0.88
    assert held_out.query("toxic == 0")["predicted"].mean() < 0.01


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tables, tmp_path
):
    data_dir = tables("sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, data_dir).collect(),
    )
