"""Test the sharded Kneser-Ney model against a reference implementation, and its perplexity thresholds."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tagrip.llm import queries
from tagrip.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    compute_perplexities,
    train,
)
from tagrip.llm.quality import GRID_STEP, rate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

REFERENCE_TEXTS = [
    *(
        generate_text(seed, 40, "ka ka ka lo lo mi ré tu sen dor al en is x y z q")
        for seed in range(25)
    ),
    None,
    "",
    "ka",
]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(
                *(list(counts.values()).count(frequency) for frequency in (1, 2, 3, 4))
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n1, n2, n3, n4):
        y = n1 / (n1 + 2 * n2 or 1)
        discounts = (
            (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
            if n1 * n2 * n3 * n4
            else (0,)
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        padded = BEGIN * (self.order - 1) + (text or "").encode() + END
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        next_counts = self.followers.get(ngram[:-1])
        discounts = (0, *self.discounts[len(ngram)])
        if not next_counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            next_counts[ngram[-1]]
            - discounts[min(next_counts[ngram[-1]], 3)]
            + backoff_mass * lower_order_prob
        ) / next_counts.total()

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        return math.exp(
            -sum(
                n * math.log(self.probability(ngram))
                for ngram, n in ngram_counts.items()
            )
            / ngram_counts.total()
        )


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, enumerate(REFERENCE_TEXTS)), counts_per_shard=900)


@pytest.mark.parametrize("context", [b"kalo", b"?!ka", b"????", BEGIN * 4])
def test_reference_model_probabilities_sum_to_one(context):
    reference_model = ReferenceNgramModel(REFERENCE_TEXTS, 5)
    assert sum(
        reference_model.probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 5, 7])
def test_sharded_perplexity_matches_reference_model(spark, order):
    sharded_model = train(
        documents(spark, enumerate(REFERENCE_TEXTS)),
        order,
        counts_per_shard=100 * order,
    )
    reference_model = ReferenceNgramModel(REFERENCE_TEXTS, order)
    assert all(
        sharded_model.discounts[n] == pytest.approx(reference_model.discounts[n])
        for n in range(1, order + 1)
    )
    assert order == 2 or (
        sharded_model.shards > 3
        and sharded_model.discounts[order] != FALLBACK_DISCOUNTS
    )

    texts = [
        *EDGE_CASE_TEXTS,
        *REFERENCE_TEXTS[:3],
        *(generate_text(seed, 60) for seed in range(50, 60)),
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, "no id")]
    scored = compute_perplexities(
        documents(spark, rows), sharded_model, block_bytes=700
    ).collect()
    expected = sorted(
        (str(doc_id), len((text or "").encode()) + 1, reference_model.perplexity(text))
        for doc_id, text in rows
    )
    actual = sorted((str(row.doc_id), row.n_symbols, row.perplexity) for row in scored)
    assert actual == [
        (doc_id, n_symbols, pytest.approx(perplexity, rel=1e-5))
        for doc_id, n_symbols, perplexity in expected
    ]


def test_corpus_is_scanned_and_packed_once(spark, tables, model):
    plan = get_executed_plan(
        compute_perplexities(
            spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"), model
        )
    )
    assert (
        plan.count("MapInArrow") == 3
        and "ReusedExchange" in plan
        and "Broadcast" not in plan
    )


def test_keep_fraction_is_applied_per_language(spark, model):
    rows = [
        (
            seed,
            generate_text(seed, 30) + "#" * 3 * (seed % 10),
            ["en", "de", None][seed // 10],
        )
        for seed in range(30)
    ]
    rows += [(30 + i, "all tied", "fr") for i in range(4)]
    ratings = (
        rate_quality(documents(spark, rows), model, 0.7, {"de": 0.25})
        .toPandas()
        .fillna({"lang": "none"})
    )
    assert ratings.groupby("lang")["keep"].sum().to_dict() == {
        "en": 7,
        "de": 3,
        "none": 7,
        "fr": 4,
    }
    assert ratings["keep"].equals(ratings["perplexity"] <= ratings["threshold"])
    min_threshold_ratio = (
        ratings[ratings["keep"]]
        .eval("ratio = threshold / perplexity")
        .groupby("lang")["ratio"]
        .min()
    )
    assert (min_threshold_ratio < math.exp(GRID_STEP)).all()


def test_empty_tables(spark, model):
    empty_df = documents(spark, [])
    assert rate_quality(empty_df, model).isEmpty()
    assert compute_perplexities(
        documents(spark, [(1, "text")]), train(empty_df)
    ).first().perplexity == pytest.approx(256)


def test_filter_keeps_high_quality_and_rejects_mostly_low_quality_documents(
    spark, tables
):
    data_dir = tables("sf0.01")
    ratings = (
        queries.document_quality(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    assert ratings.query("quality == 1")["keep"].mean() > 0.95
    assert ratings.query("not keep")["quality"].mean() < 0.3
