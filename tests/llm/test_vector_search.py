"""Test learned partitioning and approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagrip.llm import queries, vector_search
from tagrip.llm.learned_partitions import partition_graph, build_knn_graph
from tagrip.llm.vector_search import build_index, search
from tests.helpers import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, rows):
    vectors = spark.createDataFrame(
        [(vec_id, vector and [*vector]) for vec_id, vector in rows], VECTOR_SCHEMA
    )
    return vectors.withColumns(
        {
            name: F.lit("extra")
            for name in ("partition", "score", "rank", "route", "cell")
        }
    )


def brute_force_knn(points, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, distances[vec_id].item())
            for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
        )


def recall(results, ground_truth):
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(30, 12))[rng.integers(30, size=4000)] * 3
        + rng.normal(size=(4000, 12))
        + 50
    )


def test_partitions_are_balanced_with_low_edge_cut(clustered):
    graph = build_knn_graph(clustered - 50, 10)
    partition_ids = partition_graph(clustered, graph, 25, np.random.default_rng(0))
    assert (
        144 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 176
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.75


def test_router_trained_on_sample_reaches_high_recall_with_few_probes(spark, clustered):
    vectors = create_vectors_df(spark, enumerate(clustered.tolist()))
    index = build_index(vectors, sample_size=1200)
    assert (
        index.sizes.sum() == len(clustered)
        and index.probes <= len(index.sizes) / 5
        and index.recall >= 0.97
    )
    results = search(index, vectors.where("vec_id % 50 = 0")).collect()
    assert recall(results, list(brute_force_knn(clustered, range(0, 4000, 50)))) >= 0.9


def test_recall_on_unclustered_vectors(spark, tables):
    embeddings = pd.read_parquet(f"{tables('sf0.1')}/embeddings.parquet").sort_values(
        "vec_id"
    )
    points = np.stack(embeddings["embedding"]).astype(float)
    results = queries.nearest_embeddings(spark, tables("sf0.1")).collect()
    ground_truth = list(brute_force_knn(points, range(0, len(points), 100)))
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.9
    assert all(
        row.score
        == pytest.approx(np.linalg.norm(points[row[0]] - points[row[2]]), 1e-14)
        for row in results
    )


def test_search_handles_ties_skew_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 40)
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 8)
    points = np.random.default_rng(2).integers(1, 5, (450, 3)) + 1e9
    points[::3], points[1] = 1e9, 1e150
    rows = list(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1e9, None, 1e9],
        [1e9, np.nan, 1e9],
        [-np.inf, 1e9, 1e9],
        [1e9, 1e9],
    ]
    vectors = create_vectors_df(
        spark,
        [
            *rows,
            *rows[:20],
            (5, [2e9] * 3),
            (None, rows[0][1]),
            *zip(range(-70, 0, 10), invalid_vectors),
        ],
    )
    index = build_index(vectors)
    results = search(index, vectors.where("vec_id % 10 = 0"), probes=len(index.sizes))
    assert_same_rows(
        results.drop("partition"), brute_force_knn(points, range(0, 450, 10))
    )


def test_search_probes_extra_partitions_until_enough_candidates(spark, clustered):
    vectors = create_vectors_df(spark, enumerate(clustered[:8].tolist()))
    results = search(build_index(vectors, partitions=4), vectors, probes=1)
    assert_same_rows(
        results.drop("partition"), brute_force_knn(clustered[:8], range(8))
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    assert (
        search(
            build_index(create_vectors_df(spark, rows)), create_vectors_df(spark, rows)
        ).collect()
        == []
    )
