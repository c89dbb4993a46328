"""Tests of the nearest-neighbour join against brute force, with cells small enough that most searches cross cell boundaries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagrip.operators.arms.neighbours import BLOCK_KEYS, NeighbourSearch
from tagrip.plans import arms
from tests.helpers import assert_same_rows, read_complete_poses

AXES = ["x", "y", "z"]


def pairwise_distances(points):
    distances = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.nan)
    return distances


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(6)
    point_clouds = {
        "even": rng.random((700, 3)),
        "lattice with copies": rng.integers(0, 7, (900, 3)).astype(float),
        "clumps and outliers": rng.normal(size=(900, 3))
        * 10.0 ** rng.choice([-6, 0, 0, 0, 7], (900, 1)),
        "line": np.outer(np.arange(400), [0, 1, 0]).astype(float),
        "one crowded spot": np.vstack([np.zeros((500, 3)), np.eye(3)]),
        **{f"tiny {size}": rng.random((size, 3)) for size in range(1, 30)},
    }
    points_pdf = pd.concat(
        pd.DataFrame(cloud, columns=AXES).assign(kind=kind)
        for kind, cloud in point_clouds.items()
    )
    return points_pdf.assign(id=2**62 + rng.permutation(len(points_pdf))).sort_values(
        "id"
    )


def brute_force_knn(points, k):
    for kind, group in points.groupby("kind"):
        ids = group["id"].tolist()
        distances = pairwise_distances(group[AXES].to_numpy())
        for query_idx, sorted_indices in enumerate(
            np.argsort(distances, axis=1, kind="stable")
        ):
            for rank, neighbour_idx in enumerate(
                sorted_indices[: min(k, len(ids) - 1)], start=1
            ):
                yield kind, ids[query_idx], rank, ids[neighbour_idx], float(
                    distances[query_idx, neighbour_idx]
                )


@pytest.mark.parametrize(("count", "cell_size"), [(1, 300), (3, 60), (20, 150)])
def test_nearest_matches_brute_force(spark, points, count, cell_size):
    points_df = spark.createDataFrame(points)
    actual_df = NeighbourSearch(points_df, "id", AXES, ["kind"], cell_size).nearest(
        points_df, count
    )
    assert_same_rows(actual_df, [row[1:] for row in brute_force_knn(points, count)])


def test_mutual_pairs_of_subset_within_max_distance(spark, points):
    subset = points.iloc[::2]
    nearest = {
        point_id: (neighbour_id, kind, distance)
        for kind, point_id, _, neighbour_id, distance in brute_force_knn(subset, 1)
    }
    expected = [
        (point_id, *match)
        for point_id, match in nearest.items()
        if nearest[match[0]][0] == point_id < match[0] and match[2] <= 1
    ]
    search = NeighbourSearch(
        spark.createDataFrame(points), "id", AXES, ["kind"], cell_size=150
    )
    partitioned_df = search.place(spark.createDataFrame(subset))
    assert_same_rows(
        search.mutual_pairs(partitioned_df.withColumn("reach", F.lit(1.0))), expected
    )


def test_task_input_is_bounded_by_one_cell_and_one_query_block(
    spark, points, monkeypatch
):
    block_stats = []
    original_answered = NeighbourSearch._answered

    def record_block_sizes(search, df, *args):
        block_stats.append(
            df.groupBy(BLOCK_KEYS)
            .agg(F.count_if("_hosts"), F.count_if("_asks"))
            .toPandas()
            .to_numpy()
        )
        return original_answered(search, df, *args)

    # Every cell has fewer than k = 60 points, so each query point must probe every cell.
    monkeypatch.setattr(NeighbourSearch, "_answered", record_block_sizes)
    uniform_points = points.query("kind == 'even'")
    points_df = spark.createDataFrame(uniform_points)
    actual_df = NeighbourSearch(points_df, "id", AXES, ["kind"], cell_size=50).nearest(
        points_df, 60
    )
    assert_same_rows(
        actual_df, [row[1:] for row in brute_force_knn(uniform_points, 60)]
    )
    _, max_block_id, max_candidates, max_queries = np.vstack(block_stats).max(axis=0)
    assert max_block_id > 10 and max_candidates <= 50 and max_queries <= 80


def test_approximate_distances_are_within_slack_factor(spark, points):
    points_df = spark.createDataFrame(points)
    actual = (
        NeighbourSearch(points_df, "id", AXES, ["kind"], cell_size=150)
        .nearest(points_df, 1, slack=2.0)
        .collect()
    )
    exact_distances = {
        point_id: distance for _, point_id, _, _, distance in brute_force_knn(points, 1)
    }
    assert sorted(row.id for row in actual) == sorted(exact_distances)
    assert all(
        exact_distances[row.id] <= row.distance <= 2 * exact_distances[row.id]
        for row in actual
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_approximate_nearest_poses_are_within_five_percent_of_exact(
    spark, tables, data
):
    poses = read_complete_poses(tables(data), joints=7, tracked=False)
    distances = pairwise_distances(np.stack(poses["angles"]))
    actual = (
        arms.nearest_poses_approx(spark, tables(data)).toPandas().sort_values("pose_id")
    )
    assert actual["pose_id"].tolist() == poses.index.tolist()
    neighbour_distances = distances[
        np.arange(len(poses)), poses.index.get_indexer(actual["neighbour_id"])
    ]
    assert (
        np.allclose(actual["distance"], neighbour_distances)
        and (neighbour_distances <= 1.05 * np.nanmin(distances, axis=1)).all()
    )
