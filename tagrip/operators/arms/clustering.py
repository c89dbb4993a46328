"""k-means clustering that is deterministic for a given seed, regardless of partitioning.

A single k-means run can converge to a poor local optimum, and each restart takes many passes. To avoid
this, k-means|| (Bahmani et al. 2012) first samples candidates from all rows and weights each by the
number of rows nearest to it. Several restarts run locally on those candidates, and the one with the
lowest cost on the full dataset is refined with Lloyd's algorithm.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.numbers import uniform
from tagrip.operators.arms.training import ConvergenceError
from tagrip.operators.batches import reduce_matrix
from tagrip.sources.scratch import cached

SAMPLING_ROUNDS = 3
SAMPLES_PER_CLUSTER = 8
NUM_RESTARTS = 8
MAX_PASSES = 100

# Stop iterating once updating the centres reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002


def fit_centres(
    df: DataFrame,
    id_column: str,
    axes: Sequence[Column | str],
    num_clusters: int,
    seed: int,
) -> np.ndarray:
    """Fit k-means and return ``num_clusters`` centres, one per row, or fewer if there are too few distinct points."""
    feature_names = [f"v{i}" for i in range(len(axes))]
    with cached(df.select(id_column, *axes).toDF("id", *feature_names)) as points:
        candidates, coordinates = np.zeros((0, len(axes))), points.select(
            *feature_names
        )
        for round_index in range(SAMPLING_ROUNDS):
            points_with_rand = points.select(
                *feature_names, uniform(seed, F.lit(round_index), "id").alias("lot")
            )
            candidates = np.unique(
                np.vstack(
                    [
                        candidates,
                        _sample_candidates(points_with_rand, candidates, num_clusters),
                    ]
                ),
                axis=0,
            )
        if not len(candidates):
            return candidates
        weights, costs = _aggregate_cluster_totals(coordinates, [candidates])[0].T[:2]
        if not np.isfinite(
            costs.sum() + np.ptp(candidates, axis=0) @ np.ptp(candidates, axis=0)
        ):
            raise ValueError(
                "the points are too far apart for their squared distances to be represented"
            )
        rng = np.random.default_rng(seed % 2**64)
        centre_sets = [
            _fit_local_kmeans(candidates, weights, num_clusters, rng)
            for _ in range(NUM_RESTARTS)
        ]
        updates = map(
            _update_centres,
            centre_sets,
            _aggregate_cluster_totals(coordinates, centre_sets),
        )
        # Compare costs in float32 so that summation order cannot break ties between equivalent restarts.
        means, _, _ = min(updates, key=lambda update: np.float32(update[1] - update[2]))
        return _run_lloyd_iterations(coordinates, means, num_clusters)


def nearest_centre(axes: Sequence[Column | str], centres: np.ndarray) -> Column:
    """Return a struct column with the index of the nearest centre (``cluster_no``) and the ``distance`` to it."""

    @F.pandas_udf("cluster_no int, distance double")
    def assign(points: pd.DataFrame) -> pd.DataFrame:
        labels, squared_distances = _assign_clusters(points.to_numpy(float), centres)
        return pd.DataFrame(
            {"cluster_no": labels, "distance": np.sqrt(squared_distances)}
        )

    return assign(F.struct(*axes))


def _run_lloyd_iterations(
    points: DataFrame, centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all rows, reseeding missing or empty clusters at the point farthest from any centre."""
    for _ in range(MAX_PASSES):
        (totals,) = _aggregate_cluster_totals(points, [centres])
        non_empty = totals[:, 0] > 0
        means, cost, cost_reduction = _update_centres(
            centres[non_empty], totals[non_empty]
        )
        if len(means) < num_clusters and cost > 0:
            distance = nearest_centre(points.columns, centres[non_empty])["distance"]
            farthest = (
                points.withColumn("_distance", distance)
                .orderBy(F.desc("_distance"), *points.columns)
                .first()
            )
            centres = np.vstack([centres[non_empty], farthest[:-1]])
        elif cost_reduction <= CONVERGENCE_TOLERANCE * cost:
            return centres[non_empty]
        else:
            centres = means
    raise ConvergenceError(f"the centres were still moving after {MAX_PASSES} passes")


def _sample_candidates(
    points_with_rand: DataFrame, candidates: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Sample new candidates in one pass, weighted by squared distance to the nearest existing candidate.

    Uses weighted reservoir sampling: each row's uniform random value (the last column) is converted
    to an exponential key with its weight as the rate, and the rows with the smallest keys are kept.
    """

    def take_smallest_keys(*samples: np.ndarray) -> np.ndarray:
        combined = np.vstack(samples)
        return combined[
            np.argsort(combined[:, -1])[: SAMPLES_PER_CLUSTER * num_clusters]
        ]

    def sample_block(block: np.ndarray) -> np.ndarray:
        weights = (
            _assign_clusters(block[:, :-1], candidates)[1]
            if len(candidates)
            else np.ones(len(block))
        )
        block = block[weights > 0]
        weights = weights[weights > 0]
        return take_smallest_keys(
            np.column_stack([block[:, :-1], -np.log1p(-block[:, -1]) / weights])
        )

    sampled = reduce_matrix(points_with_rand, sample_block, take_smallest_keys)
    return candidates if sampled is None else sampled[:, :-1]


def _aggregate_cluster_totals(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute the cluster totals for several sets of centres in a single pass."""
    totals = reduce_matrix(
        points,
        lambda block: np.vstack(
            [
                _compute_cluster_totals(block, np.ones(len(block)), centres)
                for centres in centre_sets
            ]
        ),
    )
    return np.split(
        totals, np.cumsum([len(centres) for centres in centre_sets[:-1]], dtype=int)
    )


def _fit_local_kmeans(
    sample: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centres to a weighted sample using greedy k-means++ initialisation and Lloyd's algorithm."""
    centres = sample[[rng.choice(len(sample), p=weights / weights.sum())]]
    while (
        len(centres) < num_clusters
        and (costs := weights * _assign_clusters(sample, centres)[1]).any()
    ):
        trials = sample[rng.choice(len(sample), size=4, p=costs / costs.sum())]
        best = min(
            trials,
            key=lambda trial: np.minimum(
                costs, weights * ((sample - trial) ** 2).sum(axis=1)
            ).sum(),
        )
        centres = np.vstack([centres, best])
    previous_cost = np.inf
    while True:
        centres, cost, _ = _update_centres(
            centres, _compute_cluster_totals(sample, weights, centres)
        )
        if not cost < previous_cost * (1 - CONVERGENCE_TOLERANCE / 10):
            return centres
        previous_cost = cost


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    squared_distances = np.array(
        [
            np.einsum("ij,ij->i", offsets := points - centre, offsets)
            for centre in centres
        ]
    )
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def _compute_cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per cluster with its total weight, cost and weighted sum of offsets from the centre."""
    labels, squared_distances = _assign_clusters(points, centres)
    terms = [1.0, squared_distances, *(points - centres[labels]).T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def _update_centres(
    centres: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the cluster means, the cost before the update and the resulting cost reduction."""
    shifts = totals[:, 2:] / np.maximum(totals[:, :1], 1.0)
    return centres + shifts, totals[:, 1].sum(), (totals[:, :1] * shifts**2).sum()
