"""Learn a partitioning of a vector space from a sample's k-NN graph (Dong et al. 2020).

The graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained
on the partition distribution of each point's neighbours, which extends the partitioning to unseen vectors.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
IMBALANCE = 0.1
SMOOTHING_STEPS = 8
REFINING_STEPS = 20
TRAINING_STEPS = 400
TRAINING_BATCH = 512
LEARNING_RATE = 0.5
WEIGHT_DECAY = 1e-3

_DISTANCE_BATCH_SIZE = 1 << 22
# Clip scaled coordinates to this bound so that outliers cannot overflow or dominate training.
_MAX_COORDINATE = 10.0


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier over partitions, with its input scaling parameters."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _scale_and_clip(vectors, self.centre, self.scale) @ self.weights + self.bias
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Fit a router over ``num_partitions`` partitions. The sample must contain at least one vector."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    deviations = np.abs(sample - centre).mean(axis=1)
    scale = np.asarray(
        np.median(deviations[deviations > 0]) if deviations.any() else 1.0
    )
    # Deduplicate: identical points would only be each other's neighbours, and no classifier can separate them.
    points = np.unique(_scale_and_clip(sample, centre, scale), axis=0)
    graph = build_knn_graph(points, min(GRAPH_NEIGHBOURS, len(points) - 1))
    labels = partition_graph(points, graph, num_partitions, rng)
    weights, bias = _fit_softmax(
        points, np.column_stack([labels, labels[graph]]), num_partitions, rng
    )
    return Router(centre, scale, weights, bias)


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, excluding the point itself."""
    points = points.astype(np.float32)
    half_sq_norms = (points**2).sum(axis=1) / 2
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(points))
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), batch_size):
        distance_scores = half_sq_norms - points[start : start + batch_size] @ points.T
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        graph[start : start + batch_size] = np.argpartition(distance_scores, k, axis=1)[
            :, :k
        ]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition, keeping the edge cut small and sizes within IMBALANCE of the mean.

    Recursive spectral bisection produces equal-sized partitions. Balanced label propagation then moves points
    to the partition with most of their neighbours, subject to the size limits (Ugander and Backstrom 2013).
    """
    num_points = len(points)
    sources = np.repeat(np.arange(num_points), graph.shape[1])
    edges = np.array([np.append(sources, graph), np.append(graph, sources)])
    labels = _bisect(points, edges, num_partitions)
    min_size, max_size = (
        int(num_points / num_partitions * (1 + sign * IMBALANCE)) for sign in (-1, 1)
    )
    for _ in range(REFINING_STEPS):
        votes = np.bincount(
            edges[0] * num_partitions + labels[edges[1]],
            minlength=num_points * num_partitions,
        ).reshape(num_points, -1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(num_points), labels]
        # Move only a random half per iteration; otherwise neighbours would oscillate between partitions.
        candidates = np.flatnonzero((gain > 0) & (rng.random(num_points) < 0.5))
        sizes = np.bincount(labels, minlength=num_partitions)
        for point in candidates[np.argsort(-gain[candidates], kind="stable")]:
            if sizes[best[point]] < max_size and sizes[labels[point]] > min_size:
                sizes[[labels[point], best[point]]] += (-1, 1)
                labels[point] = best[point]
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, num_partitions: int) -> np.ndarray:
    """Recursively split on the first principal component, smoothed over the graph to keep its low-frequency modes."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions == 1 or len(points) < 2:
        return labels
    centred = points - points.mean(axis=0)
    projection = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    degree = np.bincount(edges[0], minlength=len(points))
    for _ in range(SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(edges[0], projection[edges[1]], len(points))
        ) / (degree + 1)
    num_left = num_partitions // 2
    splits = np.split(
        np.argsort(projection, kind="stable"),
        [len(points) * num_left // num_partitions],
    )
    for indices, label_offset, num_subpartitions in zip(
        splits, (0, num_left), (num_left, num_partitions - num_left)
    ):
        local_ids = np.full(len(points), -1)
        local_ids[indices] = np.arange(len(indices))
        local_edges = local_ids[edges]
        labels[indices] = label_offset + _bisect(
            points[indices],
            local_edges[:, (local_edges >= 0).all(axis=0)],
            num_subpartitions,
        )
    return labels


def _fit_softmax(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy against each point's neighbourhood label distribution, using SGD with momentum."""
    inputs = np.column_stack([points, np.ones(len(points))])
    learning_rate = (
        LEARNING_RATE / np.linalg.eigvalsh(inputs.T @ inputs / len(inputs))[-1]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], num_partitions))
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=TRAINING_BATCH)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(TRAINING_BATCH)[:, None], neighbour_labels[batch]),
            1 / neighbour_labels.shape[1],
        )
        velocity = (
            0.9 * velocity
            + inputs[batch].T @ errors / TRAINING_BATCH
            + WEIGHT_DECAY * weights
        )
        weights -= learning_rate * (1 - step / TRAINING_STEPS) * velocity
    return weights[:-1], weights[-1]


def _scale_and_clip(
    vectors: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_MAX_COORDINATE, _MAX_COORDINATE)
