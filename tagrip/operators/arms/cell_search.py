"""Task-local k-nearest-neighbour search within a cell, used by the neighbour join."""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from tagrip.operators.arms.kd_forest import KdForest, spans

LEAF_SIZE = 16
QUERY_BATCH_SIZE = 8_192


class Matches(NamedTuple):
    """Parallel arrays of query point indices, host point indices and the distances between them."""

    query: np.ndarray
    host: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))

    def at(self, selector: np.ndarray) -> "Matches":
        return Matches(*(field[selector] for field in self))


class CellSearch:
    """Finds each point's ``count`` nearest hosts in the same group, within the search radius ``reach``.

    Hosts are the candidate neighbours, i.e. the points assigned to the cell; every group needs at least
    one. ``points`` has shape (n_axes, n_points). Distance ties are broken by the lower host index.
    """

    def __init__(
        self,
        points: np.ndarray,
        groups: np.ndarray,
        is_host: np.ndarray,
        reach: np.ndarray,
        count: int,
    ):
        self.points = points
        self.groups = groups
        self.radius = reach.copy()
        self.count = count
        hosts = np.flatnonzero(is_host)
        self.forest = KdForest(points[:, hosts], groups[hosts], LEAF_SIZE)
        self.hosts = hosts[self.forest.order]
        self.leaves = self.forest.leaf_of(points, groups)

    def nearest(self, query_indices: np.ndarray, slack: float) -> Matches:
        """Return each query's nearest hosts, pruning leaves that cannot improve the distance by a factor of ``slack``."""
        results = []
        for batch in self._blocks(query_indices):
            matches = [self._first_guess(batch)]
            search_radius = self.radius[batch] / slack
            for query, leaf in self.forest.leaves_within(
                self.points[:, batch], self.groups[batch], search_radius
            ):
                pair_indices, positions = spans(
                    self.forest.start[leaf], self.forest.stop[leaf]
                )
                matches.append(
                    self._within_radius(
                        self._measure(batch[query][pair_indices], self.hosts[positions])
                    )
                )
                if (
                    sum(len(part.query) for part in matches)
                    > 8 * self.count * QUERY_BATCH_SIZE
                ):
                    matches = [self._keep_best(matches)]
                    search_radius[:] = self.radius[batch] / slack
            results.append(self._keep_best(matches))
        return Matches.joined(results)

    def _blocks(self, query_indices: np.ndarray) -> list[np.ndarray]:
        sorted_by_leaf = query_indices[
            np.argsort(self.forest.start[self.leaves[query_indices]], kind="stable")
        ]
        return np.array_split(
            sorted_by_leaf, math.ceil(len(sorted_by_leaf) / QUERY_BATCH_SIZE)
        )

    def _first_guess(self, batch: np.ndarray) -> Matches:
        """Tighten each query's radius using the hosts in and after its own leaf, and return the matches within it."""
        window_size = LEAF_SIZE + self.count
        root = self.groups[batch, None]
        group_start = self.forest.start[root]
        group_stop = self.forest.stop[root]
        window_start = np.maximum(
            np.minimum(
                self.forest.start[self.leaves[batch, None]], group_stop - window_size
            ),
            group_start,
        )
        positions = window_start + np.arange(window_size)
        candidates = self._measure(
            np.repeat(batch[:, None], window_size, axis=1),
            self.hosts[np.minimum(positions, group_stop - 1)],
        )
        candidates.distance[
            (positions >= group_stop) | (candidates.query == candidates.host)
        ] = np.nan
        self.radius[batch] = np.fmin(
            self.radius[batch], np.sort(candidates.distance, axis=1)[:, self.count - 1]
        )
        return self._within_radius(candidates)

    def _measure(self, query: np.ndarray, host: np.ndarray) -> Matches:
        return Matches(
            query,
            host,
            np.sqrt(
                sum((axis.take(query) - axis.take(host)) ** 2 for axis in self.points)
            ),
        )

    def _within_radius(self, candidates: Matches) -> Matches:
        return candidates.at(
            (candidates.distance <= self.radius[candidates.query])
            & (candidates.query != candidates.host)
        )

    def _keep_best(self, parts: list[Matches]) -> Matches:
        """Keep the ``count`` nearest distinct hosts per query, and tighten its radius once it has that many."""
        matches = Matches.joined(parts)
        matches = matches.at(
            np.lexsort((matches.host, matches.distance, matches.query))
        )
        matches = matches.at(
            (np.diff(matches.query, prepend=-1) != 0)
            | (np.diff(matches.host, prepend=-1) != 0)
        )
        rank = np.arange(len(matches.query)) - np.searchsorted(
            matches.query, matches.query
        )
        kth_nearest = matches.at(rank == self.count - 1)
        self.radius[kth_nearest.query] = kth_nearest.distance
        return matches.at(rank < self.count)
