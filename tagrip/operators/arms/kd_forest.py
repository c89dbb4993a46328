"""k-d trees in NumPy, used to search a cell inside a task."""

from collections.abc import Iterator

import numpy as np

# The most pairs of a query and a node that are looked at together, which bounds a search's memory.
PAIR_BATCH_SIZE = 8_192


def spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges laid end to end: which range each position belongs to, and the positions."""
    sizes = stops - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (stops - np.cumsum(sizes))[owners]


class KdForest:
    """One tree per group, all built and searched level by level together.

    Points are given as one row per axis. Groups are numbered from 0 without gaps, and node g is
    the root of group g. A node covers ``order[start:stop]``, which lie in the box from ``low`` to
    ``high``. Its children are ``left``, for values below ``cut`` on ``axis``, and ``left + 1``.
    """

    def __init__(self, points: np.ndarray, groups: np.ndarray, leaf_size: int):
        self.order = np.argsort(groups, kind="stable")
        ranks = np.argsort(np.argsort(points, axis=1, kind="stable"), axis=1)
        stop = np.cumsum(np.bincount(groups))
        start = np.append(0, stop[:-1])
        levels = []
        nodes = 0
        while len(start):
            nodes += len(start)
            owner, places = spans(start, stop)
            members = self.order[places]
            firsts = np.cumsum(stop - start) - (stop - start)
            values = points[:, members]
            low = np.minimum.reduceat(values, firsts, axis=1)
            high = np.maximum.reduceat(values, firsts, axis=1)
            axis = np.argmax(high - low, axis=0)
            self.order[places] = members = members[
                np.argsort(owner * len(groups) + ranks[axis[owner], members])
            ]

            # Equal values stay together, on whichever side of the median leaves the better balance.
            along = points[axis[owner], members]
            median = along[firsts + (stop - start) // 2][owner]
            below = np.add.reduceat(along < median, firsts)
            above = np.add.reduceat(along > median, firsts)
            split = (stop - start > leaf_size) & (below + above > 0)
            middle = np.where(below >= above, start + below, stop - above)
            left = np.where(split, nodes + 2 * (np.cumsum(split) - 1), -1)
            levels.append(
                (start, stop, low, high, axis, points[axis, self.order[middle]], left)
            )
            start = np.stack([start, middle], 1)[split].ravel()
            stop = np.stack([middle, stop], 1)[split].ravel()
        self.start, self.stop, self.low, self.high, self.axis, self.cut, self.left = (
            np.concatenate(field, axis=-1) for field in zip(*levels)
        )

    def leaf_of(self, queries: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The leaf into whose region each query falls."""
        nodes = roots.copy()
        while len(going := np.flatnonzero(self.left[nodes] >= 0)):
            at = nodes[going]
            nodes[going] = self.left[at] + (
                queries[self.axis[at], going] >= self.cut[at]
            )
        return nodes

    def leaves_within(
        self, queries: np.ndarray, roots: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Chunks of (query, leaf) pairs no farther apart than ``radius``, which may be lowered meanwhile."""
        pending = [(np.arange(len(roots)), roots)]
        while pending:
            query, node = pending.pop()
            if len(query) > PAIR_BATCH_SIZE:
                pending.extend(zip(np.array_split(query, 2), np.array_split(node, 2)))
                continue
            squared = 0.0
            for values, low, high in zip(queries, self.low, self.high):
                value = values[query]
                squared += (
                    np.minimum(np.maximum(value, low[node]), high[node]) - value
                ) ** 2
            near = np.sqrt(squared) <= radius[query]
            is_leaf = self.left[node] < 0
            if (inner := near & ~is_leaf).any():
                pending.append(
                    (
                        np.repeat(query[inner], 2),
                        (self.left[node[inner], None] + [0, 1]).ravel(),
                    )
                )
            if (reached := near & is_leaf).any():
                yield query[reached], node[reached]
