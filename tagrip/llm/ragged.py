"""Ragged arrays: variable-length sequences stored in one flat NumPy array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Gather indices use more memory than the values, so compute them for this many sequences at a time.
_GATHER_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Ragged:
    """A ragged array where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: np.dtype | type) -> Self:
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(lists), dtype), list(map(len, lists))
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of sequences."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return type(self)(self.values[mask], self.offsets - dropped_before)

    def followed_by(self, other: Self) -> Self:
        """Return a new ragged array with the sequences of ``other`` appended."""
        return self.from_lengths(
            np.append(self.values, other.values), np.append(self.lengths, other.lengths)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Gather the sequences at ``indices``, in that order."""
        lengths = self.lengths[indices]
        offsets = lengths_to_offsets(lengths)
        values = np.empty(offsets[-1], self.values.dtype)
        for start, end in pairwise(
            [*range(0, len(indices), _GATHER_BATCH_SIZE), len(indices)]
        ):
            shifts = np.repeat(
                self.offsets[indices[start:end]] - offsets[start:end],
                lengths[start:end],
            )
            values[offsets[start] : offsets[end]] = self.values[
                shifts + np.arange(offsets[start], offsets[end])
            ]
        return type(self)(values, offsets)

    def expand(self, lookup: Self) -> Self:
        """Replace each value ``v`` with the values of sequence ``v`` in ``lookup``."""
        gathered = lookup.take(self.values)
        return type(self)(gathered.values, gathered.offsets[self.offsets])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into contiguous index ranges. A range may exceed ``limit``, but by less than its last item's size."""
    starts = lengths_to_offsets(sizes)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1))
    return list(pairwise([*boundaries.tolist(), len(sizes)]))
