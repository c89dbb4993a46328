"""Vectorised byte-pair encoding (BPE) merges over a batch of sequences stored in one ragged array."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tagrip.llm.ragged import Ragged, lengths_to_offsets


class MergeTable:
    """BPE merge rules (rank, left, right, merged) over symbol ids, applied lowest rank first and leftmost on ties.

    No merged symbol may cover more than ``max_token_length`` input symbols.
    """

    def __init__(
        self, merges: Sequence[tuple[int, int, int, int]], max_token_length: int
    ):
        ranks, left, right, self._merged = (
            np.array(sorted(merges), np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._no_merge = len(ranks)
        self._reach = 2 * max_token_length
        merge_ids = np.arange(len(ranks))
        last_tied = np.searchsorted(ranks, ranks, "right") - 1
        self._last_tied = np.append(last_tied, self._no_merge).astype(np.int32)

        # A merge *cascades* if its output can feed a merge that takes priority over its remaining occurrences.
        first_use = np.full(
            np.max([left, right, self._merged], initial=0) + 1, self._no_merge
        )
        np.minimum.at(first_use, np.append(left, right), np.tile(merge_ids, 2))
        self._cascades = np.isin(
            last_tied, last_tied[first_use[self._merged] <= last_tied]
        )

    def survivors(self, sequences: Ragged) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges.

        In each iteration, every sequence merges the occurrences of its own lowest-ranked pair. Finished
        sequences are removed from the arrays, and only pairs adjacent to a merge are looked up again.
        """
        counts = sequences.lengths
        active = np.flatnonzero(counts)
        symbols = sequences.values.copy()
        lengths = counts[active]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        merge_ids = self._merges_at(np.arange(len(symbols)), symbols, is_last)
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            best_merge_ids = self._last_tied[np.minimum.reduceat(merge_ids, starts)]
            unfinished = best_merge_ids < self._no_merge
            keep_mask = np.repeat(unfinished, lengths)
            positions = np.flatnonzero(
                (merge_ids <= np.repeat(best_merge_ids, lengths)) & keep_mask
            )
            positions = self._independent(
                positions, self._cascades[merge_ids[positions]], starts
            )

            symbols[positions], is_last[positions], keep_mask[positions + 1] = (
                self._merged[merge_ids[positions]],
                is_last[positions + 1],
                False,
            )
            lengths = lengths - np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            counts[active] = lengths

            merge_ids[positions] = merge_ids[positions - 1] = -1
            symbols = symbols[keep_mask]
            is_last = is_last[keep_mask]
            merge_ids = merge_ids[keep_mask]
            active = active[unfinished]
            lengths = lengths[unfinished]
            stale = np.flatnonzero(merge_ids < 0)
            merge_ids[stale] = self._merges_at(stale, symbols, is_last)
        return counts

    def _merges_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Look up the merge id (its index in rank order) for the pair starting at each position."""
        merge_ids = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(
            (merge_ids < 0) | is_last[positions], self._no_merge, merge_ids
        ).astype(np.int32)

    def _independent(
        self, positions: np.ndarray, cascades: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Select the occurrences of each sequence's best pair that are safe to merge in this iteration.

        In an overlapping run like 'aaaa', every other position is selected. A cascading merge is also
        deferred while its cascade could overlap that of the preceding occurrence.
        """
        gaps = np.diff(positions, prepend=-2)
        run_starts = np.maximum.accumulate(np.where(gaps > 1, positions, 0))
        can_merge = (positions - run_starts) % 2 == 0
        if cascades.any():
            is_first_in_sequence = (
                np.diff(np.searchsorted(starts, positions, "right"), prepend=0) > 0
            )
            can_merge &= ~cascades | is_first_in_sequence | (gaps > self._reach)
        return positions[can_merge]
