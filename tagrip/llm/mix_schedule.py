"""Assign source blocks to the slots of a data mix. Each shard's assignments can be computed independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tagrip.llm.hashing import splitmix64_mix

_FEISTEL_ROUNDS = 6
_SHARDS_PER_SEGMENT = 64
_COUNTS, _ORDER, _PERMUTATION = range(3)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute_indices(indices: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map indices through a pseudorandom permutation of ``range(size)`` without materialising it.

    Uses a Feistel network over the next even power of two, with cycle walking for out-of-range results.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class MixSchedule:
    """A schedule that samples exactly ``wanted[s]`` tokens from source ``s``, which has ``sizes[s]`` tokens.

    Each epoch reads a source's full blocks in a newly shuffled order, followed by its partial block.
    The last block sampled from a source is truncated to meet the target exactly.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_length) - (
            -remainder // self.block_length
        )

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards combined, and for this shard.

        Quotas are split proportionally across segments of a few dozen shards. Within a segment,
        each shard draws multinomial counts from the quota left by the preceding shards. Counts
        therefore vary between shards like independent draws, while the totals stay exact.
        """
        start, end = 0, self.shards
        prior_counts = np.zeros_like(self.sizes)
        remaining = self.quotas
        while end - start > _SHARDS_PER_SEGMENT:
            middle = (start + end) // 2
            lower_quotas = _allocate_proportionally(
                (middle - start) * self.shard_blocks, remaining
            )
            if shard < middle:
                end, remaining = middle, lower_quotas
            else:
                start = middle
                prior_counts = prior_counts + lower_quotas
                remaining = remaining - lower_quotas
        counts = np.zeros_like(remaining)
        for shard_id in range(start, shard + 1):
            prior_counts = prior_counts + counts
            remaining = remaining - counts
            rng = np.random.default_rng([self.seed, _COUNTS, shard_id])
            counts = _capped_multinomial(
                rng, min(self.shard_blocks, remaining.sum()), remaining
            )
        return prior_counts, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the stream (source index), epoch, block and length for each slot of a shard."""
        prior_counts, counts = self.source_counts(shard)
        draws = [
            self._draws(int(s), prior_counts[s] + np.arange(counts[s]))
            for s in np.flatnonzero(counts)
        ]
        slots = np.random.default_rng([self.seed, _ORDER, shard]).permutation(
            np.concatenate(draws)
        )
        key_columns = {
            "shard": np.full(len(slots), shard),
            "slot": np.arange(len(slots)),
        }
        return key_columns | dict(zip(("stream", "epoch", "block", "length"), slots.T))

    def _draws(self, stream: int, draw_indices: np.ndarray) -> np.ndarray:
        size = int(self.sizes[stream])
        num_full_blocks = size // self.block_length
        epochs, positions = np.divmod(draw_indices, -(-size // self.block_length))
        blocks = positions.copy()
        for epoch in np.unique(epochs).tolist():
            shuffle_mask = (epochs == epoch) & (positions < num_full_blocks)
            blocks[shuffle_mask] = permute_indices(
                positions[shuffle_mask],
                num_full_blocks,
                [self.seed, _PERMUTATION, stream, epoch],
            )
        remaining_in_epoch = (
            np.minimum(size, self.wanted[stream] - epochs * size)
            - positions * self.block_length
        )
        lengths = np.minimum(remaining_in_epoch, self.block_length)
        return np.column_stack(
            [np.full(len(draw_indices), stream), epochs, blocks, lengths]
        )


def _allocate_proportionally(num_slots: int, available: np.ndarray) -> np.ndarray:
    cumulative = np.cumsum(available).astype(object) * num_slots // int(available.sum())
    return np.diff(cumulative.astype(np.int64), prepend=0)


def _capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``available``, resampling any draws that exceed it."""
    counts = np.zeros_like(available)
    while shortfall := num_slots - counts.sum():
        capacity = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts
