"""Static range asymmetric numeral system (rANS) coding (Duda 2013) with interleaved states (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. Each lane is a 64-bit state that renormalises
32 bits at a time, and all lanes advance in one vectorised operation. An encoded block holds the lanes'
final states followed by the emitted words, and needs only the frequency table to be decoded.
"""

from functools import cached_property
from typing import Self

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
# Each lane adds eight bytes of overhead, so short blocks use fewer lanes.
SYMBOLS_PER_LANE = 512

_STATE_LOWER_BOUND = 1 << 31


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


class FrequencyTable:
    """The encodable symbols and their frequencies, normalised to sum to ``2 ** SCALE_BITS``."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self._symbols = symbols.astype(np.uint32)
        self._frequency = np.zeros(int(symbols.max()) + 1, np.uint64)
        self._frequency[symbols] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table from counts indexed by symbol. Every symbol that occurs gets at least one slot."""
        symbols = np.flatnonzero(counts)
        spare_slots = (1 << SCALE_BITS) - len(symbols)
        if spare_slots < 0 or not len(symbols):
            raise ValueError(
                f"a table holds 1 to {1 << SCALE_BITS} symbols, not {len(symbols)}"
            )
        scaled_counts = np.diff(
            np.cumsum(counts[symbols]) * spare_slots // counts.sum(), prepend=0
        )
        return cls(symbols, scaled_counts + 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        return np.array(
            [self._symbols, self._frequency[self._symbols]], "<u4"
        ).tobytes()

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode one block. Symbols are encoded in reverse so that they decode in their original order."""
        lanes = _num_lanes(len(symbols))
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted = []
        for start in reversed(range(0, len(symbols), lanes)):
            lane_symbols = symbols[start : start + lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequency[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
            emitted.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self._first_slot[lane_symbols]
            )
        return states.astype("<u8").tobytes() + b"".join(reversed(emitted))

    def decode(self, encoded: bytes, count: int) -> np.ndarray:
        """Decode a block of ``count`` symbols, verifying that every lane returns to its initial state."""
        lanes = _num_lanes(count)
        states = np.frombuffer(encoded, "<u8", lanes).astype(np.uint64)
        words = np.frombuffer(encoded, "<u4", offset=8 * lanes)
        words_read = 0
        symbols = np.empty(count, np.uint32)
        for start in range(0, count, lanes):
            state = states[: count - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            lane_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[start : start + lanes] = lane_symbols
            state[:] = (
                self._frequency[lane_symbols] * (state >> SCALE_BITS)
                + slot
                - self._first_slot[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptDataError("a block ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptDataError("a block does not decode to its starting states")
        return symbols

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        downcast_symbols = self._symbols.astype(
            np.min_scalar_type(len(self._frequency))
        )
        return np.repeat(
            downcast_symbols, self._frequency[self._symbols].astype(np.intp)
        )


def _num_lanes(count: int) -> int:
    return min(MAX_LANES, count // SYMBOLS_PER_LANE + 1)
