"""Word shingle sets and their MinHash half keys, computed inside tasks."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagrip.llm.hashing import splitmix64_mix
from tagrip.llm.ragged import Ragged
from tagrip.llm.texts import split_words

SIGNATURE_SCHEMA = "struct<size:long,fingerprint:binary,halves:array<long>>"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts are linked if their sets of ``shingle_words``-word shingles share ``percent`` of their union.

    Words lie between ASCII white space, with A-Z lowered. A text of fewer words is one shingle.
    Shingles are held as 64-bit hashes.

    Banding is tensored (Andoni and Indyk 2006): a text has ``halves`` half keys of ``hashes_per_half``
    minhashes, and every pair of them is the key of one table. At 85%, 48 minhashes thus give 120
    tables with keys of six, which would otherwise take 720. A pair right at the threshold meets in
    no table with probability ``max_miss`` at most, and closer pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 3
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and min(self.shingle_words, self.hashes_per_half, self.max_miss) > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other parameters positive"
            )

    @property
    def halves(self) -> int:
        return next(
            halves
            for halves in count(2)
            if self.miss_probability(halves) <= self.max_miss
        )

    def miss_probability(self, halves: int) -> float:
        """The chance that two texts right at the threshold agree in fewer than two of so many half keys."""
        agree = (self.percent / 100) ** self.hashes_per_half
        return (1 - agree) ** halves + halves * agree * (1 - agree) ** (halves - 1)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """The distinct shingles of each text, ascending."""
        numbers, words = split_words(pc.ascii_lower(texts))
        spellings = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(words)
        )[numbers.values]

        # A shingle starts wherever enough words are left, and at the first word in any case.
        left = np.repeat(numbers.offsets[1:], numbers.lengths) - np.arange(len(hashes))
        opens = (left >= self.shingle_words) | (
            left == np.repeat(numbers.lengths, numbers.lengths)
        )
        shingles = splitmix64_mix(hashes)
        for step in range(1, self.shingle_words):
            np.copyto(
                shingles[:-step],
                splitmix64_mix(shingles[:-step] + hashes[step:]),
                where=left[:-step] > step,
            )

        sets = Ragged(shingles.view(np.int64), numbers.offsets).where(opens)
        for one in sets:
            one.sort()
        is_new = np.diff(sets.values, prepend=0) != 0
        is_new[sets.offsets[:-1][sets.lengths > 0]] = True
        return sets.where(is_new)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """For each text: the size of its set, a 128-bit fingerprint of the set, and its half keys."""
        sets = self.shingle_sets(texts)
        filled = sets.lengths > 0
        values = sets.values.view(np.uint64)
        shape = self.halves, self.hashes_per_half
        # The shingles are random already, so each odd multiplier puts them in another random order.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=shape, dtype=np.uint64
            )
            | 1
        )
        halves = np.tile(multipliers[:, 0], (filled.sum(), 1))
        for (half, _), multiplier in np.ndenumerate(multipliers):
            minhashes = np.minimum.reduceat(
                values * multiplier, sets.offsets[:-1][filled]
            )
            halves[:, half] = splitmix64_mix(halves[:, half] + minhashes)
        columns = {
            "size": pa.array(sets.lengths),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(one) for one in sets], pa.binary()
            ),
            "halves": Ragged.from_lengths(
                halves.view(np.int64).ravel(), filled * shape[0]
            ).to_arrow(),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))
