"""Labelling functions for weak supervision: noisy heuristics that each flag a subset of toxic texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.llm.ragged import Ragged
from tagrip.llm.toxic_terms import PATTERNS, Evidence, unpack_bits

MINED_LEXICONS = 6
HIT_COUNT_THRESHOLDS = (2, 4)
HIT_DENSITY_THRESHOLDS = (0.004, 0.015)
CREDIT_STEPS = 4
# Require support from more than one text, since a single label may be wrong.
MIN_CREDIT = 1.5


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and per pattern, plus others for the count and density of lexicon hits.

    ``lexicon_of`` maps each term to its index in ``lexicons``, or -1 if it belongs to none.
    """

    lexicons: tuple[str, ...]
    lexicon_of: np.ndarray

    @classmethod
    def choose(
        cls, list_sizes: dict[str, int], strengths: np.ndarray, labelled_df: DataFrame
    ) -> Self:
        """Build lexicons from the given word lists, whose terms come first, and from selected mined terms.

        Any rare word shared by a few toxic texts is spuriously correlated with toxicity. To filter these out,
        each labelled toxic text has one unit of credit, which is iteratively redistributed among its terms in
        proportion to their current credit. Terms that only co-occur with stronger predictors end up with none.
        A term must also occur in more toxic texts than clean ones. Every row of ``labelled_df``
        (evidence, toxic) is counted.
        """
        seed_lexicon_ids = np.repeat(
            np.arange(len(list_sizes)), list(list_sizes.values())
        )
        credit = np.append(
            np.full(len(seed_lexicon_ids), strengths.max(initial=1)), strengths
        )
        toxic_df = labelled_df.where("toxic = 1").select("evidence")
        for _ in range(CREDIT_STEPS):
            credit = _sum_by_term(
                toxic_df.mapInArrow(
                    partial(_distribute_credit, credit), "term long, amount double"
                ),
                len(credit),
            )
        margin = _sum_by_term(
            labelled_df.selectExpr(
                "explode(evidence.terms) AS term", "2 * toxic - 1 AS amount"
            ),
            len(credit),
        )
        # Round so that floating-point summation order across tasks cannot affect ties at the threshold.
        is_selected = ((credit.round(9) >= MIN_CREDIT) & (margin > 0))[
            len(seed_lexicon_ids) :
        ]
        mined_lexicon_ids = np.where(
            is_selected, len(list_sizes) + np.cumsum(is_selected) % MINED_LEXICONS, -1
        )
        return cls(
            (*list_sizes, *(f"mined {n + 1}" for n in range(MINED_LEXICONS))),
            np.append(seed_lexicon_ids, mined_lexicon_ids),
        )

    @property
    def names(self) -> list[str]:
        count_names = (f"{n} hits" for n in HIT_COUNT_THRESHOLDS)
        density_names = (f"{density:.1%} hits" for density in HIT_DENSITY_THRESHOLDS)
        return [*self.lexicons, "varied terms", *count_names, *density_names, *PATTERNS]

    def votes(self, evidence: Evidence) -> np.ndarray:
        """Return a boolean matrix of votes, with one row per text and one column per labelling function."""
        in_lexicon = self.lexicon_of >= 0
        hits = evidence.hits(in_lexicon)
        return np.column_stack(
            [
                *(
                    evidence.hits(self.lexicon_of == lexicon_id) > 0
                    for lexicon_id in range(len(self.lexicons))
                ),
                Ragged(in_lexicon[evidence.terms.values], evidence.terms.offsets).sums()
                > 1,
                *(hits >= min_hits for min_hits in HIT_COUNT_THRESHOLDS),
                *(
                    hits > density * evidence.n_words
                    for density in HIT_DENSITY_THRESHOLDS
                ),
                unpack_bits(evidence.patterns, len(PATTERNS)),
            ]
        )


def _distribute_credit(
    credit: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        evidence = Evidence.from_arrow(batch["evidence"])
        text_indices = evidence.terms.owners()
        term_indices = evidence.terms.values
        weights = credit[term_indices] * evidence.counts
        yield pa.record_batch(
            {
                "term": term_indices,
                "amount": weights / np.bincount(text_indices, weights)[text_indices],
            }
        )


def _sum_by_term(amounts_df: DataFrame, n_terms: int) -> np.ndarray:
    """Sum ``amounts_df`` (term, amount) by term into a dense array of length ``n_terms``."""
    sums = amounts_df.groupBy("term").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["term"].to_numpy(), sums["amount"].to_numpy(), n_terms)
