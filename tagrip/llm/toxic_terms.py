"""Define, mine and match the terms and regex patterns that indicate toxicity.

A *term* is a lowercase word, or a stem with a trailing ``*``. The built-in English word lists are
supplemented with terms mined from labelled texts, which covers other languages and local slang.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.llm.ragged import Ragged
from tagrip.llm.texts import split_words, iter_text_chunks

# Common abusive English words, by category.
WORD_LISTS = {
    "stupidity": (
        "clown",
        "cretin",
        "dimwit",
        "dumb",
        "dumbass",
        "idiot",
        "idiots",
        "imbecile",
        "moron",
        "stupid",
    ),
    "contempt": (
        "coward",
        "despicable",
        "disgusting",
        "loser",
        "losers",
        "pathetic",
        "repulsive",
        "worthless",
    ),
    "dehumanising": (
        "degenerate",
        "filth",
        "garbage",
        "lowlife",
        "scum",
        "scumbag",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "dickhead",
        "fuck",
        "fucker",
        "fucking",
        "shit",
    ),
}
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )an? ",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you|i hate you)\b",
    "masked word": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[1!i][o0]t|m[o0]r0n)",
    "shouting": r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!",
}
STEM_LENGTHS = range(3, 8)
EVIDENCE_SCHEMA = (
    "struct<n_words:long,terms:array<long>,counts:array<long>,patterns:long>"
)


@dataclass(frozen=True)
class Evidence:
    """Per-text match results: word count, matched term indices and counts, and a bitmask of matched patterns."""

    n_words: np.ndarray
    terms: Ragged
    counts: np.ndarray
    patterns: np.ndarray

    @classmethod
    def in_texts(cls, texts: pa.Array, terms: Sequence[str]) -> Self:
        """Match terms and patterns against whole texts. Each word counts towards the first term it matches."""
        word_indices, words = _split_normalised_words(texts)
        term_array = pa.array(terms, pa.string())
        word_to_term = np.min(
            [
                pc.index_in(form, term_array).fill_null(len(terms))
                for form in _iter_word_forms(words)
            ],
            axis=0,
        )
        term_indices = Ragged(word_to_term[word_indices.values], word_indices.offsets)
        distinct_terms, counts = _value_counts(
            term_indices.where(term_indices.values < len(terms))
        )
        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in PATTERNS.values()
        ]
        return cls(
            word_indices.lengths,
            distinct_terms,
            counts,
            pack_bits(np.column_stack(matches)),
        )

    @classmethod
    def from_arrow(cls, struct_array: pa.StructArray) -> Self:
        n_words, terms, counts, patterns = struct_array.flatten()
        return cls(
            n_words.to_numpy(),
            Ragged.from_arrow(terms),
            counts.flatten().to_numpy(),
            patterns.to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        counts = Ragged(self.counts, self.terms.offsets).to_arrow()
        columns = self.n_words, self.terms.to_arrow(), counts, self.patterns
        return pa.StructArray.from_arrays(
            columns, ["n_words", "terms", "counts", "patterns"]
        )

    def hits(self, term_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that match a term selected by ``term_mask``."""
        return Ragged(
            self.counts * term_mask[self.terms.values], self.terms.offsets
        ).sums()


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of up to 63 flags into an integer bitmask."""
    return flags @ (1 << np.arange(flags.shape[1]))


def unpack_bits(bits: np.ndarray, width: int) -> np.ndarray:
    return (bits[:, None] >> np.arange(width) & 1).astype(bool)


def mine_terms(labelled_df: DataFrame) -> dict[str, float]:
    """Return all terms associated with toxicity in ``labelled_df`` (text, toxic), with strengths, strongest first.

    Strength is the log-likelihood ratio of the toxic rate among texts containing the term against the overall rate.
    """
    prior = labelled_df.agg(F.avg("toxic")).first()[0]
    if prior in (None, 0, 1):
        return {}
    counts_df = labelled_df.mapInArrow(
        _count_terms, "term string, toxic long, texts long"
    ).groupBy("term")
    counts_df = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    clean_component = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - prior)), F.lit(0)
    )
    strength = F.col("texts") * (
        toxic_rate * F.log(toxic_rate / prior) + clean_component
    )
    terms_df = counts_df.where(
        (F.col("toxic") >= 2) & (toxic_rate >= (1 + prior) / 2)
    ).withColumn("strength", strength)
    most_specific_first = F.col("term").endswith("*"), F.length("term").desc(), "term"
    return dict(
        terms_df.orderBy(F.desc("strength"), *most_specific_first)
        .select("term", "strength")
        .collect()
    )


def _split_normalised_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    raw_indices, raw_words = split_words(texts)
    word_indices, words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(raw_words), r"[^\pL\pM\pN]+", " ")
    )
    return raw_indices.expand(word_indices), words


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length, with null where a word is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _value_counts(sequences: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct values of each sequence and their counts within it."""
    pairs, counts = np.unique(
        sequences.owners() << 32 | sequences.values, return_counts=True
    )
    return (
        Ragged.from_lengths(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(sequences))
        ),
        counts,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        word_indices, words = _split_normalised_words(chunk["text"])
        word_indices, _ = _value_counts(word_indices)
        is_toxic = chunk["toxic"].to_numpy() == 1
        for form in map(pc.dictionary_encode, _iter_word_forms(words)):
            term_indices = Ragged(
                form.indices.fill_null(-1).to_numpy()[word_indices.values],
                word_indices.offsets,
            )
            terms, _ = _value_counts(term_indices.where(term_indices.values >= 0))
            toxic_terms = terms.values[is_toxic[terms.owners()]]
            n_toxic, n_texts = (
                np.bincount(ids, minlength=len(form.dictionary))
                for ids in (toxic_terms, terms.values)
            )
            yield pa.record_batch(
                {"term": form.dictionary, "toxic": n_toxic, "texts": n_texts}
            )
