"""Count BPE tokens with merges vectorised across pre-tokens, without materialising token lists."""

import json
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tagrip.llm.merges import MergeTable
from tagrip.llm.ragged import Ragged
from tagrip.llm.texts import apply_text_kernel
from tagrip.llm.tokenising import TOKENIZER_FILE, PreTokeniser, read_tokenizer_file

# Words are deduplicated per chunk, so larger chunks save more work.
COUNTING_CHUNK_BYTES = 12 << 20
# Small enough for the arrays of one batch of pre-tokens to fit in the CPU cache.
PIECE_BATCH_SIZE = 16_384
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# The SentencePiece whitespace marker.
_SPACE_MARK = "▁"


def count_tokens(docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE) -> DataFrame:
    """Add an ``n_tokens`` column with the number of BPE tokens in ``text``.

    ``tokenizer_file`` is either a Hugging Face tokenizers ``.json``, which counts a special token in
    the text as one token, or a SentencePiece ``.model``, which treats it as ordinary text. No special
    tokens are added.

    Rows are counted independently, including duplicates, with no truncation and no shuffle. Other
    columns do not affect the result. Null and empty texts have zero tokens. An existing ``n_tokens``
    column is replaced.
    """
    definition = read_tokenizer_file(tokenizer_file)
    make_counter = partial(
        SentencePieceCounter if isinstance(definition, bytes) else TokenCounter,
        definition,
    )
    return docs.withColumn(
        "n_tokens",
        apply_text_kernel("text", make_counter, "long", COUNTING_CHUNK_BYTES),
    )


class TokenCounter:
    """Per-task token counter that matches the Hugging Face tokenizers library."""

    def __init__(self, definition: str):
        self._pre_tokeniser = PreTokeniser(definition)
        self._model = BpeModel(json.loads(definition)["model"])

    def __call__(self, texts: pa.Array) -> pa.Array:
        piece_indices, pieces = self._pre_tokeniser.split(texts)
        counts = np.ones(len(pieces), np.int64)
        for start in range(
            len(self._pre_tokeniser.special_ids), len(pieces), PIECE_BATCH_SIZE
        ):
            counts[start : start + PIECE_BATCH_SIZE] = self._model.count(
                pieces[start : start + PIECE_BATCH_SIZE]
            )
        return pa.array(
            Ragged(counts[piece_indices.values], piece_indices.offsets).sums()
        )


class BpeModel:
    """The vocabulary and merges of a Hugging Face tokenizers BPE model."""

    def __init__(self, model: dict[str, Any]):
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        self._ids = vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (rank, vocab[left], vocab[right], vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        self._merges = MergeTable(merges, max(map(len, vocab)))

    def count(self, pieces: list[str]) -> np.ndarray:
        """Count the tokens in each pre-token.

        The last character gets the end-of-word suffix, and out-of-vocabulary characters are dropped.
        """
        characters, alphabet = _split_characters(pieces)
        plain_ids, suffixed_ids = (
            np.array(
                [self._ids.get(character + suffix, -1) for character in alphabet],
                np.int64,
            )
            for suffix in ("", self._suffix)
        )
        ids = plain_ids[characters.values]
        last_positions = characters.offsets[1:][characters.lengths > 0] - 1
        ids[last_positions] = suffixed_ids[characters.values[last_positions]]
        return self._merges.survivors(Ragged(ids, characters.offsets).where(ids >= 0))


class SentencePieceCounter:
    """Per-task token counter that matches a SentencePiece BPE model with byte fallback.

    Two symbols merge if their concatenation is a vocabulary piece, whose score determines the merge
    rank. No piece has a space after a non-space character, so each word and its leading spaces form
    one pre-token. If the pieces for runs of spaces share a rank, such a run takes one step per space.
    """

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        )
        self._ids = vocab = {
            model.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        _validate_plain_bpe(model, vocab)
        merges = [
            (
                -int(model.get_score(piece_id)),
                vocab[piece[:split_at]],
                vocab[piece[split_at:]],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in vocab and piece[split_at:] in vocab
        ]
        self._merges = MergeTable(merges, max(map(len, vocab)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        word_lists = pc.split_pattern(
            pc.replace_substring_regex(normalised, f"{_SPACE_MARK}+", r" \0"), " "
        )
        words = word_lists.flatten().dictionary_encode()
        counts = np.empty(len(words.dictionary), np.int64)
        for start in range(0, len(counts), PIECE_BATCH_SIZE):
            batch_slice = slice(start, start + PIECE_BATCH_SIZE)
            counts[batch_slice] = self._count(words.dictionary[batch_slice].to_pylist())
        tokens_per_word = Ragged.from_lengths(
            counts[words.indices.to_numpy()], word_lists.value_lengths().to_numpy()
        )
        return pa.array(tokens_per_word.sums())

    def _count(self, words: list[str]) -> np.ndarray:
        """Count the tokens in each word. Unknown characters never merge and fall back to one token per byte."""
        characters, alphabet = _split_characters(words)
        ids = np.array(
            [self._ids.get(character, self._model.unk_id()) for character in alphabet],
            np.int64,
        )
        extra = np.array(
            [
                0 if character in self._ids else len(character.encode()) - 1
                for character in alphabet
            ]
        )
        symbols, extra_byte_tokens = (
            Ragged(values[characters.values], characters.offsets)
            for values in (ids, extra)
        )
        return self._merges.survivors(symbols) + extra_byte_tokens.sums()


def _split_characters(pieces: list[str]) -> tuple[Ragged, list[str]]:
    """Dictionary-encode characters, returning each pre-token's character indices and the alphabet."""
    indices, code_points = pd.factorize(
        np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
    )
    return Ragged.from_lengths(indices, list(map(len, pieces))), list(
        map(chr, code_points)
    )


def _validate_plain_bpe(model: SentencePieceProcessor, ids: dict[str, int]) -> None:
    """Raise ``ValueError`` unless the model is a supported BPE model with byte fallback.

    Non-integer scores indicate a unigram model, and multiple zero scores indicate user-defined symbols.
    """
    scores = np.array([model.get_score(piece_id) for piece_id in ids.values()])
    if (
        (scores % 1).any()
        or (scores == 0).sum() > 1
        or any(map(model.is_unused, ids.values()))
    ):
        raise ValueError(
            "only BPE models without user-defined or unused pieces are supported"
        )
    if not any(map(model.is_byte, range(len(model)))):
        raise ValueError("only models with byte fallback are supported")
    if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in ids) or not set(
        "".join(ids)
    ) <= ids.keys() - {" "}:
        raise ValueError(
            "only models whose pieces stay within a word and consist of known characters are supported"
        )
