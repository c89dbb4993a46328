"""Convert texts to pre-tokens and token ids, exactly matching the tokenizer library's output.

Words repeat, so the expensive steps run once per distinct word or pre-token in a chunk of texts, and
vectorised operations map the results back to every occurrence.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagrip.llm.ragged import Ragged
from tagrip.llm.texts import split_words

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_CACHE_BYTES = 8 << 20
# The library's token objects are large, so tokenise in small batches to limit memory use.
_TOKENISE_BATCH_SIZE = 64

# Configuration of word-level tokenizers that lowercase the text and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Non-whitespace, non-combining Latin characters whose lowercase mapping is the same in all Unicode versions.
_LATIN_WORD = r"^[\x{21}-\x{7E}\x{A1}-\x{12F}\x{131}-\x{17F}]+$"
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)

TextEncoder = Callable[[pa.Array], Ragged]


def read_tokenizer_file(filename: str) -> str | bytes:
    """Read a tokenizer file, as bytes for a sentencepiece ``.model`` and as text otherwise.

    Relative paths are resolved against the TOKENIZER_DIR environment variable.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), filename)
    return (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )


def make_encoder_factory(filename: str) -> Callable[[], TextEncoder]:
    """Read a tokenizer file eagerly and return a factory that builds its encoder inside a task."""
    definition = read_tokenizer_file(filename)
    return partial(
        SentencePieceEncoder if isinstance(definition, bytes) else Encoder, definition
    )


class PreTokeniser:
    """Splits texts into pre-tokens, the inputs to a tokenizer's model. Each special token is its own pre-token."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("only added tokens that match literally are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_level = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and not re.search(r"\s", "".join(self.special_ids))
        )

    def split(self, texts: pa.Array) -> tuple[Ragged, list[str]]:
        """Dictionary-encode the pre-tokens of each text and return (indices, dictionary).

        The dictionary starts with the special tokens. An identical string at a later index is ordinary text.
        """
        if not self._word_level:
            return self._split_by_library(texts)
        word_indices, words = split_words(texts)
        is_latin = pc.match_substring_regex(words, _LATIN_WORD)
        for special_token in self.special_ids:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, special_token))
        other_indices, other_pieces = self._split_by_library(
            words.filter(pc.invert(is_latin))
        )
        latin_indices, latin_pieces = _split_latin_words(words.filter(is_latin))
        combined = other_indices.followed_by(
            Ragged(latin_indices.values + len(other_pieces), latin_indices.offsets)
        )
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        positions = (
            np.where(
                is_latin, len(other_indices) + np.cumsum(is_latin), np.cumsum(~is_latin)
            )
            - 1
        )
        return (
            word_indices.expand(combined.take(positions)),
            other_pieces + latin_pieces,
        )

    def _split_by_library(self, texts: pa.Array) -> tuple[Ragged, list[str]]:
        special_to_index = {
            content: index for index, content in enumerate(self.special_ids)
        }
        piece_to_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for part in filter(None, self._special.split(text)):
                if part in special_to_index:
                    indices.append(special_to_index[part])
                    continue
                for piece in self._pieces(part):
                    indices.append(
                        piece_to_index.setdefault(
                            piece, len(special_to_index) + len(piece_to_index)
                        )
                    )
            offsets.append(len(indices))
        return Ragged(np.array(indices, np.int32), np.array(offsets)), [
            *special_to_index,
            *piece_to_index,
        ]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(text)]
        )


class Encoder:
    """Encodes whole texts to the same token ids as the library, without adding special tokens.

    The token ids of each pre-token are cached in arrays until the cache reaches ``max_cache_bytes``.
    Frequent pre-tokens are cached early, so later chunks only call the library for rare ones.
    """

    def __init__(self, definition: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._pre_tokeniser = PreTokeniser(definition)
        self._room = max_cache_bytes
        self._known = pa.array([], pa.string())
        # Token ids of the special tokens, followed by those of the cached pre-tokens.
        self._ids = Ragged.from_lists(
            [[token_id] for token_id in self._pre_tokeniser.special_ids.values()],
            np.uint32,
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        piece_indices, pieces = self._pre_tokeniser.split(texts)
        n_special = len(self._pre_tokeniser.special_ids)
        pieces = pa.array(pieces[n_special:], pa.string())
        cache_indices = pc.index_in(pieces, self._known)
        misses = pieces.filter(cache_indices.is_null())
        positions = cache_indices.fill_null(0).to_numpy() + n_special
        positions[cache_indices.is_null().to_numpy(zero_copy_only=False)] = len(
            self._ids
        ) + np.arange(len(misses))
        ids = self._ids.followed_by(
            self._tokenised(misses.to_numpy(zero_copy_only=False).tolist())
        )
        if (
            self._known.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            < self._room
        ):
            self._known, self._ids = pa.concat_arrays([self._known, misses]), ids
        return piece_indices.expand(
            ids.take(np.append(np.arange(n_special), positions))
        )

    def _tokenised(self, pieces: list[str]) -> Ragged:
        tokenize = self._pre_tokeniser.tokenizer.model.tokenize
        ids = array("I")
        lengths = array("q")
        for start in range(0, len(pieces), _TOKENISE_BATCH_SIZE):
            batch_tokens = list(
                map(tokenize, pieces[start : start + _TOKENISE_BATCH_SIZE])
            )
            ids.fromlist(
                [token.id for piece_tokens in batch_tokens for token in piece_tokens]
            )
            lengths.extend(map(len, batch_tokens))
        return Ragged.from_lengths(np.asarray(ids), lengths)


class SentencePieceEncoder:
    """Encodes whole texts with a sentencepiece model, without adding BOS or EOS tokens."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = [np.array(self._model.encode(text.as_py()), np.uint32) for text in texts]
        return Ragged.from_arrow(pa.array(ids, pa.list_(pa.uint32())))


def _split_latin_words(words: pa.Array) -> tuple[Ragged, list[str]]:
    """Pre-tokenise Latin words with vectorised operations, matching a word-level tokenizer's output."""
    indices, pieces = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words), _WORD_PATTERN, r" \0")
    )
    joined = b" ".join(pieces.cast(pa.binary()).to_numpy(zero_copy_only=False))
    byte_level_text, _ = codecs.charmap_decode(joined, "strict", _BYTE_CHARACTERS)
    return indices, byte_level_text.split(_BYTE_CHARACTERS[ord(" ")])
