"""Detect credentials in text using known patterns and token efficiency (characters per token).

A vocabulary trained on prose and code averages three or more characters per token on words and
identifiers, but fewer than two on random strings. This detects keys in unknown formats, which
entropy alone cannot distinguish from long identifiers. The scan is a single pass with no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.llm.texts import apply_text_kernel
from tagrip.llm.tokenising import read_tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation regex, applied before the rank file's BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CHARS_PER_TOKEN = 1.9
# Shorter strings cause more false positives, because a rare word can tokenise as poorly as a key.
MIN_LENGTH = 16

SECRET_KINDS = ("assign", "access", "hex", "random")
_KEY_NAMES = "(?i:password|passwd|secret|token|api_?key)"
# Maps each known secret kind to its regex and the minimum length of the capture group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            rf"""{_KEY_NAMES}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Visible ASCII except quotes and the equals sign, which delimit a value from its name.
_PASSWORD_CHARACTER = "[!#-&(-<>-_a-~]"
_SURROUNDING_PUNCTUATION = ".,:;!?()[]{}<>"
# A password must contain lowercase, uppercase and a symbol, and must not be a URL.
_PASSWORD = re.compile("(?=.*[a-z])(?=.*[A-Z])(?=.*[!#$%&*?@^~])(?!.*://)")
# Strings that may tokenise poorly but are not secrets.
ALLOWLIST_PATTERNS = {
    "digest": "(?:0x)?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})",
    "integrity hash": "sha(?:1|256|384|512)-.*",
    "content id": "Qm[1-9A-HJ-NP-Za-km-z]{44}|bafy[a-z2-7]{55}",
    "uuid": "(?:[A-Za-z]+[/_-])*[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "ulid": "[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or date": "[0-9+/_-]++(?:T[0-9+_-]++Z?)?",
    "word of five vowels or more": "(?=(?i:[^aeiou]*+[aeiou]){5})(?:[A-Za-z][a-z]{0,18}|[A-Z]{1,19})",
}
_ALLOWLIST_REGEX = re.compile("|".join(ALLOWLIST_PATTERNS.values()))
# Matches identifiers and paths, but also keys written as delimited segments.
_SEGMENTED_IDENTIFIER = re.compile(
    "[/_-]*+(?:(?:[A-Z]?[a-z]{1,14}+|[A-Z]{1,14}+|[0-9]++)[0-9]{0,4}+(?:[+/_-]++|=*$))++"
)
_WORD = re.compile("[A-Za-z]+")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame,
    rank_file: str = RANK_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of every finding in ``text``.

    Findings are sorted by start, then in ``SECRET_KINDS`` order. Offsets are in code points, and an
    assignment's span includes the key name. Known-pattern matches may overlap; a random string is
    reported unless they already cover it completely.

    A random string must have at least ``min_length`` characters. If it is segmented or contains
    punctuation, its letters must also tokenise poorly when treated as lowercase words.

    Rows are scanned independently, including duplicates, and other columns do not affect the result.
    Null and empty texts have no findings. An existing ``secrets`` column is replaced.
    """
    make_scanner = partial(
        _SecretScanner, read_tokenizer_file(rank_file), max_chars_per_token, min_length
    )
    return docs.withColumn(
        "secrets",
        apply_text_kernel(
            "text", make_scanner, "array<struct<kind:string,start:long,end:long>>"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    rank_file: str = RANK_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans. Nulls are preserved."""
    make_scanner = partial(
        _SecretScanner, read_tokenizer_file(rank_file), max_chars_per_token, min_length
    )
    redacted = apply_text_kernel(
        "text", lambda: partial(make_scanner().masked, mask), "string"
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


class _SecretScanner:
    """Per-task secret scanner. A linear-time prefilter skips texts that cannot contain a finding."""

    def __init__(self, rank_lines: str, max_chars_per_token: float, min_length: int):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_lines.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token
        self._key_runs = re.compile(f"{_KEY_CHARACTER}{{{min_length},}}={{0,2}}")
        self._password_runs = re.compile(f"{_PASSWORD_CHARACTER}{{{min_length},}}")
        self._worth_scanning = (
            rf"""{_KEY_NAMES}["']? *[:=]|{self._password_runs.pattern}"""
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._worth_scanning)
        ).to_pylist():
            findings[row] = self._scan(texts[row].as_py())
        return pa.array(findings, _SPANS_TYPE)

    def masked(self, mask: str, texts: pa.Array) -> pa.Array:
        results = []
        for text, findings in zip(
            texts.to_pylist(), self(texts).to_pylist(), strict=True
        ):
            unmasked_parts, cursor = [], 0
            for finding in findings:
                if finding["start"] > cursor or not unmasked_parts:
                    unmasked_parts.append(text[cursor : finding["start"]])
                cursor = max(cursor, finding["end"])
            results.append(mask.join([*unmasked_parts, text[cursor:]]))
        return pa.array(results, pa.string())

    def _scan(self, text: str) -> list[tuple[str, int, int]]:
        pattern_findings = [
            (kind, *match.span())
            for kind, (pattern, min_group_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_group_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end in pattern_findings:
            covered[start:end] = True
        random_findings = []
        for start, end in (*self._passwords(text), *self._keys(text)):
            if not covered[start:end].all():
                random_findings.append(("random", start, end))
                covered[start:end] = True
        return sorted(
            pattern_findings + random_findings,
            key=lambda span: (span[1], SECRET_KINDS.index(span[0])),
        )

    def _keys(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._key_runs.finditer(text):
            candidate = match[0]
            if _ALLOWLIST_REGEX.fullmatch(candidate) or not self._tokenises_badly(
                candidate
            ):
                continue
            if not (
                _SEGMENTED_IDENTIFIER.fullmatch(candidate)
                and self._reads_as_words(candidate)
            ):
                yield match.span()

    def _passwords(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._password_runs.finditer(text):
            candidate = match[0].strip(_SURROUNDING_PUNCTUATION)
            if (
                _PASSWORD.match(candidate)
                and self._tokenises_badly(candidate)
                and not self._reads_as_words(candidate)
            ):
                yield match.span()

    def _tokenises_badly(self, candidate: str) -> bool:
        return (
            len(candidate) / self._count_tokens(candidate) <= self._max_chars_per_token
        )

    def _reads_as_words(self, candidate: str) -> bool:
        """Check whether the candidate's lowercased letters tokenise like ordinary words.

        Case, digits and separators are ignored because they inflate the token count of any identifier.
        Also returns True if letters make up a third of the candidate or less, as in a timestamp,
        because there are too few to classify.
        """
        words = _WORD.findall(candidate.lower())
        n_letters = sum(map(len, words))
        n_tokens = self._count_tokens(" " + " ".join(words))
        return (
            3 * n_letters <= len(candidate)
            or n_letters / n_tokens > self._max_chars_per_token
        )

    def _count_tokens(self, text: str, chunk_size: int = 4096) -> int:
        """Count tokens in chunks, because BPE merging takes quadratic time on long runs of letters."""
        return sum(
            len(self._encoding.encode_ordinary(text[i : i + chunk_size]))
            for i in range(0, len(text), chunk_size)
        )
