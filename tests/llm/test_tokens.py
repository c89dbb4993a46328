"""Test token counts and token files against the reference tokenizers, and entropy coder round trips."""

import json
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tagrip.llm import queries
from tagrip.llm.merges import MergeTable
from tagrip.llm.ragged import Ragged
from tagrip.llm.rans import CorruptDataError, FrequencyTable
from tagrip.llm.token_counts import (
    BpeModel,
    SentencePieceCounter,
    TokenCounter,
    count_tokens,
)
from tagrip.llm.token_files import read_token_files, write_token_files
from tagrip.llm.token_format import Block, TokenFile, write_blocks
from tagrip.llm.tokenising import (
    TOKENIZER_FILE,
    Encoder,
    SentencePieceEncoder,
    read_tokenizer_file,
)
from tests import helpers
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 20 * seed) for seed in range(30)),
    generate_text(0, 60_000),
    "a" * 30_001,
    "'" * 999,
]
ROWS = [
    *((7 * i % 50 - 9, text) for i, text in enumerate(TEXTS)),
    (12, "one"),
    (12, "longer"),
    (None, "no id"),
]


@pytest.fixture(
    scope="module",
    params=[TOKENIZER_FILE, "byte_bpe_50k.json", SENTENCEPIECE_MODEL_FILE],
)
def coders(request):
    definition = read_tokenizer_file(request.param)
    if request.param == SENTENCEPIECE_MODEL_FILE:
        reference_encode = SentencePieceProcessor(model_proto=definition).encode
        return (
            reference_encode,
            SentencePieceEncoder(definition),
            SentencePieceCounter(definition),
        )
    encode = Tokenizer.from_str(definition).encode
    return (
        lambda text: encode(text, add_special_tokens=False).ids,
        Encoder(definition),
        TokenCounter(definition),
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(coders, texts):
    reference_encode, encode, count = coders
    expected = list(map(reference_encode, texts))
    assert [ids.tolist() for ids in encode(pa.array(texts, pa.string()))] == expected
    assert count(pa.array(texts, pa.string())).to_pylist() == list(map(len, expected))


def test_latin_characters_and_edge_cases_match_reference(coders):
    char_contexts = [
        f"{char} a{char}B '{char}e {char}{char}1." for char in map(chr, range(0x400))
    ]
    assert_matches_reference_tokenizer(coders, [*char_contexts, *filter(None, TEXTS)])


def test_repeated_spaces_and_long_unspaced_texts_match_reference(coders):
    indented = [
        f"{' ' * width}x{' ' * width}▁<s> <0x0A>{' ' * width}" for width in range(70)
    ]
    assert_matches_reference_tokenizer(
        coders,
        [
            *indented,
            generate_text(3, 8000).replace(" ", ""),
            "thethenthere" * 300,
            "",
            " " * 2000,
        ],
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.text(max_size=4) | st.sampled_from([*" \n'sTaé́Σ", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_arbitrary_text_matches_reference(coders, texts):
    assert_matches_reference_tokenizer(coders, texts)


@pytest.mark.parametrize("remembered_bytes", [0, 2000, 10**9])
def test_token_ids_are_independent_of_cache_size(ids_of, remembered_bytes):
    encode = Encoder(read_tokenizer_file(TOKENIZER_FILE), remembered_bytes)
    for text in filter(None, TEXTS * 2):
        assert encode(pa.array([text])).values.tolist() == ids_of(text)


@pytest.mark.parametrize(
    "merges",
    ["a,a a,b aa,aa ab,a b,b", "ab,a a,b b,b a,a aa,aa"],
    ids=["rising", "disordered"],
)
def test_vectorized_merges_match_sequential_merges(merges):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate("a b aa ab bb aba aaaa".split())
    }
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [tuple(pair.split(",")) for pair in merges.split()])
    )
    rng = random.Random(1)
    pieces = ["".join(rng.choices("aaabb?", k=rng.randrange(14))) for _ in range(3000)]
    model = BpeModel(json.loads(tokenizer.to_str())["model"])
    assert model.count(pieces).tolist() == [
        len(tokenizer.encode(piece)) for piece in pieces
    ]


@pytest.mark.parametrize("seed", range(12))
def test_tied_and_cascading_merges_match_naive_implementation(seed):
    rng = random.Random(seed)
    candidate_pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc", repeat=length)
    ]
    ranks = {
        piece: rng.randrange(3 + 5 * seed)
        for piece in candidate_pieces
        if rng.random() < 0.6
    }
    ids = {piece: token_id for token_id, piece in enumerate([*"abc", *ranks])}
    merge_rules = [
        (left, right, left + right)
        for left, right in product(ids, ids)
        if left + right in ranks
    ]
    table = MergeTable(
        [
            (ranks[merged], ids[left], ids[right], ids[merged])
            for left, right, merged in merge_rules
        ],
        4,
    )

    def count_tokens_naively(symbols):
        while candidates := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]:
            _, pos = min(candidates)
            symbols = [
                *symbols[:pos],
                symbols[pos] + symbols[pos + 1],
                *symbols[pos + 2 :],
            ]
        return len(symbols)

    words = [rng.choices("abc", k=rng.randrange(120)) for _ in range(200)]
    symbols = Ragged.from_lists(
        [[ids[letter] for letter in word] for word in words], np.int64
    )
    assert table.survivors(symbols).tolist() == list(map(count_tokens_naively, words))


def test_sentencepiece_model_counts_and_writes_all_rows(spark, tmp_path):
    encode = SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    ).encode
    docs = documents(spark, ROWS)
    encoded_rows = [(doc_id, encode(text or "")) for doc_id, text in ROWS]
    counts_df = count_tokens(docs, SENTENCEPIECE_MODEL_FILE).select(
        "doc_id", "n_tokens"
    )
    helpers.assert_same_rows(
        counts_df, [(doc_id, len(ids)) for doc_id, ids in encoded_rows]
    )
    write_token_files(docs, f"{tmp_path}/tokens", SENTENCEPIECE_MODEL_FILE)
    stored_df = read_token_files(spark, f"{tmp_path}/tokens").selectExpr(
        "doc_id", "crc32(ids)"
    )
    helpers.assert_same_rows(
        stored_df,
        [
            (doc_id, zlib.crc32(np.array([*ids, 2], "<u4")))
            for doc_id, ids in encoded_rows
        ],
    )


def test_token_counts_preserve_all_rows(spark, ids_of, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    counts = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in ROWS
    ]
    helpers.assert_same_rows(
        queries.token_counts(spark, str(tmp_path)),
        [(*row, row[2] > 2048) for row in counts],
    )
    assert count_tokens(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [1, 511, 512, 1025, 300_001])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_blocks_round_trip_and_compress_near_entropy_limit(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    encoded = table.encode(symbols)
    assert (
        FrequencyTable.from_bytes(table.to_bytes()).decode(encoded, count) == symbols
    ).all()
    assert (
        len(encoded)
        <= -np.log2(counts[symbols] / count).sum() / 8 * 1.01 + count / 60 + 12
    )


def test_detects_corruption_in_any_byte():
    blocks = [
        Block(pa.array([n, None]), Ragged.from_lists([[n, 5, 2], [2]], np.uint32))
        for n in range(2)
    ]
    write_blocks(sink := pa.BufferOutputStream(), blocks)
    serialized = sink.getvalue().to_pybytes()
    assert TokenFile(pa.BufferReader(serialized)).block(1).ids.values.tolist() == [
        1,
        5,
        2,
        2,
    ]
    # These files are corrupted on purpose.
    bit_flipped = [
        serialized[:i] + bytes([serialized[i] ^ 4]) + serialized[i + 1 :]
        for i in range(len(serialized))
    ]
    for corrupted in [*bit_flipped, serialized[:-1], b""]:
        with pytest.raises(CorruptDataError):
            file = TokenFile(pa.BufferReader(corrupted))
            list(map(file.block, range(2)))


def test_token_files_round_trip_all_rows_in_order(spark, ids_of, tmp_path):
    output_dir = tmp_path / "my tokens"
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = write_token_files(
            documents(spark, ROWS), str(output_dir), block_tokens=500, file_tokens=1500
        ).collect()
    assert (
        len(files) > len({file.part for file in files}) > 3
        and max(len(file.block_tokens) for file in files) > 1
    )

    expected, start = [], 0
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is None, row[0], len(row[1] or ""))
    ):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    stored_df = read_token_files(spark, str(output_dir))
    helpers.assert_same_rows(
        stored_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"), expected
    )

    (output_dir / files[0].name).write_bytes(b"overwritten on purpose")
    with pytest.raises(Exception, match="not a token file"):
        stored_df.collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), f"{tmp_path}/none").isEmpty()
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []
