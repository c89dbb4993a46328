"""Test source mixing: token targets, the shard schedule and the sampled tokens."""

import random
from collections import Counter

import numpy as np
import pytest

from tagrip.llm.mix_schedule import MixSchedule, capped_targets, permute_indices
from tagrip.llm.mixing import (
    block_tokens,
    mix_sources,
    mixed_documents,
    repeating_weights,
    count_sampled_tokens,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, split_on_whitespace

SMALL_BLOCK_OPTIONS = {"block_length": 16, "shard_blocks": 50}
WEIGHTS = repeating_weights(1, 2, 3)


@pytest.fixture(scope="module")
def rows():
    """Build rows in which each word encodes its doc_id and position, so it can be traced through the mix."""
    rng = random.Random(2)
    sources = ["Z"] * 60 + ["a"] * 20 + ["é"] + [None] * 40 + ["hot"] * 90
    sizes = [rng.choice([1, 5, 16, 40, 90]) for _ in sources[1:]] + [20_000]
    texts = [
        " ".join(f"{doc_id}:{pos}" + "\n" * (pos % 7 == 0) for pos in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    blank_rows = [(900, None, None, "a"), (901, " \t", None, "silent")]
    return [
        (doc_id, text, "en", source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ] + blank_rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(
        spark, [*rows, rows[0], (1, "", "en", "other"), (None, "no id", "en", "a")]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, **SMALL_BLOCK_OPTIONS)


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "targets"),
    [
        ([300, 300, 300], [1, 2, 3], 900, [150, 300, 450]),
        ([890, 100, 10], [1, 2, 3], 1000, [670, 300, 30]),
        ([860, 130, 10], [1, 2, 3], 1000, [580, 390, 30]),
        ([5, 0, 7], [1, 9, 0], 100, [15, 0, 0]),
    ],
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(
    sizes, weights, budget, targets
):
    assert capped_targets(sizes, weights, budget, 3) == targets


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_a_seeded_permutation(size):
    permuted = permute_indices(np.arange(size), size, [1])
    assert sorted(permuted) == list(range(size)) and permuted[-1:] == permute_indices(
        np.array([size - 1]), size, [1]
    )
    assert (
        size < 1000
        or abs(np.corrcoef(permuted, permute_indices(np.arange(size), size, [2]))[0, 1])
        < 0.1
    )


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    targets = np.array([50_000, 30_000, 20_000])
    schedule = MixSchedule(targets, targets, 1, 200, seed=4)
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.shards)))
    )
    assert (counts.sum(axis=0) == targets).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert counts.var(axis=0) == pytest.approx(
        [200 * share * (1 - share) for share in (0.5, 0.3, 0.2)], rel=0.2
    )


def test_each_source_meets_its_token_target(mix, rows):
    token_counts = count_sampled_tokens(mix).toPandas().fillna({"source": "null"})
    assert dict(zip(token_counts["doc_id"], token_counts["size"])) == {
        row[0]: len(split_on_whitespace(row[1])) for row in rows
    }
    assert (
        len(token_counts) == len(rows)
        and (token_counts["taken"] <= 3 * token_counts["size"]).all()
    )

    source_order = ["Z", "a", "hot", "silent", "é", "null"]
    per_source = token_counts.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    sizes, reported_sizes, targets, sampled = per_source.loc[source_order].T.to_numpy()
    assert (sizes == reported_sizes).all() and (abs(sampled - targets) <= 0.5).all()
    assert targets == pytest.approx(
        capped_targets(sizes.astype(int).tolist(), [1, 2, 3] * 2, sizes.sum(), 3)
    )


def test_blocks_and_documents_match_sampled_token_counts(mix, docs, rows):
    blocks, excerpts = block_tokens(mix, docs).collect(), mixed_documents(mix, docs)
    assert excerpts.columns == docs.columns
    excerpts, text_by_id = excerpts.collect(), {row[0]: row[1] for row in rows}
    block_word_counts = Counter(word for block in blocks for word in block.tokens)
    assert block_word_counts == Counter(
        word for row in excerpts for word in split_on_whitespace(row.text)
    )
    assert max(block_word_counts.values()) == 3 and all(
        row.text in text_by_id[row.doc_id] for row in excerpts
    )

    tokens_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert tokens_per_doc == {
        row.doc_id: row.taken
        for row in count_sampled_tokens(mix).where("taken > 0").collect()
    }
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * 5


def test_mix_depends_on_seed_but_not_on_partitioning(mix, docs):
    baseline_blocks = sorted(mix.blocks.collect())
    assert (
        sorted(
            mix_sources(
                docs.repartition(7), WEIGHTS, **SMALL_BLOCK_OPTIONS
            ).blocks.collect()
        )
        == baseline_blocks
    )
    assert (
        sorted(
            mix_sources(docs, WEIGHTS, seed=1, **SMALL_BLOCK_OPTIONS).blocks.collect()
        )
        != baseline_blocks
    )


def test_weights_by_source_name(spark):
    docs = documents(
        spark, [(1, "a b c d", None, "wanted"), (2, "e f g h", None, "unnamed")]
    )
    assert_same_rows(
        count_sampled_tokens(mix_sources(docs, {"wanted": 0.5})).select(
            "doc_id", "taken"
        ),
        [(1, 8), (2, 0)],
    )


@pytest.mark.parametrize("wordless", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_produces_empty_mix(spark, wordless):
    docs = documents(spark, wordless)
    mix = mix_sources(docs, WEIGHTS)
    assert [row.taken for row in count_sampled_tokens(mix).collect()] == [0] * len(
        wordless
    )
    assert mixed_documents(mix, docs).isEmpty()
