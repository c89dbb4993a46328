"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tagrip.llm.components import connected_components
from tagrip.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tagrip.llm.prefix_filter import (
    pairs_across_components,
    pairs_with_centres,
    build_prefix_index,
)
from tagrip.llm.shingles import ShingleSimilarity
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)


def build_shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def connected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, similarity):
    shingle_sets = {
        doc_id: build_shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    cluster_ids = connected_component_ids(
        shingle_sets,
        (pair for pair in combinations(shingle_sets, 2) if is_similar(*pair)),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["the", str(rng.random())])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 40_000)
    chain_words = generate_text(3, 400).split()
    numbers = [str(number) for number in range(30)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "TWO\n\twords ",
        *[base_text] * 40,
        *(apply_random_edits(base_text, rng.randrange(1, 9), rng) for _ in range(150)),
        *(apply_random_edits(generate_text(5, 90), 2, rng) for _ in range(60)),
        *(
            f"{generate_text(6, 60)} {generate_text(seed, seed % 20 + 1)}"
            for seed in range(100, 180)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(" ".join(numbers[:count]) for count in (19, 22, 24, 29)),
        long_text,
        apply_random_edits(long_text, 50, rng),
        f"{long_text[:60_000]} {generate_text(7, 30_000)}",
    ]
    return dict(zip(rng.sample(range(-200, 2000), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("similarity", "small_bucket"),
    [(ShingleSimilarity(3, 85), 8), (ShingleSimilarity(), 1)],
)
def test_clusters_match_brute_force(
    spark, texts, monkeypatch, similarity, small_bucket
):
    monkeypatch.setattr("tagrip.llm.prefix_filter.GROUPS_PER_TILE", 5)
    clusters_df = find_near_duplicates(
        documents(spark, texts.items()), similarity, small_bucket
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, similarity))


def test_half_key_collision_rate_matches_lsh_banding_assumption():
    similarity = ShingleSimilarity(shingle_words=1)
    word_lists = [[f"{pair}:{word}" for word in range(50)] for pair in range(2000)]
    texts = pa.array(
        [" ".join(subset) for words in word_lists for subset in (words[:45], words[5:])]
    )
    half_keys = np.array(similarity.signatures(texts).field("halves").to_pylist())
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert (
        collisions.mean() == pytest.approx(similarity.halves * 0.512, rel=0.02)
        and collisions.min() >= 2
    )
    assert collisions.var() == pytest.approx(
        similarity.halves * 0.512 * 0.488, rel=0.15
    )
    assert ShingleSimilarity(3, 85).halves == 16


def test_large_cluster_generates_few_candidate_pairs(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    similarity = ShingleSimilarity(3, 85)
    variants = [
        *(
            apply_random_edits(base_text, rng.randrange(1, 12), rng)
            for _ in range(3000)
        ),
        base_text,
    ]
    shingle_table = pa.table(
        {
            "doc_id": range(len(variants)),
            "shingles": similarity.shingle_sets(pa.array(variants)).to_arrow(),
        }
    )
    prefix_index = build_prefix_index(spark.createDataFrame(shingle_table), 85)
    centre_pairs = pairs_with_centres(prefix_index, 85).distinct().collect()

    shingle_sets = [build_shingles(text, 3) for text in variants]
    edges = [
        (a, b)
        for a, b in centre_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    num_cross_pairs = (
        pairs_across_components(
            prefix_index, connected_components(spark.createDataFrame(edges)), 85
        )
        .distinct()
        .count()
    )
    assert len(edges) > 1000 and len(centre_pairs) + num_cross_pairs < 5 * len(variants)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (2000, 2000),
        (-1, 2001),
        (2001, -1),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = connected_component_ids({node for edge in edges for node in edge}, edges)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        components_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (1, text, "en", "web"),
        (4, None),
        (5, ""),
        (6, "the longer of two"),
    ]
    dropped_rows = [
        expected_rows[0],
        (2, text.upper()),
        (3, f"{text} more"),
        (6, text[:5]),
        (None, "no id"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, dropped_rows + expected_rows)),
        documents(spark, expected_rows).collect(),
    )


@pytest.mark.parametrize("repeats", [[], [(2, "shorter"), (2, None), (3, None)]])
def test_null_ids_are_excluded_with_or_without_duplicate_ids(spark, repeats):
    text = "one two three four five six"
    docs = documents(
        spark,
        [
            (None, text),
            (None, None),
            (1, text),
            (2, text),
            (3, None),
            (4, ""),
            *repeats,
        ],
    )
    assert_same_rows(
        find_near_duplicates(docs),
        [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True)],
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
