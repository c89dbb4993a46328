"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from tagrip.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    ascii_lower,
    generate_text,
)

QUESTION = "Which of the twelve rivers, if any, reaches the sea before the winter ends?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper() + " Explain."),
    (11, "École normale"),
    (11, "a b a"),
    (12, "?!"),
    (13, None),
    (None, "nameless"),
    (14, " ".join(random.Random(1).choices("ab", k=25))),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_overlap(text):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        for ngram in filter(
            None,
            (
                tokenize(item_text)[i : i + 10]
                for i in range(max(len(tokenize(item_text)) - 9, 1))
            ),
        ):
            for start in (
                i
                for i, word in enumerate(words)
                if word == ngram[0] and words[i : i + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "1 AS words", "2 AS doc_id")


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        f"So: {QUESTION} And again,\n{QUESTION.replace(' ', '_')}",
        " ".join(QUESTION.split()[:9]),
        " ".join(QUESTION.split()[4:]),
        "ÉCOLE-Normale but not école normale",
        "a nameless one",
        f"{generate_text(2, 150_000)} {QUESTION}",
        *(" ".join(random.Random(seed).choices("ab", k=300)) for seed in range(4)),
    ]
    duplicate_id_rows = [(10, texts[10]), (10, "same id, but clean"), (3, "one")]
    return [*enumerate(texts), *duplicate_id_rows, (None, QUESTION), (None, "clean")]


@pytest.mark.parametrize("broadcast_bytes", [10**8, 3000])
def test_overlaps_match_brute_force_search(spark, benchmark, rows, broadcast_bytes):
    overlaps = find_overlaps(
        documents(spark, rows), benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                [pos for span in r.spans for pos in range(*span)],
                r.n_hit,
                r.item_ids,
            )
            for r in overlaps
        ],
        [(doc_id, *expected_overlap(text)) for doc_id, text in set(rows)],
    )


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, benchmark, rows):
    clean_df = drop_contaminated(documents(spark, rows), benchmark)
    assert_same_rows(
        clean_df,
        documents(
            spark, [row for row in rows if not expected_overlap(row[1])[2]]
        ).collect(),
    )


def test_span_removal_preserves_surrounding_text(spark, benchmark):
    expected_by_input = {
        f"  So: {QUESTION}\nNo idea, NAMELESS friend.": "  So: No idea, friend.",
        QUESTION: "",
        " x ": " x ",
    }
    cleaned_df = remove_contaminated_spans(
        documents(spark, enumerate([None, *expected_by_input])), benchmark
    )
    assert_same_rows(
        cleaned_df,
        documents(spark, enumerate([None, *expected_by_input.values()])).collect(),
    )


def test_empty_tables(spark, benchmark):
    assert find_overlaps(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )


def test_corpus_is_scanned_once_without_python_udfs_or_shuffle_joins(
    spark, tables, benchmark
):
    plan = get_executed_plan(
        find_overlaps(
            spark.read.parquet(f"{tables('sf0.001')}/documents.parquet"), benchmark
        )
    )
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin|ShuffledHashJoin", plan)
