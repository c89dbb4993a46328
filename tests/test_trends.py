"""Tests for tag rankings, estimates and summaries with non-default parameters and edge-case inputs."""

import math
from datetime import datetime, timedelta

import pytest

from tagrip.operators.posts import digests, tags, trending
from tagrip.plans import trends, trends_sql
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    settings,
    work_done,
)


def test_ten_day_score_matches_manual_calculation(spark):
    as_of = datetime(2024, 11, 15)
    rows = [
        (as_of - timedelta(hours=24), "ann", ["$a", "$a", "plain"]),
        (as_of - timedelta(hours=240), None, ["$a", "#b"]),
        (as_of, "bob", ["$a"]),
    ]
    posts = spark.createDataFrame(
        rows, "posted_at timestamp_ntz, author string, tags array<string>"
    )
    assert_same_rows(
        trending.rank_rising_tags(posts, as_of),
        [(1, "#b", -6 / 0.8, 0), (2, "$a", 6 / 0.64 - 6 / 0.8 - 10, 1)],
    )


@pytest.mark.parametrize(
    ("first", "last"), [("2024-10-15", "2024-12-10"), ("2024-11-15", "2024-11-15")]
)
def test_backfill_matches_sql_for_multi_day_and_single_day_ranges(
    spark, tables, first, last
):
    data = tables("awkward")
    date_range = (f"{first} 00:00:00", f"{last} 00:00:00")
    assert_matches_sql(
        trends.trending_backfill(spark, data, *date_range),
        trends_sql.ten_day_backfill_sql("posts", *date_range),
        data,
    )


def test_rejects_timestamps_not_aligned_to_day_or_hour(spark):
    with pytest.raises(ValueError, match="midnights"):
        trending.rank_rising_tags_by_day(
            spark.range(0), "2024-11-01 01:00:00", "2024-11-02 00:00:00"
        )
    with pytest.raises(ValueError, match="full hour"):
        trending.rank_rising_tags_from_hourly(spark.range(0), "2024-11-01 01:30:00")


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_approx_distinct_author_count_is_within_tolerance(spark, tables, data):
    exact = connect_duckdb(tables(data)).sql("""
        SELECT tag, count(*), count(DISTINCT author)
        FROM (SELECT unnest(tags) AS tag, author FROM posts UNION ALL SELECT unnest(tags), author FROM archive_posts)
        WHERE tag IS NOT NULL GROUP BY tag""")
    estimated = trends.tag_users_approx(spark, tables(data)).collect()
    for actual, (tag, mentions, users) in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert actual == (tag, mentions, pytest.approx(users, rel=0.05))


def test_author_count_includes_empty_string_and_excludes_null(spark):
    posts = spark.createDataFrame(
        [("", ["a"]), (None, ["b"])], "author string, tags array<string>"
    )
    assert_same_rows(tags.estimate_tag_users(posts), [("a", 1, 1), ("b", 1, 0)])


def test_summaries_do_not_shuffle_common_term_occurrences(spark):
    filler = " ".join(f"w{number}" for number in range(100))
    posts = spark.range(1000).selectExpr(
        f"concat(id, ' {filler}') AS content", "array('x') AS tags"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        assert_same_rows(
            digests.build_extractive_summaries(posts),
            [("x", 1000, math.log(1000), f"0 {filler}")],
        )
    assert 0 < metrics["rows_shuffled"] < 20_000


@pytest.mark.parametrize("common_terms", [1, 5, 100])
def test_edge_case_summaries_are_independent_of_common_terms_setting(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(digests, "_COMMON_TERMS", common_terms)
    rows = [
        ("a A b b", ["x", "x", None]),
        ("a A b b", ["x", "y"]),
        ("a c", ["x"]),
        ("a", None),
        ("!", []),
    ]
    posts = spark.createDataFrame(
        [*rows, ("", ["z"]), (None, ["x", "silent"])],
        "content string, tags array<string>",
    )
    weight = 2 * math.log(5 / 3) + 2 * math.log(5)
    expected = [
        ("x", 2, weight, "a A b b"),
        ("y", 1, weight, "a A b b"),
        ("z", 1, 0.0, ""),
    ]
    assert_same_rows(digests.build_extractive_summaries(posts), expected)


def test_empty_input_returns_no_summaries(spark):
    assert digests.build_extractive_summaries(
        spark.createDataFrame([], "content string, tags array<string>")
    ).isEmpty()
