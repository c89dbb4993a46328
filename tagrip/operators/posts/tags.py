"""Tag mentions and usage statistics. Every non-null element of ``tags`` counts as a mention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import (
    TimestampLike,
    interval_hours,
    time_literal,
    in_lookback_window,
)
from tagrip.operators.ranking import first_per_group

# 2^13 registers give a standard error near 1%; tags with few authors are counted exactly.
SKETCH_BITS = 13


def explode_mentions(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per mention with ``tag`` and the given columns, which are evaluated once per post."""
    projected_df = posts.select("tags", *columns)
    return projected_df.select(
        F.explode("tags").alias("tag"), *projected_df.columns[1:]
    ).where("tag IS NOT NULL")


def get_mentions_in_window(
    posts: DataFrame, base_time: TimestampLike, lookback: timedelta
) -> DataFrame:
    """Return mentions in [base_time - lookback, base_time) with their 1-based position and signed offset in hours."""
    return (
        posts.where(in_lookback_window("posted_at", base_time, lookback))
        .withColumn(
            "hours_offset", interval_hours(F.col("posted_at") - time_literal(base_time))
        )
        .selectExpr("*", "posexplode(tags) AS (place, tag)")
        .where("tag IS NOT NULL")
        .selectExpr(
            "post_id",
            "place + 1 AS entry_no",
            "tag",
            "author",
            "posted_at",
            "hours_offset",
        )
    )


def get_distinct_tags(posts: DataFrame) -> DataFrame:
    """Return one row per distinct tag."""
    return explode_mentions(posts).distinct()


def compute_tag_usage(posts: DataFrame) -> DataFrame:
    """Compute mention, post and author counts per tag, along with its first and last use."""
    # Counting distinct post ids would shuffle every mention. Instead, prepend the distinct tags to
    # any array with duplicates: the prefix counts posts, and the original array counts mentions.
    exploded_df = (
        posts.selectExpr("author", "posted_at", "tags", "array_distinct(tags) AS once")
        .selectExpr(
            "author",
            "posted_at",
            "size(once) AS leading",
            "size(once) < size(tags) AS has_repeats",
            "posexplode(if(size(once) < size(tags), concat(once, tags), tags)) AS (place, tag)",
        )
        .where("tag IS NOT NULL")
    )
    author_usage_df = exploded_df.groupBy("tag", "author").agg(
        F.expr("count_if(place >= leading OR NOT has_repeats) AS mentions"),
        F.expr("count_if(place < leading) AS post_count"),
        F.expr("min(posted_at) AS first_at"),
        F.expr("max(posted_at) AS last_at"),
    )
    return author_usage_df.groupBy("tag").agg(
        F.expr("sum(mentions) AS mentions"),
        F.expr("sum(post_count) AS post_count"),
        F.expr("count(author) AS users"),
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    )


def estimate_tag_users(posts: DataFrame) -> DataFrame:
    """Compute exact mention counts and a HyperLogLog estimate of distinct authors per tag in a single shuffle."""
    # Hash the author because the sketch ignores empty strings, which are valid author names.
    author_hash = F.expr("if(author IS NULL, NULL, xxhash64(author)) AS author")
    return (
        explode_mentions(posts, author_hash)
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS mentions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("author", SKETCH_BITS)).alias(
                "users"
            ),
        )
    )


def get_latest_mention_per_text(tag_mentions: DataFrame) -> DataFrame:
    """Return the latest mention per tag and content, breaking ties by ascending author. Nulls sort last."""
    return first_per_group(
        tag_mentions,
        ["tag", "content"],
        [F.desc_nulls_last("posted_at"), F.asc_nulls_last("author")],
    )
