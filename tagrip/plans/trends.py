"""Queries that count, rank and summarise tags."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagrip.functions.clock import TimestampLike
from tagrip.operators.posts import digests, tags, trending
from tagrip.operators.posts.language_model import summarise_with_model
from tagrip.operators.posts.model_calls import Model, get_configured_model
from tagrip.sources.scratch import materialise, new_scratch_path
from tagrip.sources.tables import read_table, run_sql, stream_table
from tagrip.streaming.trends import HourlyTotalsJob, TrendRefresher

# Default base times for the ten-day ranking, the three-day ranking and the backfill range.
BASE_TIME = "2024-11-15 13:00:00"
DIGEST_TIME = "2024-11-15 01:00:00"
BACKFILL_START = "2024-10-27 00:00:00"
BACKFILL_END = "2024-11-16 00:00:00"

# Phrases with special characters that would be unsafe to interpolate into a SQL statement or pattern.
PHRASES = ("\\", "it's", "$5K", "_x", "%", "' OR 1=1 --")
PHRASE_SEARCH = " UNION ALL ".join(
    f"""
    SELECT :phrase AS phrase, '{table}' AS table_name, count(*) AS post_count, count(DISTINCT author) AS users,
           min(posted_at) AS first_at, max(posted_at) AS last_at
    FROM {table}
    WHERE posted_at >= CAST(:base_time AS TIMESTAMP_NTZ) - make_dt_interval(0, :hours)
      AND posted_at < CAST(:base_time AS TIMESTAMP_NTZ) AND contains(content, :phrase)"""
    for table in ("posts", "archive_posts")
)


def trending_tags(
    spark: SparkSession, data_dir: str, base_time: TimestampLike = BASE_TIME
) -> DataFrame:
    """Return the top 20 cashtags, hashtags and handles over ten days, among those used by few authors."""
    return trending.rank_rising_tags(read_table(spark, data_dir, "posts"), base_time)


def trending_recent(
    spark: SparkSession, data_dir: str, base_time: TimestampLike = DIGEST_TIME
) -> DataFrame:
    """Return the top 20 archived tags with two to four authors over three days, weighting the last day highest."""
    return trending.rank_niche_tags(
        read_table(spark, data_dir, "archive_posts"), base_time
    )


def trending_backfill(
    spark: SparkSession,
    data_dir: str,
    first: TimestampLike = BACKFILL_START,
    last: TimestampLike = BACKFILL_END,
) -> DataFrame:
    """Backfill the ten-day top 20 as of each midnight from ``first`` to ``last``."""
    return trending.rank_rising_tags_by_day(
        read_table(spark, data_dir, "posts"), first, last
    )


def trending_refresh_stream(
    spark: SparkSession, data_dir: str, base_time: TimestampLike = BACKFILL_END
) -> DataFrame:
    """Stream all posts and return the final published ten-day top 20."""
    refresher = TrendRefresher(
        spark, new_scratch_path(spark, "trend-refresher"), base_time
    )
    return (
        refresher.catch_up(stream_table(spark, data_dir, "posts"))
        .ranking.read()
        .drop("base_time")
    )


def tag_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return hourly totals per tag and author, excluding late arrivals."""
    job = HourlyTotalsJob(spark, new_scratch_path(spark, "hourly-totals"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).totals.read()


def tag_mentions_in_window(
    spark: SparkSession,
    data_dir: str,
    base_time: TimestampLike = BASE_TIME,
    hours: float = 240.0,
) -> DataFrame:
    """Return every tag mention in a lookback window, with its offset from ``base_time``."""
    return tags.get_mentions_in_window(
        read_table(spark, data_dir, "posts"), base_time, timedelta(hours=hours)
    )


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention, post and author counts per tag, with its first and last timestamps."""
    return tags.compute_tag_usage(read_table(spark, data_dir, "posts"))


def tag_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count and approximate distinct author count per tag across live and archived posts."""
    live_df, archive_df = (
        read_table(spark, data_dir, name).select("author", "tags")
        for name in ("posts", "archive_posts")
    )
    return tags.estimate_tag_users(live_df.union(archive_df))


def unique_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags in the archive."""
    return tags.get_distinct_tags(read_table(spark, data_dir, "archive_posts"))


def latest_tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived mentions by tag and content, keeping the latest."""
    archive_df = read_table(spark, data_dir, "archive_posts")
    return tags.get_latest_mention_per_text(
        tags.explode_mentions(archive_df, "content", "author", "posted_at")
    )


def tag_digest(
    spark: SparkSession, data_dir: str, base_time: TimestampLike = DIGEST_TIME
) -> DataFrame:
    """Return the distinct posts, with their authors and dates, for each tag in the three-day top 20."""
    return digests.build_digest_lists(
        _get_top_digest_entries(spark, data_dir, base_time)
    )


def tag_digest_prompts(
    spark: SparkSession, data_dir: str, base_time: TimestampLike = DIGEST_TIME
) -> DataFrame:
    """Build the summariser input for every tag with two to four authors in the three-day window."""
    archive_df = read_table(spark, data_dir, "archive_posts")
    return digests.build_digest_texts(
        digests.digest_entries(
            archive_df, trending.score_niche_tags(archive_df, base_time), base_time
        )
    )


def tag_model_summaries(
    spark: SparkSession,
    data_dir: str,
    base_time: TimestampLike = DIGEST_TIME,
    model: Model | None = None,
) -> DataFrame:
    """Summarise each tag in the three-day top 20 with the given or configured model, or TF-IDF if there is none."""
    entries_df = materialise(
        _get_top_digest_entries(spark, data_dir, base_time), "digest-entries"
    )
    if model := model or get_configured_model():
        return summarise_with_model(entries_df, model)
    summaries_df = digests.build_extractive_summaries(
        entries_df.selectExpr("content", "array(tag) AS tags")
    )
    all_tags_df = entries_df.select("tag").distinct().join(summaries_df, "tag", "left")
    return all_tags_df.selectExpr(
        "tag", "coalesce(summary, '') AS summary", "string(NULL) AS error"
    )


def tag_extractive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text with the highest TF-IDF score for each archived tag."""
    return digests.build_extractive_summaries(
        read_table(spark, data_dir, "archive_posts")
    )


def sql_phrase_search(
    spark: SparkSession,
    data_dir: str,
    base_time: str = BASE_TIME,
    hours: int = 240,
    phrases: Sequence[str] = PHRASES,
) -> DataFrame:
    """Count matching posts and distinct authors per phrase in a lookback window, for the live and archive tables."""
    param_sets = (
        {"base_time": base_time, "hours": hours, "phrase": phrase} for phrase in phrases
    )
    tables = ["posts", "archive_posts"]
    return reduce(
        DataFrame.union,
        (
            run_sql(spark, data_dir, PHRASE_SEARCH, tables, params)
            for params in param_sets
        ),
    )


def _get_top_digest_entries(
    spark: SparkSession, data_dir: str, base_time: TimestampLike
) -> DataFrame:
    archive_df = read_table(spark, data_dir, "archive_posts")
    return digests.digest_entries(
        archive_df, trending.rank_niche_tags(archive_df, base_time), base_time
    )
