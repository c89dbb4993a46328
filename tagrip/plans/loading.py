"""Queries that load a batch into a target table and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import TimestampLike
from tagrip.jobs import token_tables
from tagrip.jobs.loader import Append, Batch, LoadTarget, UpdateOnly, load
from tagrip.operators.conform import conform_to_schema
from tagrip.operators.posts.replies import with_parsed_tags
from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.tables import (
    read_table,
    stream_table,
    table_path,
    create_working_copy,
)
from tagrip.streaming.upserts import create_token_upserter

LOAD_TIME = "2024-11-16 00:00:00"


def conform_feed(
    spark: SparkSession, data_dir: str, load_time: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Conform the token feed to the schema of the token table."""
    feed = read_table(spark, data_dir, "token_feed")
    schema = read_table(spark, data_dir, "tokens").schema
    return conform_to_schema(
        feed, schema, load_time=load_time, retired=token_tables.RETIRED_COLUMNS
    )


def token_feed_load(
    spark: SparkSession, data_dir: str, load_time: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Load the feed into the tokens, snapshots and listings tables and return load metrics for each."""
    feed = read_table(spark, data_dir, "token_feed")
    return token_tables.load_feed(
        feed,
        new_scratch_path(spark, "token-store"),
        table_path(data_dir, "tokens"),
        load_time,
    )


def merge_overwrite(
    spark: SparkSession, data_dir: str, load_time: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the token table, overwriting existing quotes and inserting new tokens."""
    target = LoadTarget(
        create_working_copy(spark, data_dir, "tokens"), token_tables.QUOTE_UPSERT
    )
    return _load_token_feed(target, data_dir, load_time)


def merge_coalesce(
    spark: SparkSession, data_dir: str, load_time: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the token table, updating holders and keeping the stored category if the new one is null."""
    target = LoadTarget(
        create_working_copy(spark, data_dir, "tokens"),
        token_tables.CATEGORY_PRESERVING_UPSERT,
    )
    return _load_token_feed(target, data_dir, load_time)


def merge_append(
    spark: SparkSession, data_dir: str, load_time: TimestampLike = LOAD_TIME
) -> DataFrame:
    """Append every feed row to a copy of the token table, without a merge key."""
    return _load_token_feed(
        LoadTarget(create_working_copy(spark, data_dir, "tokens"), Append()),
        data_dir,
        load_time,
    )


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the listings table on a composite key, recording when each listing was last observed."""
    return _load_token_feed(
        token_tables.listings_target(spark, new_scratch_path(spark, "token-store")),
        data_dir,
        LOAD_TIME,
    )


def merge_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new snapshots from the feed into the price history, ignoring those that already exist."""
    target = token_tables.snapshots_target(
        spark, new_scratch_path(spark, "token-store"), table_path(data_dir, "tokens")
    )
    return _load_token_feed(target, data_dir, LOAD_TIME)


def merge_update_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each post with the tags from its latest well-formed response."""
    valid_responses = with_parsed_tags(
        read_table(spark, data_dir, "label_responses")
    ).where("status = 'ok'")
    target = LoadTarget(
        create_working_copy(spark, data_dir, "posts"), UpdateOnly(["post_id"], ["tags"])
    )
    merged_posts = _apply_batch_update(Batch(valid_responses, "response_id"), target)
    return merged_posts.select(
        "post_id", "content", "posted_at", "author", "tags", "updated"
    )


def merge_update_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update archived posts with the tags of live posts that match on content, timestamp and author."""
    labelled_posts = read_table(spark, data_dir, "posts").where("tags IS NOT NULL")
    merge_rule = UpdateOnly(["posted_at", "author", "content"], ["tags"])
    return _apply_batch_update(
        Batch(labelled_posts, "post_id"),
        LoadTarget(create_working_copy(spark, data_dir, "archive_posts"), merge_rule),
    )


def token_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the token table and return its final state, which is independent of arrival order."""
    upserter = create_token_upserter(
        spark, new_scratch_path(spark, "token-upserts"), table_path(data_dir, "tokens")
    )
    tokens = upserter.catch_up(stream_table(spark, data_dir, "token_feed")).table.read()
    return tokens.select(
        "token_id", "ticker", "category", *token_tables.QUOTE_COLUMNS, "last_feed_id"
    )


def _load_token_feed(
    target: LoadTarget, data_dir: str, load_time: TimestampLike
) -> DataFrame:
    load(
        token_tables.build_feed_batch(
            read_table(target.table.spark, data_dir, "token_feed"), load_time
        ),
        target,
    )
    return target.table.read()


def _apply_batch_update(batch: Batch, target: LoadTarget) -> DataFrame:
    return load(batch, target).unionByName(
        target.table.untouched().withColumn("updated", F.lit(False))
    )
