"""Queries that label posts and validate the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import TimestampLike, time_literal
from tagrip.jobs.labelling import clean_reposts, label_within_rules, run_labelling
from tagrip.operators.posts.labellers import (
    BATCH_SIZE,
    get_unlabelled_posts,
    make_first_reply_labeller,
    make_retrying_labeller,
)
from tagrip.operators.posts.language_model import (
    TaggingPrompt,
    tag_with_model,
    build_tagging_requests,
    select_few_shot_examples,
)
from tagrip.operators.posts.model_calls import Model, get_configured_model
from tagrip.operators.posts.replies import with_parsed_tags, with_violations
from tagrip.operators.posts.tags import explode_mentions
from tagrip.operators.posts.trending import rank_rising_tags
from tagrip.operators.posts.vocabulary import (
    compute_marker_recall,
    tag_by_rules,
    with_canonical_tag,
)
from tagrip.sources.csv_files import read_csv, write_csv
from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.tables import read_table, stream_table, create_working_copy
from tagrip.streaming.label_trends import LabelTrendService
from tagrip.streaming.labelling import LabelService, ResponseMonitor

CLOCK_TIME = "2024-11-16 00:00:00"
DAILY_RUN_TIMES = tuple(f"2024-11-{day} 00:00:00" for day in range(12, 17))


def label_backlog(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the most recent unlabelled posts."""
    return get_unlabelled_posts(read_table(spark, data_dir, "posts"), batch_size)


def label_run(
    spark: SparkSession,
    data_dir: str,
    now: TimestampLike = CLOCK_TIME,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run one labelling batch and return every post's stored tags, flagging the posts selected or cleaned."""
    posts = create_working_copy(spark, data_dir, "posts")
    labeller = make_first_reply_labeller(read_table(spark, data_dir, "label_responses"))
    changes = run_labelling(
        posts, labeller, now, new_scratch_path(spark, "labelling"), batch_size
    ).changes
    return (
        posts.read()
        .join(changes.select("post_id", "taken", "removed"), "post_id", "left")
        .selectExpr(
            "post_id",
            "tags",
            "coalesce(taken, false) AS taken",
            "coalesce(removed > 0, false) AS cleaned",
        )
    )


def label_then_trend(
    spark: SparkSession, data_dir: str, now: TimestampLike = CLOCK_TIME
) -> DataFrame:
    """Label the entire backlog, then return the top 20 trending tags over a ten-day window."""
    posts = create_working_copy(spark, data_dir, "posts")
    labeller = make_retrying_labeller(read_table(spark, data_dir, "label_responses"))
    run_labelling(
        posts,
        labeller,
        now,
        new_scratch_path(spark, "labelling"),
        batch_size=None,
        csv_copy=False,
    )
    return rank_rising_tags(posts.read(), now)


def label_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts through the labelling service and return each post's tags and attempt count."""
    labeller = make_retrying_labeller(read_table(spark, data_dir, "label_responses"))
    service = LabelService(spark, new_scratch_path(spark, "label-service"), labeller)
    return (
        service.catch_up(stream_table(spark, data_dir, "posts"))
        .posts.read()
        .select("post_id", "tags", "attempts")
    )


def label_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeller throughput, failures and elapsed time for each five-minute window that has responses."""
    monitor = ResponseMonitor(spark, new_scratch_path(spark, "reply-monitor"))
    return monitor.catch_up(
        stream_table(spark, data_dir, "label_responses")
    ).runs.read()


def label_trend_stream(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[TimestampLike] = DAILY_RUN_TIMES,
) -> DataFrame:
    """Return the top 20 tags and the backlog size published by the streaming labeller after each run."""
    responses = read_table(spark, data_dir, "label_responses")
    service = LabelTrendService(
        spark,
        new_scratch_path(spark, "label-trends"),
        lambda now: make_retrying_labeller(
            responses.where(F.col("received_at") <= time_literal(now))
        ),
    )
    return service.serve(
        stream_table(spark, data_dir, "posts"), run_times
    ).rankings.read()


def label_enforce_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tag rules to each unlabelled post's response and return the stored and rejected tags."""
    posts = create_working_copy(spark, data_dir, "posts")
    vocabulary = read_table(spark, data_dir, "tag_vocabulary")
    return label_within_rules(
        posts,
        make_retrying_labeller(read_table(spark, data_dir, "label_responses")),
        vocabulary,
    )


def label_requests(
    spark: SparkSession,
    data_dir: str,
    instruction: str = "Tag this post.",
    examples: int = 9,
) -> DataFrame:
    """Build a model request per unlabelled post, with existing tags, banned tags and the latest valid few-shot examples."""
    posts = read_table(spark, data_dir, "posts")
    vocabulary = read_table(spark, data_dir, "tag_vocabulary")
    prompt = TaggingPrompt(
        vocabulary, instruction, select_few_shot_examples(posts, vocabulary, examples)
    )
    return build_tagging_requests(posts.where("tags IS NULL"), prompt)


def label_with_model(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return tags or an error per unlabelled post, using rule-based tagging if no model is given or configured."""
    unlabelled_posts = read_table(spark, data_dir, "posts").where("tags IS NULL")
    vocabulary = read_table(spark, data_dir, "tag_vocabulary")
    if model := model or get_configured_model():
        return tag_with_model(unlabelled_posts, TaggingPrompt(vocabulary), model)
    return tag_by_rules(unlabelled_posts, vocabulary).withColumn(
        "error", F.lit(None).cast("string")
    )


def parse_label_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tags from each model response, with a status that explains any parse failure."""
    responses = read_table(spark, data_dir, "label_responses")
    return with_parsed_tags(
        responses.select("response_id", "post_id", "body").distinct()
    )


def validate_label_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model response against the expected output schema and list its violations."""
    return with_violations(
        read_table(spark, data_dir, "label_responses")
        .select("response_id", "body")
        .distinct()
    )


def rules_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post using only the labelling rules."""
    return tag_by_rules(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "tag_vocabulary"),
    )


def canonical_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tag in use to its canonical vocabulary tag by exact or fuzzy match."""
    tag_counts = (
        explode_mentions(read_table(spark, data_dir, "posts"))
        .groupBy("tag")
        .agg(F.expr("count(*) AS mentions"))
    )
    return with_canonical_tag(tag_counts, read_table(spark, data_dir, "tag_vocabulary"))


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of the stored labels for required cashtags, hashtags and handles."""
    return compute_marker_recall(read_table(spark, data_dir, "posts"))


def repost_cleanup(
    spark: SparkSession, data_dir: str, now: TimestampLike = CLOCK_TIME
) -> DataFrame:
    """Remove the quoted handle from the tags of the last day's reposts and return those reposts as stored."""
    return clean_reposts(create_working_copy(spark, data_dir, "posts"), now).changes


def labelled_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled posts to CSV and read them back."""
    posts = read_table(spark, data_dir, "posts")
    labelled_posts = posts.where("tags IS NOT NULL").select(
        "post_id", "content", "posted_at", "author", "tags"
    )
    csv_dir = new_scratch_path(spark, "labelled-csv")
    write_csv(labelled_posts, csv_dir)
    return read_csv(spark, csv_dir, labelled_posts.schema)
