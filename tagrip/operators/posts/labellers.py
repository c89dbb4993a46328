"""Selection of unlabelled posts, and pluggable strategies for labelling them.

A labeller takes posts and returns at most one row per post: ``post_id``, ``tags`` (null on
failure), the number of ``attempts`` made and the ``error`` on failure. Previously attempted
posts are passed in with their ``earlier_attempts``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.joins import lookup_join
from tagrip.operators.posts.language_model import TaggingPrompt, tag_with_model
from tagrip.operators.posts.model_calls import CallPolicy, Model
from tagrip.operators.posts.replies import with_parsed_tags
from tagrip.operators.posts.vocabulary import tag_by_rules
from tagrip.operators.ranking import top_n_multilevel

Labeller = Callable[[DataFrame], DataFrame]

BATCH_SIZE = 300


def get_unlabelled_posts(posts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the newest posts with null tags, undated posts first. An empty tag list counts as labelled."""
    unlabelled = posts.where("tags IS NULL").select(
        "post_id", "content", "posted_at", "author"
    )
    return top_n_multilevel(
        unlabelled, [F.desc_nulls_first("posted_at"), F.col("post_id")], batch_size
    )


def label_posts(posts: DataFrame, labeller: Labeller) -> DataFrame:
    """Replace each post's tags with the labeller's, adding ``attempts`` and, where tags are null, ``error``."""
    labelled = posts.drop("tags").join(labeller(posts), "post_id", "left")
    return labelled.selectExpr(
        *posts.columns,
        "coalesce(attempts, 0) AS attempts",
        "if(tags IS NULL, coalesce(error, 'no_reply'), NULL) AS error",
    )


def make_model_labeller(
    prompt: TaggingPrompt, model: Model, policy: CallPolicy = CallPolicy()
) -> Labeller:
    """Create a labeller that calls a language model per post. A call and its retries count as one attempt."""
    return lambda posts: tag_with_model(posts, prompt, model, policy).withColumn(
        "attempts", F.lit(1)
    )


def make_rules_labeller(vocabulary: DataFrame) -> Labeller:
    """Create a labeller that applies the labelling rules directly and never fails."""
    return lambda posts: tag_by_rules(posts, vocabulary).selectExpr(
        "*", "1 AS attempts", "string(NULL) AS error"
    )


def make_first_reply_labeller(replies: DataFrame) -> Labeller:
    """Create a labeller that makes one attempt per post, replaying the recorded reply with the lowest response_id."""

    def label(posts: DataFrame) -> DataFrame:
        first_replies = (
            _get_replies_for_posts(posts, replies)
            .groupBy("post_id")
            .agg(F.expr("min_by(body, response_id) AS body"))
        )
        return with_parsed_tags(first_replies).selectExpr(
            "post_id",
            "tags",
            "1 AS attempts",
            "if(tags IS NULL, status, NULL) AS error",
        )

    return label


def make_retrying_labeller(replies: DataFrame) -> Labeller:
    """Create a labeller that replays a post's recorded replies in ascending response_id order until one is valid.

    Replies consumed by earlier attempts are not counted again.
    """

    def label(posts: DataFrame) -> DataFrame:
        post_replies = _get_replies_for_posts(posts, replies).distinct()
        first_valid = F.expr(
            "min(struct(response_id, tags)) FILTER (WHERE tags IS NOT NULL) AS usable"
        )
        last_status = F.expr("max_by(status, response_id) AS last_status")
        outcomes = (
            with_parsed_tags(post_replies)
            .groupBy("post_id")
            .agg(first_valid, last_status)
        )
        attempts = (
            lookup_join(post_replies, outcomes, ["post_id"])
            .where("usable IS NULL OR response_id <= usable.response_id")
            .selectExpr(
                "post_id",
                "usable.tags",
                "if(usable IS NULL, last_status, NULL) AS error",
            )
        )
        results = attempts.groupBy("post_id", "tags", "error").agg(
            F.expr("int(count(*)) AS attempts")
        )
        if "earlier_attempts" not in posts.columns:
            return results
        return results.join(
            posts.select("post_id", "earlier_attempts"), "post_id"
        ).selectExpr(
            "post_id",
            "tags",
            "error",
            "greatest(attempts - earlier_attempts, 0) AS attempts",
        )

    return label


def _get_replies_for_posts(posts: DataFrame, replies: DataFrame) -> DataFrame:
    return lookup_join(
        replies.select("post_id", "response_id", "body"),
        posts.select("post_id"),
        ["post_id"],
        "left_semi",
    )
