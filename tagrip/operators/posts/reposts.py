"""Remove the quoted account's handle from a repost's tags, since it is attribution rather than a topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.text import is_repost, extract_repost_handle

CLEANUP_WINDOW = timedelta(hours=24)


def is_recent_repost(now: Column, window: timedelta = CLEANUP_WINDOW) -> Column:
    """Return true for reposts posted between ``now - window`` and ``now``, inclusive."""
    return F.col("posted_at").between(now - F.lit(window), now) & is_repost(
        F.col("content")
    )


def strip_reposted_handles(
    posts: DataFrame, now: Column, window: timedelta = CLEANUP_WINDOW
) -> DataFrame:
    """Remove the quoted handle from the tags of recent reposts, preserving all rows and the tag order.

    Adds ``handle``, null unless the post is a recent repost, and ``removed``, the number of
    tag entries removed.
    """
    handle = F.when(
        is_recent_repost(now, window), extract_repost_handle(F.col("content"))
    )
    return posts.withColumn("handle", handle).withColumns(
        {
            "tags": F.expr("coalesce(array_remove(tags, handle), tags)"),
            "removed": F.expr(
                "coalesce(array_size(tags) - array_size(array_remove(tags, handle)), 0)"
            ),
        }
    )
