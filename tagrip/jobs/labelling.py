"""Batch labelling job: tag unlabelled posts, persist the tags, and remove reposted handles."""

import logging
import time
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tagrip.functions.clock import TimestampLike, parse_time, time_literal
from tagrip.operators.conform import conform_to_schema
from tagrip.operators.merge import update
from tagrip.operators.posts.labellers import (
    BATCH_SIZE,
    Labeller,
    get_unlabelled_posts,
    label_posts,
)
from tagrip.operators.posts.reposts import is_recent_repost, strip_reposted_handles
from tagrip.operators.posts.vocabulary import enforce_rules
from tagrip.sources.csv_files import write_csv
from tagrip.sources.lease import lease
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import cached, materialise, new_scratch_path, write_and_read
from tagrip.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)

RUN_RECORD_SCHEMA = """clock_time timestamp_ntz, folder string, taken bigint, labelled bigint, reposts_matched bigint,
    reposts_cleaned bigint, elapsed_seconds double"""

_REPOST_COUNT_EXPRS = (
    "count(handle) AS reposts_matched",
    "count_if(removed > 0) AS reposts_cleaned",
)


@dataclass(frozen=True)
class JobResult:
    """The posts processed by a job, as persisted, and the job's row counts."""

    changes: DataFrame
    counts: dict[str, Any]


def run_labelling(
    posts: VersionedTable,
    labeller: Labeller,
    now: TimestampLike,
    output_dir: str,
    batch_size: int | None = BATCH_SIZE,
    csv_copy: bool = True,
) -> JobResult:
    """Label the latest ``batch_size`` unlabelled posts (all if None) and clean the last day's reposts.

    Both updates are applied in a single commit, and only files with changed tags are rewritten. Posts
    that fail labelling remain in the backlog. The batch is saved to a new subdirectory of ``output_dir``,
    and a completion record is appended to the ``runs`` table in ``output_dir``. Raises AlreadyRunning
    if another run holds the table's lease.

    The result's ``changes`` has the columns post_id, tags, taken, handle and removed.
    """
    spark, now = posts.spark, parse_time(now)
    run_dir = f"{output_dir}/run-{now:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    with lease(spark, f"{posts.path}/labelling-lease"):
        start_time = time.monotonic()
        posts_df = posts.read()
        batch_df = _label_batch(posts_df, labeller, batch_size, f"{run_dir}/batch")
        if csv_copy:
            write_csv(batch_df.select(*posts_df.columns), f"{run_dir}/batch_csv")

        # The batch has every column the repost cleanup needs, so all changes can be computed before committing.
        now_col = time_literal(now)
        reposts_df = posts_df.where(is_recent_repost(now_col)).join(
            batch_df.select("post_id"), "post_id", "left_anti"
        )
        combined_df = batch_df.selectExpr(*posts_df.columns, "true AS taken").union(
            reposts_df.selectExpr("*", "false AS taken")
        )
        changes_df = strip_reposted_handles(combined_df, now_col).select(
            "post_id", "tags", "taken", "handle", "removed"
        )
        count_exprs = (
            "count_if(taken) AS taken",
            "count_if(taken AND tags IS NOT NULL) AS labelled",
        )
        changes_df, counts = _write_and_count(
            changes_df, f"{run_dir}/changes", *count_exprs
        )
        if counts["labelled"] or counts["reposts_cleaned"]:
            _update_tags(
                posts, changes_df.where("taken AND tags IS NOT NULL OR removed > 0")
            )
        record = {
            "clock_time": now,
            "folder": run_dir,
            **counts,
            "elapsed_seconds": time.monotonic() - start_time,
        }
        VersionedTable(spark, f"{output_dir}/runs").create(RUN_RECORD_SCHEMA).append(
            records_to_df(spark, [record], RUN_RECORD_SCHEMA)
        )
    log.info("labelling run finished: %s", record)
    return JobResult(changes_df, counts)


def clean_reposts(posts: VersionedTable, now: TimestampLike) -> JobResult:
    """Remove the reposted handle from the tags of the last day's reposts. This operation is idempotent.

    The result's ``changes`` has post_id, handle, tags and removed for every matched repost.
    """
    now_col = time_literal(now)
    reposts_df = strip_reposted_handles(
        posts.read().where(is_recent_repost(now_col)), now_col
    )
    scratch_dir = new_scratch_path(posts.spark, "reposts")
    changes_df, counts = _write_and_count(
        reposts_df.select("post_id", "handle", "tags", "removed"), scratch_dir
    )
    if counts["reposts_cleaned"]:
        _update_tags(posts, changes_df.where("removed > 0"))
    log.info("repost cleanup finished: %s", counts)
    return JobResult(changes_df, counts)


def label_within_rules(
    posts: VersionedTable, labeller: Labeller, vocabulary: DataFrame
) -> DataFrame:
    """Label the whole backlog and persist only tags that pass validation; already labelled posts are unchanged.

    Returns post_id, tags and rejected for each processed post. If labelling fails, tags and rejected
    are null and the post remains in the backlog.
    """
    unlabelled_df = (
        posts.read().where("tags IS NULL").select("post_id", "content", "tags")
    )
    validated_df = enforce_rules(
        materialise(label_posts(unlabelled_df, labeller), "raw-labels"), vocabulary
    )
    validated_df = materialise(validated_df, "checked-labels")
    _update_tags(posts, validated_df.where("tags IS NOT NULL"))
    return validated_df


def _update_tags(posts: VersionedTable, updates_df: DataFrame) -> None:
    """Update tags by post_id, rewriting only the files that contain a matching post."""
    posts.patch(
        lambda df: df.join(updates_df.select("post_id"), "post_id", "left_semi"),
        lambda df: update(df, updates_df, ["post_id"], "post_id", ["tags"]).drop(
            "updated"
        ),
    )


def _label_batch(
    posts_df: DataFrame, labeller: Labeller, batch_size: int | None, path: str
) -> DataFrame:
    """Label a batch and materialise it immediately, so recomputation does not send a post to the model twice."""

    def label_and_write(unlabelled_df: DataFrame) -> DataFrame:
        return write_and_read(
            label_posts(
                conform_to_schema(unlabelled_df, posts_df.schema, pad=posts_df.columns),
                labeller,
            ),
            path,
        )

    if batch_size is None:
        return label_and_write(posts_df.where("tags IS NULL"))
    with cached(get_unlabelled_posts(posts_df, batch_size)) as batch_df:
        return label_and_write(batch_df)


def _write_and_count(
    changes_df: DataFrame, path: str, *count_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    written_df = write_and_read(changes_df, path)
    return (
        written_df,
        written_df.selectExpr(*count_exprs, *_REPOST_COUNT_EXPRS).first().asDict(),
    )
