"""Streaming pipeline that ingests posts, labels them and publishes a tag ranking."""

import time
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import TimestampLike, parse_time, clock_ticks, time_literal
from tagrip.operators.posts.labellers import Labeller, label_posts
from tagrip.operators.posts.reposts import strip_reposted_handles
from tagrip.operators.posts.trending import rank_rising_tags
from tagrip.operators.ranking import first_per_group
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import materialise
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import SCHEMAS
from tagrip.streaming.standing_job import RUN_INTERVAL, StreamingJob

RUN_LOG_SCHEMA = (
    "base_time timestamp_ntz, labelled bigint, waiting bigint, labelling_seconds double"
)


class LabelTrendService(StreamingJob):
    """On each scheduled run, labels the entire backlog in ``posts`` and publishes the ten-day top 20 tags.

    The stream writes only to the ``inbox`` staging table. A run reads the posts ingested by its run time,
    so the result is independent of micro-batch boundaries. It commits new posts, labels and the repost
    cleanup atomically, then appends a record to ``runs``, and finally its ranking to ``rankings``. All
    three commits record the run time, so an interrupted run is completed by the next one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labeller_factory: Callable[[datetime], Labeller],
    ):
        super().__init__(spark, folder)
        self.labeller_at = labeller_factory
        self.inbox = self.own_table("inbox", f"{SCHEMAS['posts']}, batch_id bigint")
        self.posts = self.own_table("posts", SCHEMAS["posts"])
        self.runs = self.own_table("runs", RUN_LOG_SCHEMA)
        self.rankings = self.own_table(
            "rankings",
            "base_time timestamp_ntz, pos int, tag string, score double, users bigint, backlog bigint",
        )

    def serve(
        self, stream_df: DataFrame, run_times: Iterable[TimestampLike] | None = None
    ) -> Self:
        """Run at each of the ascending ``run_times``, or every five minutes indefinitely. Skip completed runs."""
        self._complete_last_run()
        for run_time in map(
            parse_time, clock_ticks(RUN_INTERVAL) if run_times is None else run_times
        ):
            if run_time > _get_last_run_time(self.posts):
                self.catch_up(stream_df)
                self._update_posts(run_time)
                self._complete_last_run()
        return self

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.lacks(self.inbox, batch_id):
            is_merged = self._taken()
            self.inbox.patch(
                lambda inbox_df: inbox_df.where(is_merged),
                lambda inbox_df: inbox_df.where(~is_merged).unionByName(
                    batch_df.withColumn("batch_id", F.lit(batch_id))
                ),
                **self.receipt(self.inbox, batch_id),
            )

    def _taken(self) -> Column:
        """Return a predicate matching the inbox rows that a run has already merged."""
        last_batch_id = self.posts.version().notes.get("inbox_batch", -1)
        return (F.col("batch_id") <= last_batch_id) & (
            F.col("ingested_at") <= time_literal(_get_last_run_time(self.posts))
        )

    def _update_posts(self, run_time: datetime) -> None:
        start_time = time.monotonic()
        as_of = time_literal(run_time)
        snapshot = self.posts.version()
        columns = snapshot.schema.names
        pending_df = self.inbox.read().where(
            ~self._taken() & (F.col("ingested_at") <= as_of)
        )
        incoming_df = materialise(
            first_per_group(pending_df, ["post_id"], [F.desc("batch_id")]).select(
                columns
            ),
            "arrivals",
        )
        affected_df = materialise(
            _find_files_to_rewrite(self.posts.located(), incoming_df, as_of),
            "changing-posts",
        )
        backlog_df = affected_df.where("unlabelled IS NOT NULL AND NOT resent").select(
            "unlabelled.*"
        )
        backlog_df = backlog_df.union(incoming_df.where("tags IS NULL"))
        attempted_df = label_posts(
            materialise(backlog_df, "backlog"), self.labeller_at(run_time)
        )
        attempted_df = materialise(attempted_df.select(columns), "tried-posts")
        labelled_count, backlog_count = attempted_df.selectExpr(
            "count(tags)", "count_if(tags IS NULL)"
        ).first()
        upsert_keys_df = incoming_df.select("post_id").union(
            attempted_df.select("post_id")
        )

        def find_affected_files(target_df: DataFrame) -> DataFrame:
            # A concurrent job may have moved posts to other files during labelling.
            return (
                affected_df
                if self.posts.version().number == snapshot.number
                else _find_files_to_rewrite(target_df, incoming_df, as_of)
            )

        def upsert_posts(target_df: DataFrame) -> DataFrame:
            # Write failed posts to separate files so that retrying them rewrites little other data.
            updates_df = (
                incoming_df.union(attempted_df)
                .where("tags IS NOT NULL")
                .union(attempted_df.where("tags IS NULL"))
            )
            merged_df = target_df.join(upsert_keys_df, "post_id", "left_anti").union(
                updates_df
            )
            return strip_reposted_handles(merged_df, as_of).select(target_df.columns)

        metrics = {
            "labelled": labelled_count,
            "waiting": backlog_count,
            "labelling_seconds": time.monotonic() - start_time,
        }
        commit_metadata = {
            "last_run": run_time.isoformat(),
            "inbox_batch": self.last_batch(self.inbox),
            "figures": metrics,
        }
        self.posts.patch(find_affected_files, upsert_posts, **commit_metadata)

    def _complete_last_run(self) -> None:
        run_time = _get_last_run_time(self.posts)
        metrics = self.posts.version().notes.get("figures")
        if _get_last_run_time(self.runs) < run_time:
            run_log_df = records_to_df(
                self.spark, [{"base_time": run_time, **metrics}], RUN_LOG_SCHEMA
            )
            self.runs.append(run_log_df, last_run=run_time.isoformat())
        if _get_last_run_time(self.rankings) < run_time:
            run_columns = {
                "base_time": time_literal(run_time),
                "backlog": F.lit(metrics["waiting"]),
            }
            ranking_df = rank_rising_tags(self.posts.read(), run_time).withColumns(
                run_columns
            )
            self.rankings.append(ranking_df, last_run=run_time.isoformat())


def _find_files_to_rewrite(
    posts_df: DataFrame, incoming_df: DataFrame, as_of: Column
) -> DataFrame:
    """Return, in one scan, the ``_file`` of each stored post that is ``resent``, is unlabelled or has a handle to strip.

    Only unlabelled posts carry their full row through the join, in the ``unlabelled`` struct.
    """
    unlabelled_struct = F.when(
        F.col("tags").isNull(), F.struct(*incoming_df.columns)
    ).alias("unlabelled")
    return (
        strip_reposted_handles(posts_df, as_of)
        .select("post_id", "_file", "removed", unlabelled_struct)
        .join(incoming_df.selectExpr("post_id", "true AS resent"), "post_id", "left")
        .where("resent OR unlabelled IS NOT NULL OR removed > 0")
        .selectExpr("_file", "resent IS NOT NULL AS resent", "unlabelled")
    )


def _get_last_run_time(table: VersionedTable) -> datetime:
    return datetime.fromisoformat(
        table.version().notes.get("last_run", datetime.min.isoformat())
    )
