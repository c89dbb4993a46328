"""Streaming jobs that label posts and monitor the model's responses."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import interval_micros, time_bucket_start
from tagrip.operators.joins import filter_by_batch_keys
from tagrip.operators.posts.labellers import Labeller, label_posts
from tagrip.operators.posts.replies import with_failure_flag
from tagrip.operators.posts.reposts import strip_reposted_handles
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import materialise
from tagrip.sources.tables import SCHEMAS
from tagrip.streaming.standing_job import RUN_INTERVAL, StreamingJob

BATCH_LOG_SCHEMA = "batch_id bigint, posts bigint, retried bigint, labelled bigint, failed bigint, elapsed_seconds double"


class LabelService(StreamingJob):
    """Labels incoming posts, cleans reposts as of their ingestion time, and upserts them into ``posts``.

    A post that fails labelling is stored with null tags and its ``error``. Every trigger retries this
    backlog, even without new posts, and appends one record to ``runs``.
    """

    def __init__(self, spark: SparkSession, folder: str, labeller: Labeller):
        super().__init__(spark, folder)
        self.labeller = labeller
        self.posts = self.own_table(
            "posts", f"{SCHEMAS['posts']}, attempts int, error string"
        )
        self.runs = self.own_table("runs", BATCH_LOG_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add a heartbeat source whose rows are discarded, because Spark skips triggers that have no new input."""
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return stream_df.unionByName(
            heartbeat_df.where("value < 0").select(), allowMissingColumns=True
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if self.lacks(self.posts, batch_id):
            self._merge(batch_df, batch_id)
        if self.lacks(self.runs, batch_id):
            counts = self.posts.version().notes["counts"]
            record = {
                "batch_id": batch_id,
                **counts,
                "elapsed_seconds": time.monotonic() - start_time,
            }
            self.runs.append(
                records_to_df(self.spark, [record], BATCH_LOG_SCHEMA),
                **self.receipt(self.runs, batch_id),
            )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.selectExpr("*", "0 AS attempts", "string(NULL) AS error")
        backlog_df = (
            self.posts.read()
            .where("tags IS NULL")
            .join(batch_df.select("post_id"), "post_id", "left_anti")
        )
        pending_df = incoming_df.where("tags IS NULL").withColumn(
            "retried", F.lit(False)
        )
        pending_df = materialise(
            pending_df.unionByName(backlog_df.withColumn("retried", F.lit(True))),
            "backlog",
        )
        attempted_df = label_posts(
            pending_df.drop("error").withColumnRenamed("attempts", "earlier_attempts"),
            self.labeller,
        )
        attempted_df = materialise(
            attempted_df.withColumn("attempts", F.expr("attempts + earlier_attempts")),
            "tried-posts",
        )
        counts_df = attempted_df.selectExpr(
            "count_if(retried) AS retried",
            "count(tags) AS labelled",
            "count(error) AS failed",
        )

        # Write failed posts to separate files so that retrying them rewrites little other data.
        attempted_df = attempted_df.select(incoming_df.columns)
        updates_df = (
            incoming_df.union(attempted_df)
            .where("tags IS NOT NULL")
            .union(attempted_df.where("tags IS NULL"))
        )
        cleaned_df = strip_reposted_handles(updates_df, F.col("ingested_at")).select(
            updates_df.columns
        )
        upsert_keys_df = batch_df.select("post_id").union(
            attempted_df.select("post_id")
        )
        self.posts.patch(
            lambda target_df: filter_by_batch_keys(
                target_df, upsert_keys_df, "post_id"
            ),
            lambda target_df: target_df.join(
                upsert_keys_df, "post_id", "left_anti"
            ).unionByName(cleaned_df),
            counts={"posts": batch_df.count(), **counts_df.first().asDict()},
            **self.receipt(self.posts, batch_id),
        )


class ResponseMonitor(StreamingJob):
    """Maintains ``runs``: response, post and failure counts and elapsed time per five-minute tumbling window.

    Responses must be deduplicated however late a duplicate arrives, which rules out a watermark. Instead,
    a few columns of each response are stored in ``replies``, and only the windows affected by a batch
    are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.replies = self.own_table(
            "replies",
            "response_id bigint, post_id bigint, received_at timestamp_ntz, failed boolean, run_start timestamp_ntz",
        )
        self.runs = self.own_table(
            "runs",
            """run_start timestamp_ntz, replies bigint, post_count bigint, failed bigint, finished_at timestamp_ntz,
            elapsed_seconds double""",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_failure_flag(stream_df).withColumn(
            "run_start", time_bucket_start(F.col("received_at"), RUN_INTERVAL)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.lacks(self.replies, batch_id):
            batch_df = self.replies.append(
                batch_df, **self.receipt(self.replies, batch_id)
            )
        if self.lacks(self.runs, batch_id):
            windows_df = batch_df.select("run_start").distinct()
            metrics_df = _aggregate_run_metrics(
                filter_by_batch_keys(self.replies.read(), batch_df, "run_start")
            )
            self.runs.patch(
                lambda target_df: filter_by_batch_keys(
                    target_df, batch_df, "run_start"
                ),
                lambda target_df: target_df.join(
                    windows_df, "run_start", "left_anti"
                ).unionByName(metrics_df),
                **self.receipt(self.runs, batch_id),
            )


def _aggregate_run_metrics(responses_df: DataFrame) -> DataFrame:
    return (
        responses_df.distinct()
        .groupBy("run_start")
        .agg(
            F.expr("count(*) AS replies"),
            F.expr("count(DISTINCT post_id) AS post_count"),
            F.expr("count_if(failed) AS failed"),
            F.expr("max(received_at) AS finished_at"),
            (
                interval_micros(F.expr("max(received_at) - min(received_at)")) / 1e6
            ).alias("elapsed_seconds"),
        )
    )
