"""Hourly mention totals, and a ten-day ranking refreshed from them without rescanning posts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import (
    HOUR,
    TimestampLike,
    time_bucket_start,
    time_literal,
    utc_now,
)
from tagrip.functions.text import has_marker
from tagrip.operators.joins import filter_by_batch_keys
from tagrip.operators.posts.trending import (
    compute_hourly_totals,
    rank_rising_tags_from_hourly,
)
from tagrip.streaming.standing_job import MAX_DELAY, StreamingJob

_TOTALS_KEY_COLUMNS = ["hour_start", "tag", "author"]


class HourlyTotalsJob(StreamingJob):
    """Maintains ``totals``: mention counts and summed offsets per tag, author and hour.

    A post ingested more than ``max_delay`` after it was posted is dropped and counted; None keeps all
    posts. Lateness is evaluated per post, so it is independent of micro-batch boundaries, and a
    future-dated post cannot cause others to be dropped as it would with a watermark.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta | None = MAX_DELAY
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.totals = self.own_table(
            "totals",
            "tag string, author string, hour_start timestamp_ntz, mentions bigint, offset_us bigint",
        )

    def late_rows(self) -> int:
        """Return the number of posts dropped as late."""
        return self.totals.version().notes.get("late_rows", 0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            F.lit(False)
            if self.max_delay is None
            else F.expr("ingested_at - posted_at") > F.lit(self.max_delay)
        )
        return stream_df.where("posted_at IS NOT NULL").select(
            "posted_at", "author", "tags", is_late.alias("late")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lacks(self.totals, batch_id):
            return
        on_time_df = batch_df.where("NOT late")
        late_count = self.late_rows() + (
            0 if self.max_delay is None else batch_df.where("late").count()
        )
        hours_df = on_time_df.select(
            time_bucket_start(F.col("posted_at"), HOUR).alias("hour_start")
        )
        self.totals.patch(
            lambda target_df: filter_by_batch_keys(target_df, hours_df, "hour_start"),
            lambda target_df: _merge_totals(
                target_df, compute_hourly_totals(on_time_df)
            ),
            late_rows=late_count,
            **self.receipt(self.totals, batch_id),
        )


class TrendRefresher(HourlyTotalsJob):
    """Maintains hourly totals and publishes ``ranking`` after each batch.

    The ranking is as of ``base_time``, or the start of the current UTC hour by default. Late posts are included.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base_time: TimestampLike | None = None
    ):
        super().__init__(spark, folder, max_delay=None)
        self.base_time = base_time
        self.ranking = self.own_table(
            "ranking",
            "pos int, tag string, score double, users bigint, base_time timestamp_ntz",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            super().prepare(stream_df).withColumn("tags", F.filter("tags", has_marker))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        super().handle(batch_df, batch_id)
        if self.lacks(self.ranking, batch_id):
            base_time = self.base_time or utc_now().replace(
                minute=0, second=0, microsecond=0
            )
            ranking_df = rank_rising_tags_from_hourly(self.totals.read(), base_time)
            ranking_df = ranking_df.withColumn("base_time", time_literal(base_time))
            self.ranking.rewrite(
                lambda _: ranking_df, **self.receipt(self.ranking, batch_id)
            )


def _merge_totals(target_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Sum the existing and new totals, clustering by hour so that completed hours end up in separate files."""
    if target_df.inputFiles():
        combined_df = target_df.unionByName(totals_df).repartitionByRange(
            *_TOTALS_KEY_COLUMNS
        )
        totals_df = combined_df.groupBy(*_TOTALS_KEY_COLUMNS).agg(
            F.expr("sum(mentions) AS mentions"), F.expr("sum(offset_us) AS offset_us")
        )
    return totals_df.sortWithinPartitions("hour_start")
