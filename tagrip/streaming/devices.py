"""Streaming event detection over device logs, in event-time order rather than arrival order.

Rows are buffered until no earlier row can still arrive. They then pass through the same operators
as in batch mode, together with a few older rows per device that carry its state.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.clock import time_literal
from tagrip.operators.devices import gestures, gripper, light, proximity
from tagrip.operators.ranking import first_per_group, top_n_per_group
from tagrip.sources.scratch import materialise
from tagrip.sources.stored_table import VersionedTable, Transform
from tagrip.sources.tables import FILES_PER_BATCH, stream_in_order
from tagrip.streaming.standing_job import MAX_DELAY, StreamingJob


@dataclass(frozen=True)
class EventDetector:
    """Defines how to detect one type of event in a device log.

    ``recast`` converts the log's ``columns`` into the input rows for ``find``. ``report`` converts the
    resulting detections into events with ``known_at``, the timestamp of the row that finalises each one.
    ``remember`` selects the per-device state that later detections depend on, from either the input
    rows or the detections.
    """

    time: str
    columns: tuple[str, ...]
    find: Transform
    report: Transform
    remember: Transform
    remembers_findings: bool = False
    recast: Transform = lambda df: df.drop("received_at")


class OutOfOrderBatchError(RuntimeError):
    """Raised when a batch contains on-time rows whose event time is before the committed watermark."""


class DeviceEventJob(StreamingJob):
    """Appends a detector's events to ``events`` as soon as they are final.

    Only rows received more than ``max_delay`` after their event time are dropped, and these are counted.
    Live batches must arrive in ``received_at`` order, though rows within a batch may be unordered. An
    out-of-order batch fails the job with OutOfOrderBatchError. For files in any other order, use ``replay``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detector: EventDetector,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(spark, folder)
        self.detector = detector
        self.max_delay = max_delay
        self.events = VersionedTable(spark, f"{self.folder}/events")
        self.held = VersionedTable(spark, f"{self.folder}/held")

    def late_rows(self) -> int:
        """Return the number of rows dropped as late."""
        return self.held.version().notes.get("late_rows", 0)

    def settled_before(self) -> datetime:
        """Return the watermark: the event time before which all rows have been processed."""
        return datetime.fromisoformat(
            self.held.version().notes.get("settled_before", datetime.min.isoformat())
        )

    def final_events(self) -> DataFrame:
        """Return the committed events plus those from buffered rows, assuming the stream has ended."""
        pending_events = self._new_events(self.detector.find(self.held.read()))
        return (
            self.events.read().unionByName(pending_events)
            if self.events.exists()
            else pending_events
        )

    def replay(self, log_df: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> Self:
        """Process a complete log in arrival order, in bounded batches. Call again to resume after an interruption."""
        return self.catch_up(
            stream_in_order(
                self.prepare(log_df),
                "received_at",
                f"{self.folder}/log",
                files_per_batch,
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        log_df = stream_df.select(
            "device_id", self.detector.time, "received_at", *self.detector.columns
        )
        self.held.create(self.detector.recast(log_df).schema)
        return log_df

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lacks(self.held, batch_id):
            return
        event_time = F.col(self.detector.time)
        watermark = self.settled_before()
        late_cutoff = F.col("received_at") - F.lit(self.max_delay)
        is_late = event_time < late_cutoff
        out_of_order_agg = F.count_if(~is_late & (event_time < time_literal(watermark)))
        late_count, out_of_order_count, max_cutoff = batch_df.agg(
            F.count_if(is_late), out_of_order_agg, F.max(late_cutoff)
        ).first()
        if out_of_order_count:
            raise OutOfOrderBatchError(
                f"batch {batch_id} has {out_of_order_count} on-time rows before {watermark}; replay the log"
            )
        new_watermark = max(watermark, max_cutoff or watermark)

        buffered_df = self.held.read().unionByName(
            self.detector.recast(batch_df.where(~is_late))
        )
        ready_df = buffered_df.where(event_time < time_literal(new_watermark))
        history_df = ready_df
        detections_df = self.detector.find(ready_df)
        if self.detector.remembers_findings:
            history_df = detections_df = materialise(detections_df, "findings")

        events_df = self._new_events(detections_df)
        if self.lacks(self.events.create(events_df.schema), batch_id):
            self.events.append(events_df, **self.receipt(self.events, batch_id))
        state_df = self.detector.remember(history_df).to(
            buffered_df.schema.toNullable()
        )
        self.held.rewrite(
            lambda _: state_df.unionByName(
                buffered_df.where(event_time >= time_literal(new_watermark))
            ),
            settled_before=new_watermark.isoformat(),
            late_rows=self.late_rows() + late_count,
            **self.receipt(self.held, batch_id),
        )

    def _new_events(self, detections_df: DataFrame) -> DataFrame:
        events_df = self.detector.report(detections_df)
        return events_df.where(
            F.col("known_at") >= time_literal(self.settled_before())
        ).drop("known_at")


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    return first_per_group(samples, ["device_id"], [F.desc("sampled_at")])


def _get_state_carryover(samples: DataFrame) -> DataFrame:
    """Return each device's first sample, last sample, and last sample with an active input."""
    sample_expr = "struct(sampled_at, in_a, in_b)"
    carryover_expr = f"array(min({sample_expr}), max({sample_expr}), max({sample_expr}) FILTER (WHERE in_a OR in_b))"
    carryover_df = samples.groupBy("device_id").agg(
        F.expr(f"array_distinct(array_compact({carryover_expr})) AS picks")
    )
    return carryover_df.selectExpr("device_id", "inline(picks)")


THROTTLED_SAMPLES = EventDetector(
    time="sampled_at",
    columns=("clear_light",),
    find=gripper.throttled_samples,
    report=lambda accepted: accepted.drop("gap_us").selectExpr(
        "*", "sampled_at AS known_at"
    ),
    remember=_get_latest_samples,
    remembers_findings=True,
)

SIGNAL_CHANGES = EventDetector(
    time="sampled_at",
    columns=("clear_light",),
    find=light.signal_changes,
    report=lambda changes: changes.selectExpr("*", "changed_at AS known_at"),
    remember=lambda samples: _get_latest_samples(
        samples.where(light.threshold_level().isNotNull())
    ),
)

PROXIMITY_ALERTS = EventDetector(
    time="sampled_at",
    columns=("proximity",),
    find=proximity.raised_alerts,
    report=lambda alerts: alerts.selectExpr("*", "raised_at AS known_at"),
    remember=lambda samples: top_n_per_group(
        samples.distinct(), ["device_id"], [F.desc("sampled_at")], 2
    ),
)

GRIPPER_STATES = EventDetector(
    time="sampled_at",
    columns=("in_a", "in_b"),
    find=gripper.state_changes,
    report=lambda changes: changes,
    remember=_get_state_carryover,
)

GESTURES = EventDetector(
    time="read_at",
    columns=("gstatus", "fifo"),
    recast=gestures.steps,
    find=gestures.tallies,
    report=lambda totals: gestures.classify_motions(totals).selectExpr(
        "*", "ended_at AS known_at"
    ),
    remember=gestures.open_gestures,
    remembers_findings=True,
)
