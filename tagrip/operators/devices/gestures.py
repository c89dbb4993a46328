"""Gesture recognition from polled reads of a four-channel gesture sensor.

A gesture is a run of reads with odd ``gstatus``, ended by the next read. Each read is reduced
to a step (a vertical and a sideways delta), and a gesture's steps are accumulated in order. Work
is partitioned by time slice, so even a gesture that never ends is distributed across tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.batches import replace_columns
from tagrip.operators.devices.gesture_tally import (
    MIN_DRIFTING_STEPS,
    HOVER_SIGNS,
    SMALL_STEP_THRESHOLD,
    MIN_STILL_STEPS,
    SWIPE_THRESHOLD,
    SegmentOutcome,
    GestureState,
    enumerate_outcomes,
    apply_outcome,
)
from tagrip.operators.expand import repartition_by_keys
from tagrip.operators.timeline import with_previous_values
from tagrip.sources.scratch import materialise

CHANNELS = ("up_level", "down_level", "left_level", "right_level")

# A read is valid if it has 5 to 32 frames and at least one of them has all channels above 10.
MIN_FRAMES, MAX_FRAMES = 5, 32
DARK_THRESHOLD = 10

GESTURE_STATE_TYPE = """struct<vertical: bigint, sideways: bigint, still: bigint, drifting: bigint, hover: string,
    drifting_at_hover: bigint>"""


def extract_frames(reads: DataFrame) -> DataFrame:
    """Return one row per complete four-byte frame of each distinct read made during a gesture."""
    level_exprs = (
        f"ascii(decode(substr(fifo, 4 * frame_no + {position}, 1), 'ISO-8859-1')) AS {channel}"
        for position, channel in enumerate(CHANNELS, start=1)
    )
    return (
        reads.where("(gstatus & 1) = 1 AND length(fifo) >= 4")
        .select("device_id", "read_at", "fifo")
        .distinct()
        .withColumn(
            "frame_no", F.expr("explode(sequence(0, int(length(fifo) DIV 4) - 1))")
        )
        .selectExpr("device_id", "read_at", "frame_no", *level_exprs)
    )


def decode_gestures(reads: DataFrame) -> DataFrame:
    """Return one ``motion`` per completed gesture: up, down, left, right, near, far or none."""
    return classify_motions(tallies(steps(reads)))


def steps(reads: DataFrame) -> DataFrame:
    """Compute the change in each read's up-down and left-right ratios from its first to its last bright frame.

    Both deltas are null for an invalid read. ``tally`` is null; see ``open_gestures``.
    """
    # Latin-1 maps each byte to one character, so a regex can select frames without unpacking them.
    bright_pattern = rf"([^\x00-\x{DARK_THRESHOLD:02x}]{{4}})"
    is_valid = f"(gstatus & 1) = 1 AND length(fifo) DIV 4 BETWEEN {MIN_FRAMES} AND {MAX_FRAMES}"

    def ratio_sql(frame_col: str, position: int) -> str:
        level_a, level_b = (
            f"ascii(substr({frame_col}, {pos}, 1))" for pos in (position, position + 1)
        )
        return f"100 * ({level_a} - {level_b}) DIV nullif({level_a} + {level_b}, 0)"

    return (
        reads.withColumn(
            "block", F.expr(f"if({is_valid}, decode(fifo, 'ISO-8859-1'), NULL)")
        )
        .selectExpr(
            "*",
            f"regexp_extract(block, r'(?s)^(?:....)*?{bright_pattern}') AS first_bright",
            f"regexp_extract(block, r'(?s)^(?:....)*{bright_pattern}') AS last_bright",
        )
        .selectExpr(
            "device_id",
            "read_at",
            "(gstatus & 1) = 1 AS active",
            f"{ratio_sql('last_bright', 1)} - {ratio_sql('first_bright', 1)} AS vertical",
            f"{ratio_sql('last_bright', 3)} - {ratio_sql('first_bright', 3)} AS sideways",
            f"CAST(NULL AS {GESTURE_STATE_TYPE}) AS tally",
        )
    )


def tallies(read_steps: DataFrame) -> DataFrame:
    """Return one row per gesture with its accumulated state in ``tally``.

    The row is the read that ended the gesture, or its latest read if it is still ``active``.
    """
    segments = materialise(build_segments(read_steps), "gesture-pieces")
    is_single_segment = F.expr("is_first AND is_final")
    folded = _fold_segments(_with_outcomes(segments.where(~is_single_segment)))
    columns = ["device_id", "read_at", "active", "tally"]
    return (
        segments.where(is_single_segment).select(columns).union(folded.select(columns))
    )


def classify_motions(gestures: DataFrame) -> DataFrame:
    """Classify completed gestures. A hover takes precedence; a swipe uses its dominant axis, sideways on a tie."""
    motion_sql = f"""
        CASE WHEN drifting_at_hover >= {MIN_DRIFTING_STEPS} THEN hover
             WHEN greatest(abs(vertical), abs(sideways)) < {SWIPE_THRESHOLD} THEN 'none'
             WHEN abs(vertical) > abs(sideways) THEN if(vertical < 0, 'up', 'down')
             ELSE if(sideways < 0, 'left', 'right') END"""
    completed = gestures.where("NOT active").select("device_id", "read_at", "tally.*")
    return completed.selectExpr(
        "device_id", "read_at AS ended_at", f"{motion_sql} AS motion"
    )


def open_gestures(gestures: DataFrame) -> DataFrame:
    """Return each unfinished gesture as a single step, from which ``tallies`` resumes when more reads arrive."""
    return gestures.where("active").selectExpr(
        "*", "bigint(NULL) AS vertical", "bigint(NULL) AS sideways"
    )


def build_segments(read_steps: DataFrame) -> DataFrame:
    """Return one segment per gesture and time slice. A gesture is keyed by ``idle_at``, the preceding idle read.

    The first segment has its exact state, so a gesture within one slice never leaves the JVM. Later
    segments have only raw sums, which ignore swipe cancellation, and keep their ``moves``.
    """
    lagged = with_previous_values(
        read_steps,
        ["device_id"],
        "read_at",
        {"idle_at": F.expr("if(active, NULL, read_at)")},
    )
    sums_sql = ", ".join(
        f"coalesce(sum({axis}), 0)" for axis in ("vertical", "sideways")
    )
    return (
        lagged.withColumn("is_first", F.expr("previous_at <=> idle_at"))
        .where("active OR NOT is_first")
        .groupBy("device_id", "slice_no", "idle_at")
        .agg(
            F.expr("max(read_at) AS read_at"),
            F.expr("every(active) AS active"),
            F.expr("any(is_first) AS is_first"),
            F.expr("any(NOT active OR read_at = last_at) AS is_final"),
            F.expr(
                f"coalesce(first(tally, true), CAST((0, 0, 0, 0, NULL, 0) AS {GESTURE_STATE_TYPE})) AS resumed"
            ),
            F.expr(
                f"CAST(({sums_sql}, count_if(vertical = 0 AND sideways = 0), 0, NULL, 0) AS {GESTURE_STATE_TYPE}) AS sums"
            ),
            F.expr(
                "sort_array(collect_list(if(vertical IS NULL, NULL, (read_at, vertical, sideways)))) AS moves"
            ),
        )
        .withColumn(
            "tally",
            F.expr(
                f"if(is_first, aggregate(moves, resumed, {_advance_state_sql()}), sums)"
            ),
        )
        .withColumn(
            "moves",
            F.expr(
                "if(is_first, NULL, transform(moves, one -> array(one.vertical, one.sideways)))"
            ),
        )
        .drop("slice_no", "resumed", "sums")
    )


def _advance_state_sql() -> str:
    """Build a SQL lambda that applies one move to a gesture state, mirroring one step of ``gesture_tally.advance``."""
    vertical = "(so_far.vertical + move.vertical)"
    sideways = "(so_far.sideways + move.sideways)"
    moving_axes = "(int(move.vertical != 0) + int(move.sideways != 0))"
    is_small = (
        f"greatest(abs(move.vertical), abs(move.sideways)) < {SMALL_STEP_THRESHOLD}"
    )
    is_swipe = f"greatest(abs({vertical}), abs({sideways})) >= {SWIPE_THRESHOLD}"
    still = f"so_far.still + int({moving_axes} = 0)"
    drifting = f"so_far.drifting + int({moving_axes} > 0)"
    unchanged_hover = "so_far.hover, so_far.drifting_at_hover"
    hover = f"if({moving_axes} = 0, '{HOVER_SIGNS[0]}', '{HOVER_SIGNS[2]}')"
    cases = {
        f"NOT {is_small}": f"{vertical}, {sideways}, so_far.still, so_far.drifting, {unchanged_hover}",
        f"{is_swipe} AND {still} >= {MIN_STILL_STEPS}": f"0, 0, {still}, so_far.drifting, {unchanged_hover}",
        is_swipe: f"{vertical}, {sideways}, {still}, so_far.drifting, {unchanged_hover}",
        f"{still} >= {MIN_STILL_STEPS} AND {moving_axes} != 1": (
            f"{vertical}, {sideways}, {still}, {drifting}, {hover}, {drifting}"
        ),
        "true": f"{vertical}, {sideways}, {still}, {drifting}, {unchanged_hover}",
    }
    branches = " ".join(
        f"WHEN {condition} THEN CAST(({state}) AS {GESTURE_STATE_TYPE})"
        for condition, state in cases.items()
    )
    return f"(so_far, move) -> CASE {branches} END"


def _with_outcomes(segments: DataFrame) -> DataFrame:
    """Replace each segment's moves with the list of its possible ``outcomes``."""
    window_sql = "OVER (PARTITION BY device_id, idle_at ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prefix_sums = ", ".join(
        f"sum(tally.{field}) {window_sql}"
        for field in ("vertical", "sideways", "still")
    )
    keys = ["device_id", "read_at"]
    joined = repartition_by_keys(segments, *keys).join(
        segments.selectExpr(*keys, f"array({prefix_sums}) AS earlier"), keys
    )
    joined = joined.selectExpr(
        "*",
        f"CAST(NULL AS array<struct<at: array<bigint>, added: {GESTURE_STATE_TYPE}>>) AS outcomes",
    )

    def get_outcomes(segment: dict) -> list[SegmentOutcome]:
        if segment["is_first"]:
            return [SegmentOutcome(None, GestureState(**segment["tally"]))]
        return list(
            enumerate_outcomes(segment["moves"], GestureState(*segment["earlier"]))
        )

    def add_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield replace_columns(
                batch, outcomes=[get_outcomes(segment) for segment in batch.to_pylist()]
            )

    return joined.mapInArrow(add_outcomes, joined.schema).drop("moves", "earlier")


def _fold_segments(segments: DataFrame) -> DataFrame:
    """Fold each gesture's segment outcomes in order and return its final segment with the resulting state."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = GestureState()
        for batch in batches:
            states = []
            for is_first, outcomes in zip(
                batch["is_first"].tolist(), batch["outcomes"]
            ):
                candidates = (
                    SegmentOutcome(
                        item["at"].as_py(), GestureState(**item["added"].as_py())
                    )
                    for item in outcomes
                )
                states.append(
                    state := apply_outcome(
                        GestureState() if is_first else state, candidates
                    )
                )
            yield replace_columns(batch, tally=states).filter(batch["is_final"])

    ordered = segments.repartition("device_id", "idle_at").sortWithinPartitions(
        "device_id", "read_at"
    )
    return ordered.mapInArrow(fold_partition, segments.schema)
