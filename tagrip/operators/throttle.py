"""Rate limiting per key: accept an event once a minimum gap has passed since the last accepted one.

Each decision depends on the previous one, but a hot key can still be split across tasks. Earlier
events only determine which of a time slice's first few events is accepted first. Each slice
therefore precomputes its last accepted event for every candidate start. These outcomes are chained
across slices to find the actual starts, and each slice is then scanned from its actual start.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import (
    MICROSECOND,
    interval_micros,
    time_bucket_index,
    time_literal,
)
from tagrip.operators.batches import (
    find_group_starts,
    rebatch_by_group,
    replace_columns,
)
from tagrip.operators.timeline import SLICE_WIDTH

# Timestamps are microseconds since year 1. These sentinel values are outside the valid range.
_LONG_AGO = -(2**61)
_FAR_AHEAD = 2**61
_NEVER = -(2**62)


def throttle(
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    min_gap: timedelta,
    eligible: Column | None = None,
) -> DataFrame:
    """Add an ``accepted`` flag and ``gap_us``, the time since the previous accepted event.

    A gap of exactly ``min_gap`` is accepted. Events that are rejected or not ``eligible`` do not reset
    the timer. ``gap_us`` is null for rejected events and for a key's first accepted event. ``key_col``
    must be an integer column, and keys and timestamps must not be null. Among duplicates of an event,
    at most one is accepted.

    Events from with_previous_values that still have ``slice_no`` are not reshuffled, unless ``min_gap``
    requires wider slices.
    """
    if min_gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    gap_us = min_gap // MICROSECOND
    slice_keys = [key_col, "_slice"]

    event_time_us = interval_micros(F.col(time_col) - time_literal(datetime.min))
    start_us = (
        event_time_us
        if eligible is None
        else F.when(eligible, event_time_us).otherwise(_NEVER)
    )
    slice_width = max(SLICE_WIDTH, 100 * min_gap)
    can_reuse_slices = "slice_no" in events_df.columns and slice_width == SLICE_WIDTH
    slice_no = (
        F.col("slice_no")
        if can_reuse_slices
        else time_bucket_index(F.col(time_col), slice_width)
    )
    sliced_df = events_df.withColumns(
        {"_slice": slice_no, "_start": start_us}
    ).repartition(*slice_keys)

    outcomes_df = _compute_slice_outcomes(sliced_df, slice_keys, gap_us).withColumn(
        "_before", F.lit(_LONG_AGO)
    )
    chained_df = _select_spans_greedily(
        outcomes_df.repartition(key_col), [key_col], "_end", gap_us
    )
    initial_state_df = chained_df.where("_before IS NOT NULL").select(
        *slice_keys, "_before"
    )

    # A slice skipped during chaining has no initial state, so all of its events are rejected.
    throttled_df = _select_spans_greedily(
        sliced_df.join(initial_state_df.hint("shuffle_hash"), slice_keys, "left"),
        slice_keys,
        "_start",
        gap_us,
    )
    return throttled_df.selectExpr(
        *events_df.columns,
        "_before IS NOT NULL AS accepted",
        f"_start - nullif(_before, {_LONG_AGO}) AS gap_us",
    )


def _compute_slice_outcomes(
    sliced_df: DataFrame, group_keys: Sequence[str], gap_us: int
) -> DataFrame:
    """Return each slice's possible last accepted timestamps (``_end``), each with the latest start leading to it."""

    def compute_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, group_keys):
            starts = batch["_start"].to_numpy()
            batch = batch.select([*group_keys, "_start"]).filter(starts != _NEVER)
            starts = starts[starts != _NEVER]
            group_starts, group_stops = _find_group_bounds(batch, group_keys)
            next_idx = _bisect_ranges(
                starts, starts + gap_us, np.arange(len(starts)), group_stops
            )

            # Each row points to the next event accepted after it; pointer jumping finds the end of each chain.
            last_idx = np.where(
                next_idx < group_stops, next_idx, np.arange(len(starts))
            )
            while not np.array_equal(last_idx, jumped_idx := last_idx[last_idx]):
                last_idx = jumped_idx

            # Candidate starts are the events within one gap of the slice's first event, plus the next event.
            candidate_idx = np.flatnonzero(
                np.arange(len(starts)) <= next_idx[group_starts]
            )
            candidate_idx = candidate_idx[
                np.diff(last_idx[candidate_idx], append=-1) != 0
            ]
            yield batch.take(candidate_idx).append_column(
                "_end", pa.array(starts[last_idx[candidate_idx]])
            )

    schema = sliced_df.selectExpr(*group_keys, "_start", "_start AS _end").schema
    return sliced_df.sortWithinPartitions(*group_keys, "_start").mapInArrow(
        compute_outcomes, schema
    )


def _select_spans_greedily(
    spans_df: DataFrame, group_keys: Sequence[str], end_col: str, gap_us: int
) -> DataFrame:
    """Within each group, select every span that starts at least ``gap_us`` after the last selected span ends.

    Each group must be in a single partition. On input, ``_before`` is the end time of the last span before
    the group. On output, it is the end time of the previous selected span, or null for unselected spans.
    """

    def select_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_selected: dict[str, int] = {}
        for batch in filter(len, batches):
            starts = batch["_start"].to_numpy()
            ends = batch[end_col].to_numpy()
            group_starts, group_stops = _find_group_bounds(batch, group_keys)
            next_idx = _bisect_ranges(
                starts, ends + gap_us, np.arange(len(starts)), group_stops
            )

            group_starts = np.unique(group_starts)
            last_ends = batch["_before"].fill_null(_FAR_AHEAD).to_numpy()[group_starts]
            group_stops = group_stops[group_starts]
            if all(
                last_selected.get(name) == batch[name][0].as_py() for name in group_keys
            ):
                last_ends[0] = last_selected[end_col]

            # Advance one cursor per group from each selected span to the next.
            cursors = _bisect_ranges(
                starts, last_ends + gap_us, group_starts, group_stops
            )
            prev_ends = np.full(len(starts), _NEVER)
            while (is_active := cursors < group_stops).any():
                cursors = cursors[is_active]
                group_stops = group_stops[is_active]
                prev_ends[cursors] = last_ends[is_active]
                last_ends = ends[cursors]
                cursors = next_idx[cursors]
            if len(selected_idx := np.flatnonzero(prev_ends != _NEVER)):
                last_selected = {
                    name: batch[name][selected_idx[-1]].as_py()
                    for name in (*group_keys, end_col)
                }
            yield replace_columns(
                batch, _before=pa.array(prev_ends, mask=prev_ends == _NEVER)
            )

    return spans_df.sortWithinPartitions(*group_keys, "_start").mapInArrow(
        select_spans, spans_df.schema.toNullable()
    )


def _find_group_bounds(
    batch: pa.RecordBatch, group_keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) index of each row's group."""
    boundaries = np.append(find_group_starts(batch, group_keys), batch.num_rows)
    return np.repeat(boundaries[:-1], np.diff(boundaries)), np.repeat(
        boundaries[1:], np.diff(boundaries)
    )


def _bisect_ranges(
    values: np.ndarray, targets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the first index with a value at or above the target in each sorted range, by vectorised binary search."""
    while (is_active := low < high).any():
        middle = (low + high) // 2
        below_target = values[np.minimum(middle, len(values) - 1)] < targets
        low = np.where(is_active & below_target, middle + 1, low)
        high = np.where(below_target, high, middle)
    return low
