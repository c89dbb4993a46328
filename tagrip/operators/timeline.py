"""Skew-tolerant lookups of previous values per key, without sorting a whole key in one task.

A window partitioned only by device would send a hot device's entire history to a single task.
Instead, each key's history is split into time slices. Each slice is summarised by a partial
aggregate, a window over the summaries gives each slice its initial state, and the window over
the events is limited to one slice. Both steps are bounded regardless of row count: a key has
at most one distinct event per microsecond, and one summary per slice.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import time_bucket_index
from tagrip.operators.merge import has_complete_key

SLICE_WIDTH = timedelta(minutes=1)

# The largest slices with more rows than this are deduplicated before the window shuffle.
CROWDED_SLICE = 20_000
MOST_CROWDED_SLICES = 10_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_previous_values(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_exprs: Mapping[str, Column] | None = None,
    ties: Sequence[str] = (),
    costly: bool = False,
) -> DataFrame:
    """Deduplicate events and add values carried forward from earlier events with the same key.

    Each entry in ``value_exprs`` adds a column with the last non-null value of its expression over the
    events strictly before the row. Also adds ``previous_at``, the previous event's timestamp;
    ``first_at`` and ``last_at``, the key's earliest and latest timestamps; and ``slice_no``.

    Keys and timestamps must not be null. Events with the same key and timestamp must be exact
    duplicates, unless they differ in the tie-breaker columns ``ties``, which then determine their order.

    The input is shuffled once and scanned several times. Set ``costly`` if it is expensive to compute,
    so that all scans reuse that shuffle; the input should then not be heavily duplicated.
    """
    fill_exprs = {"previous_at": F.col(time_col), **(value_exprs or {})}
    slice_keys = [*keys, "slice_no"]
    slice_no = time_bucket_index(F.col(time_col), SLICE_WIDTH)
    slice_window = (
        f"PARTITION BY {', '.join(slice_keys)} ORDER BY {', '.join([time_col, *ties])}"
    )

    def previous_non_null(name: str) -> str:
        return f"last({name}, true) OVER ({slice_window} {_PRECEDING_ROWS_FRAME})"

    if costly:
        # Spark only reuses an exchange across branches that need the same rows and columns from it.
        sliced_df = events_df.withColumn("slice_no", slice_no).where(
            has_complete_key(slice_keys)
        )
        sliced_df = (
            sliced_df.repartition(*slice_keys).distinct().withColumns(fill_exprs)
        )
        initial_state_df = _compute_slice_start_values(
            sliced_df, keys, time_col, list(fill_exprs)
        ).withColumnsRenamed({name: f"_{name}" for name in fill_exprs})
        window_exprs = (
            f"coalesce({previous_non_null(name)}, _{name}) AS {name}"
            for name in fill_exprs
        )
        joined_df = sliced_df.join(
            initial_state_df.hint("shuffle_hash"), slice_keys, "left"
        )
        return joined_df.selectExpr(
            *events_df.columns, *window_exprs, "first_at", "last_at", "slice_no"
        )

    # A slice's initial state row has a null timestamp, so it sorts first and supplies values from earlier slices.
    derived_columns = {"slice_no": slice_no, **fill_exprs}
    window_exprs = (
        f"{previous_non_null(name)} AS {name}"
        for name in (*fill_exprs, "first_at", "last_at")
    )
    is_duplicate = " AND ".join(
        f"{name} <=> lag({name}) OVER ({slice_window})" for name in (time_col, *ties)
    )
    return (
        deduplicate_skewed_slices(events_df, keys, time_col)
        .withColumns(derived_columns)
        .unionByName(
            _compute_slice_start_values(
                events_df.withColumns(derived_columns), keys, time_col, list(fill_exprs)
            ),
            allowMissingColumns=True,
        )
        .selectExpr(
            *events_df.columns, *window_exprs, "slice_no", f"{is_duplicate} AS _is_copy"
        )
        .where(f"{time_col} IS NOT NULL AND NOT _is_copy")
        .drop("_is_copy")
    )


def deduplicate_skewed_slices(
    events_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Deduplicate slices large enough to overload a task, and leave the rest unshuffled.

    Every distinct event is kept. A slice that is not deduplicated is either small or holds less than
    1 / MOST_CROWDED_SLICES of the rows. The same constant bounds the broadcast size.
    """
    sliced_df = events_df.withColumn(
        "slice_no", time_bucket_index(F.col(time_col), SLICE_WIDTH)
    )
    slice_keys = [*keys, "slice_no"]
    slice_counts_df = (
        sliced_df.groupBy(slice_keys).count().where(f"count > {CROWDED_SLICE}")
    )
    skewed_keys_df = F.broadcast(
        slice_counts_df.orderBy(F.desc("count"), *slice_keys)
        .limit(MOST_CROWDED_SLICES)
        .drop("count")
    )
    unskewed_df = sliced_df.join(skewed_keys_df, slice_keys, "left_anti")
    skewed_df = sliced_df.join(skewed_keys_df, slice_keys, "left_semi")
    return unskewed_df.union(skewed_df.distinct()).select(events_df.columns)


def _compute_slice_start_values(
    sliced_df: DataFrame, keys: Sequence[str], time_col: str, fill_columns: list[str]
) -> DataFrame:
    """Return one row per key and slice with the last non-null value of each of ``fill_columns`` before the slice."""
    summaries_df = sliced_df.groupBy(*keys, "slice_no").agg(
        F.expr(f"min({time_col}) AS first_at"),
        F.expr(f"max({time_col}) AS last_at"),
        *(
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, {time_col})) AS {name}")
            for name in fill_columns
        ),
    )
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY slice_no"
    return summaries_df.selectExpr(
        *keys,
        "slice_no",
        f"min(first_at) OVER ({key_window} {_ALL_ROWS_FRAME}) AS first_at",
        f"max(last_at) OVER ({key_window} {_ALL_ROWS_FRAME}) AS last_at",
        *(
            f"last({name}, true) OVER ({key_window} {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name in fill_columns
        ),
    )
