"""Helpers for the few steps that run NumPy over Arrow batches inside tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial results that a single task or the driver has to merge.
MERGE_FAN_IN = 64


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a batch sorted by integer or timestamp keys."""
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        for values in map(
            np.asarray, (batch[key].cast(pa.int64()).fill_null(0), batch[key].is_null())
        ):
            is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches so that no group spans two batches. Small groups can still share a batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if buffer and any(buffer[-1][key][-1] != batch[key][-1] for key in keys):
            last_group_start = find_group_starts(batch, keys)[-1]
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def replace_columns(
    batch: pa.RecordBatch, **columns: Sequence | pa.Array
) -> pa.RecordBatch:
    """Return the batch with the given columns' values replaced, preserving their types."""
    for name, values in columns.items():
        batch = batch.set_column(
            batch.schema.get_field_index(name), name, pa.array(values, batch[name].type)
        )
    return batch


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert non-null numeric columns to a matrix with one row per record."""
    return np.column_stack([column.to_numpy() for column in batch.columns])


def reduce_matrix(
    df: DataFrame,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray | None:
    """Reduce numeric rows to one small array in a single pass, or return None if there are no rows.

    Each task aggregates its batches into one partial result. These are combined by tree reduction,
    so that neither a task nor the driver receives more than about MERGE_FAN_IN of them.
    """

    def merge_and_serialise(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (first := next(partials, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge_fn, partials, first))]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            aggregate_fn(to_matrix(batch)) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            pickle.loads(payload)
            for batch in batches
            for payload in batch["summary"].to_pylist()
        )

    partials_df, num_partitions = (
        df.mapInArrow(aggregate_partition, "summary binary"),
        df.rdd.getNumPartitions(),
    )
    while num_partitions > MERGE_FAN_IN:
        num_partitions = -(-num_partitions // MERGE_FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partials, "summary binary"
        )
    partials = [pickle.loads(row.summary) for row in partials_df.collect()]
    return reduce(merge_fn, partials) if partials else None
