"""Compute row offsets as bucketed prefix sums, without sorting all rows of a key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_start_offsets(
    df: DataFrame,
    size_col: str,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over preceding rows with the same keys, ordered by (bucket_col, order_by).

    Each window partition holds one bucket's rows or one key's bucket totals. Keys and buckets must not be null.
    """
    bucket_totals_df = df.groupBy(*keys, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets_df = bucket_totals_df.select(
        *keys,
        bucket_col,
        _exclusive_running_sum(size_col, keys, [bucket_col]).alias("start")
    )
    offset_in_bucket = _exclusive_running_sum(size_col, [*keys, bucket_col], order_by)
    return df.join(bucket_offsets_df, [*keys, bucket_col]).withColumn(
        "start", F.col("start") + offset_in_bucket
    )


def _exclusive_running_sum(
    size_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(size_col).over(running_window) - F.col(size_col)
