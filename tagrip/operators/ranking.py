"""Global and per-group top-N selection. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagrip.operators.expand import input_split_group_id


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with the 1-based rank ``pos`` as the first column.

    A single task merges the top rows of all partitions, which suits post-shuffle input.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("pos"), "*")


def top_n_multilevel(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Like top_n, but scales to any number of input splits by merging each split's top rows in two stages."""
    candidates_df = top_n_per_group(
        df.withColumn("_splits", input_split_group_id(df)), ["_splits"], order_by, limit
    )
    return top_n(candidates_df.drop("_splits", "pos"), order_by, limit)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank ``pos``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", row_number).where(f"pos <= {limit:d}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_n_per_group(df, keys, order_by, 1).drop("pos")
