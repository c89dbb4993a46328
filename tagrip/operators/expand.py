"""Partitioning helpers for workloads that are much larger than their input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.session import get_target_parallelism

ROWS_PER_BLOCK = 100_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so Spark does not coalesce partitions by size."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def input_split_group_id(df: DataFrame) -> Column:
    """Assign input splits round-robin to a bounded number of groups, each of which can merge its splits' results."""
    return F.spark_partition_id() % get_target_parallelism(df.sparkSession)


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Rows are first exploded into blocks, which are then repartitioned across the cluster.
    """
    blocks = df.where(f"{count_col} > 0").withColumn(
        "_block", F.expr(f"explode(sequence(0L, {count_col} - 1, {block:d}L))")
    )
    indices = F.expr(
        f"explode(sequence(_block, least(_block + {block:d}, {count_col}) - 1))"
    )
    return (
        repartition_by_keys(blocks, "_block", count_col)
        .withColumn(index_col, indices)
        .drop("_block")
    )
