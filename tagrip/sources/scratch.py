"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagrip.session import is_local

log = logging.getLogger(__name__)

MAX_INLINE_ROWS = 5_000


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagrip-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", prefix, path)
    return path


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage. The result survives executor loss."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, prefix))


def materialise_summary(
    summary_df: DataFrame, prefix: str, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Eagerly compute a summary so that downstream queries reuse it and the planner knows its actual size.

    Results of up to ``max_inline_rows`` rows are inlined in the plan, so they can be broadcast without
    needlessly shuffling the other side of a join. Larger results are written to scratch storage.
    """
    arrow_table = summary_df.limit(max_inline_rows + 1).toArrow()
    if arrow_table.num_rows > max_inline_rows:
        return materialise(summary_df, prefix)
    return summary_df.sparkSession.createDataFrame(
        arrow_table, summary_df.schema
    ).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
