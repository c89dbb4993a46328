"""Test helpers for comparing results and running reference SQL on a data directory with DuckDB."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual_df.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance of 1e-8."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def read_complete_poses(
    data_dir: str, joints: int, tracked: bool = True
) -> pd.DataFrame:
    """Read one arm's poses that have a finite angle for every joint, sorted by pose_id.

    If ``tracked`` is set, also require a finite position.
    """
    poses = (
        pd.read_parquet(f"{data_dir}/arm_poses.parquet")
        .query(f"joints == {joints}")
        .set_index("pose_id")
    )
    has_all_angles = poses["angles"].map(
        lambda angles: angles is not None
        and len(angles) == joints
        and np.isfinite(angles).all()
    )
    has_position = np.isfinite(poses[["x", "y", "z"]]).all(axis=1)
    return poses[
        has_all_angles & has_position if tracked else has_all_angles
    ].sort_index()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter[str]]:
    """Collect the ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` metrics of the jobs run in the block.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else SPARK_TYPES[duckdb_type]
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding errors rarely affect the order."""
    exact_values = ["" if _contains_float(value) else repr(value) for value in row]
    return exact_values, [
        _format_rounded(value) for value in row if _contains_float(value)
    ]


def _contains_float(value: object) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(isinstance(entry, float) for entry in value)
    )


def _format_rounded(value: object) -> str:
    return (
        f"{value + 0.0:.5e}"
        if isinstance(value, float)
        else str([_format_rounded(entry) for entry in value or []])
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
