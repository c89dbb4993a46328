"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagrip.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with a DST transition in the data's range, and Arrow batches small enough to split groups.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that maps a scale factor, or the generated dataset 'awkward' or 'empty', to its directory."""
    generated_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(generated_dir / "awkward")
    write_edge_case_tables(generated_dir / "empty", empty=True)

    def get_data_dir(name: str) -> str:
        if (generated_dir / name).exists():
            return str(generated_dir / name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return str(Path(os.environ["TEST_DATA_DIR"], name))

    return get_data_dir
