"""Test versioned tables, leases, CSV I/O, model persistence and scratch storage."""

import os
import time
from dataclasses import dataclass
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.arms.linear import LinearMap
from tagrip.operators.arms.network import Network
from tagrip.sources.csv_files import read_csv, write_csv
from tagrip.sources.journal import RecordExistsError, Journal
from tagrip.sources.lease import LeaseHeldError, lease
from tagrip.sources.model_files import load_model, save_model
from tagrip.sources.scratch import materialise_summary, new_scratch_path
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import read_table, run_sql, stream_table
from tests.helpers import assert_same_rows


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with ids 0 to 8 in three files, under a path that needs escaping."""
    return VersionedTable(spark, str(tmp_path / "a table [1]")).create_from(
        spark.range(9, numPartitions=3)
    )


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="halfway"):
        table.rewrite(
            lambda df: df.selectExpr("if(id = 7, raise_error('halfway'), -id) AS id"),
            note="lost",
        )
    assert (ids(table.read()), table.version().notes) == (list(range(9)), {})
    table.rewrite(lambda df: df.where("id < 2"), note="kept")
    assert (ids(table.read()), table.version().notes) == ([0, 1], {"note": "kept"})


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def transform_with_concurrent_append(df):
        table.append(spark.range(9, 10))
        return df.limit(0)

    with pytest.raises(RecordExistsError):
        table.rewrite(transform_with_concurrent_append)
    assert ids(table.read()) == list(range(10))


def test_patch_rewrites_only_affected_files(table):
    original_df = table.read()
    written_df = table.patch(
        lambda df: df.where("id = 4"),
        lambda df: df.selectExpr("if(id = 4, 40, id) AS id", "1 AS flag"),
    )
    assert_same_rows(written_df, [(3, 1), (40, 1), (5, 1)])
    assert_same_rows(table.read(), [(value,) for value in (0, 1, 2, 3, 40, 5, 6, 7, 8)])
    assert len(set(original_df.inputFiles()) & set(table.read().inputFiles())) == 2
    assert ids(original_df) == list(range(9))


def test_repeated_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("tagrip.sources.stored_table.LOOSE_APPENDS", 3)
    for value in range(9, 16):
        assert ids(table.append(spark.range(value, value + 1))) == [value]
    assert (ids(table.read()), len(table.version().paths)) == (list(range(16)), 4)


def test_adopt_preserves_partition_columns_and_is_idempotent(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(4).selectExpr("id", "int(id % 2) AS half").write.partitionBy(
        "half"
    ).parquet(source_path)
    table = VersionedTable(spark, str(tmp_path / "table")).adopt(source_path)
    table.patch(lambda df: df.where("id = 3"), lambda df: df.where("id != 3"))
    assert_same_rows(table.adopt(source_path).read(), [(0, 0), (1, 1), (2, 0)])
    assert spark.read.parquet(source_path).count() == 4


def test_relative_path_is_stored_as_absolute_uri(spark, tmp_path):
    table = VersionedTable(spark, os.path.relpath(tmp_path)).create_from(spark.range(1))
    assert table.version().paths[0].startswith(f"file:{tmp_path}/data/")


def test_commit_log_finds_latest_record(spark, tmp_path):
    commit_log = Journal(spark, str(tmp_path))
    for version in range(1, 12):
        assert commit_log.latest() == version - 1
        commit_log.add(version, {"text": f"é{version}"})
    assert commit_log.read(11) == {"text": "é11"}


def test_lease_is_renewed_while_held_and_released_on_error(spark, tmp_path):
    lease_dir = str(tmp_path)
    ttl = timedelta(seconds=2)
    with pytest.raises(ZeroDivisionError), lease(spark, lease_dir, ttl):
        time.sleep(2.5)
        with pytest.raises(LeaseHeldError), lease(spark, lease_dir, ttl):
            pass
        raise ZeroDivisionError
    with lease(spark, lease_dir, ttl):
        pass


def test_stale_lease_expires(spark, tmp_path):
    commit_log = Journal(spark, str(tmp_path))
    commit_log.add(1, {"holder": "a process that was killed"})
    with pytest.raises(LeaseHeldError, match="killed"), lease(spark, str(tmp_path)):
        pass
    commit_log.stamp(1, time.time() - 61)
    with lease(spark, str(tmp_path)):
        pass


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ["", *"a \"',\n\r\t\\#\x00\ufeff🚀"]
    texts = {a + b + c for a in characters for b in characters for c in characters}
    df = spark.createDataFrame(
        [(text, [text, None], text) for text in texts],
        "a string, b array<string>, c string",
    )
    write_csv(df, str(tmp_path / "csv"))
    expected = [(text or None, [text, None], text or None) for text in texts]
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), expected)


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "staff.csv").write_bytes(
        "\ufeffOver18,DailyRate,MonthlyIncome\r\n1,2.5,300\r\n,,\r\n".encode()
    )
    df = read_csv(spark, str(tmp_path), "monthly_income bigint, over18 string, age int")
    assert df.dtypes == [
        ("over18", "string"),
        ("DailyRate", "double"),
        ("monthly_income", "bigint"),
    ]
    assert_same_rows(df, [("1", 2.5, 300), (None, None, None)])


@pytest.mark.parametrize("second_file", ["b,a\n1,2\n", "a,b\n1,many\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, second_file):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_latest_saved_model_reloads_exactly(spark, tmp_path):
    for scale in (1, 1 / 3):
        save_model(
            spark, LinearMap(scale * np.eye(2), np.array([1e-300, -0.1])), str(tmp_path)
        )
    reloaded = load_model(spark, LinearMap, str(tmp_path))
    assert reloaded.weights.tolist() == [
        [1 / 3, 0],
        [0, 1 / 3],
    ] and reloaded.intercepts.tolist() == [1e-300, -0.1]
    with pytest.raises(ValueError, match="LinearMap"):
        load_model(spark, Network, str(tmp_path))


def test_model_round_trip_supports_dataframes_and_nested_models(spark, tmp_path):
    @dataclass
    class Composite:
        inner: LinearMap
        rows: DataFrame
        names: dict[int, tuple[str, ...]]

    model = Composite(
        LinearMap(np.eye(1), np.ones(1)), spark.range(3), {1: ("é", "b"), 2: ()}
    )
    save_model(spark, model, str(tmp_path))
    reloaded = load_model(spark, Composite, str(tmp_path))
    assert reloaded.inner.weights.tolist() == [[1]] and reloaded.names == {
        1: ("é", "b"),
        2: (),
    }
    assert_same_rows(reloaded.rows, [(0,), (1,), (2,)])


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_local_session_without_checkpoint_dir_gets_default_scratch_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    first_path, second_path = (
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
        for _ in range(2)
    )
    assert (
        first_path != second_path
        and os.path.dirname(first_path)
        == os.path.dirname(second_path)
        == checkpoint_dirs[1]
    )


@pytest.mark.parametrize(("few", "written"), [(10, False), (9, True)])
def test_summary_is_written_only_above_row_threshold(spark, few, written):
    summary_df = materialise_summary(spark.range(10), "summary", few)
    assert (ids(summary_df), bool(summary_df.inputFiles())) == (
        list(range(10)),
        written,
    )


@pytest.mark.parametrize("open_table", [read_table, stream_table])
def test_missing_table_raises(spark, tmp_path, open_table):
    with pytest.raises(AnalysisException):
        open_table(spark, str(tmp_path), "posts")


@pytest.mark.parametrize("author", ["ann", "ann' OR 'a' = 'a"])
def test_sql_parameters_are_bound_as_literals(spark, tables, author):
    result_df = run_sql(
        spark,
        tables("awkward"),
        "SELECT * FROM posts WHERE author = :name",
        ["posts"],
        {"name": author},
    )
    assert (
        result_df.count()
        == read_table(spark, tables("awkward"), "posts")
        .where(F.col("author") == author)
        .count()
    )


def test_sql_binds_positional_parameters_and_rejects_unresolved_names(spark, tables):
    special_values = ["\\", "a\\'b", "${env:HOME}", ":name", "?"]
    assert (
        list(
            run_sql(
                spark, tables("awkward"), "SELECT ?, ?, ?, ?, ?", [], special_values
            ).first()
        )
        == special_values
    )
    for statement in ("SELECT :unbound", "SELECT nothing FROM posts"):
        with pytest.raises(AnalysisException):
            run_sql(spark, tables("awkward"), statement, ["posts"], {"other": 1})
