"""Tests of schema conformance and merge strategies against a row-by-row reference implementation."""

import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tagrip.jobs import token_tables
from tagrip.jobs.loader import (
    Append,
    Batch,
    IgnoreConflicts,
    LoadTarget,
    UpdateOnly,
    Upsert,
    load,
    load_tables,
)
from tagrip.operators.conform import MissingColumnsError, conform_to_schema
from tagrip.plans import loading_sql
from tagrip.plans.loading import LOAD_TIME
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import read_table, table_path
from tests.helpers import assert_matches_sql, assert_same_rows

TABLE_SCHEMA = "k int, `k.2` string, kept int, latest int, known int"
KEYS = ["k", "k.2"]
LOAD_STRATEGIES = {
    "append": Append(),
    "ignore": IgnoreConflicts(KEYS),
    "update": UpdateOnly(KEYS, ["latest"]),
    "upsert": Upsert(KEYS, ["latest"], ["known"]),
    "strict": Upsert(KEYS, ["latest"], ["known"], reject_null_keys=True),
}


def load_row_by_row(existing_rows, batch_rows, strategy_name):
    table = [list(row) for row in existing_rows]
    counts = dict.fromkeys(["inserted", "updated", "ignored", "rejected"], 0)
    for row in batch_rows:
        matches = [
            target_row
            for target_row in table
            if None not in row[:2] and target_row[:2] == list(row[:2])
        ]
        if strategy_name == "strict" and None in row[:2]:
            counts["rejected"] += 1
        elif strategy_name == "append" or (strategy_name != "update" and not matches):
            counts["inserted"] += 1
            table.append(list(row))
        elif strategy_name == "ignore" or not matches:
            counts["ignored"] += 1
        else:
            counts["updated"] += 1
            for match in matches:
                match[3:] = row[3], (
                    match[4] if strategy_name == "update" or row[4] is None else row[4]
                )
    return table, (strategy_name, len(existing_rows), *counts.values(), len(table))


def test_load_strategies_match_row_by_row_reference(spark, tmp_path):
    rng = random.Random(5)
    existing_rows = [
        (0, "a", 1, 1, 1),
        (1, "a", None, None, None),
        (None, "a", 2, 2, 2),
        (None, "a", 2, 2, 2),
        (99, "b", 3, 3, 3),
    ]
    keys = [
        (rng.choice([None, *range(8)]), rng.choice(["a", "A", None])) for _ in range(90)
    ]
    batch_rows = [(*key, *rng.choices([None, 4, 5], k=3)) for key in keys]
    shuffled_rows = rng.sample(
        [(*row, position) for position, row in enumerate(batch_rows)], len(batch_rows)
    )
    targets = {
        name: LoadTarget(
            VersionedTable(spark, str(tmp_path / name)).create_from(
                spark.createDataFrame(existing_rows, TABLE_SCHEMA)
            ),
            strategy,
        )
        for name, strategy in LOAD_STRATEGIES.items()
    }
    report_df = load_tables(
        Batch(
            spark.createDataFrame(shuffled_rows, f"{TABLE_SCHEMA}, place int"), "place"
        ),
        targets,
    )
    assert_same_rows(
        report_df,
        [
            load_row_by_row(existing_rows, batch_rows, name)[1]
            for name in LOAD_STRATEGIES
        ],
    )
    for name, target in targets.items():
        assert_same_rows(
            target.table.read(), load_row_by_row(existing_rows, batch_rows, name)[0]
        )


def test_incremental_and_repeated_loads_match_full_load(spark, tables, tmp_path):
    data_dir = tables("awkward")
    store_dir = str(tmp_path)
    feed_df = read_table(spark, data_dir, "token_feed")
    for predicate in ("feed_id < 60", "feed_id >= 60", "feed_id >= 60"):
        token_tables.load_feed(
            feed_df.where(predicate),
            store_dir,
            table_path(data_dir, "tokens"),
            LOAD_TIME,
        )
    expected = {
        "tokens": loading_sql.TOKENS_AFTER_OVERWRITE,
        "snapshots": loading_sql.SNAPSHOTS,
        "listings": loading_sql.LISTINGS,
    }
    for name, sql in expected.items():
        assert_matches_sql(
            VersionedTable(spark, f"{store_dir}/{name}").read(), sql, data_dir
        )


def test_same_feed_with_later_load_time_is_treated_as_new_load(spark, tmp_path):
    target = LoadTarget(
        VersionedTable(spark, str(tmp_path)).create("id long, loaded_at timestamp_ntz"),
        Upsert(["id"], ["loaded_at"]),
    )
    feed_df = spark.range(3).selectExpr("id", "id AS place")
    reports = [
        load_tables(
            Batch(feed_df, "place", datetime(2024, 11, day)), {"t": target}
        ).first()
        for day in (16, 16, 17)
    ]
    assert [(report.inserted, report.updated) for report in reports] == [
        (3, 0),
        (3, 0),
        (0, 3),
    ]
    assert_same_rows(
        target.table.read(), [(key, datetime(2024, 11, 17)) for key in range(3)]
    )
    assert target.table.version().number == 3


@pytest.mark.parametrize(
    "rule", [Upsert(["id"], ["value"]), UpdateOnly(["id"], ["value"])]
)
def test_single_key_batch_rewrites_only_matching_file(spark, tmp_path, rule):
    initial_df = spark.range(40, numPartitions=4).selectExpr("id", "0 AS value")
    table = VersionedTable(spark, str(tmp_path)).create_from(initial_df)
    files_before = set(table.read().inputFiles())
    load(
        Batch(
            spark.range(25, 26).selectExpr("id", "1 AS value", "0 AS place"), "place"
        ),
        LoadTarget(table, rule),
    )
    assert (
        len(files_before & set(table.read().inputFiles())) == 3
        and table.untouched().count() == 30
    )
    assert_same_rows(table.read(), [(key, int(key == 25)) for key in range(40)])


def test_conform_to_schema_drops_adds_reorders_and_cleans_columns(spark):
    target_schema = StructType.fromDDL(
        "id bigint, tags array<string>, price double, rank int, note string, loaded_at timestamp_ntz"
    )
    batch_df = spark.createDataFrame(
        [(float("nan"), 1, "['a']", 5, 6)],
        "price double, ID int, tags string, rank int, extra int",
    )
    conformed_df = conform_to_schema(
        batch_df,
        target_schema,
        load_time=LOAD_TIME,
        retired=["rank"],
        pad=["rank", "note"],
    )
    assert conformed_df.schema.toNullable() == target_schema
    assert conformed_df.collect() == [
        (1, ["a"], None, None, None, datetime(2024, 11, 16))
    ]


def test_missing_column_is_reported_and_aborts_load(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).create("id bigint, ticker string")
    with pytest.raises(MissingColumnsError, match="ticker"):
        load(Batch(spark.range(3), "id"), LoadTarget(table))
    assert table.read().isEmpty()
