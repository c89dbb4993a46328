"""Test the physical plan properties needed to handle large and skewed data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagrip.operators.batches import reduce_matrix
from tagrip.operators.devices import gestures, gripper
from tagrip.operators.expand import replicate_rows
from tagrip.operators.joins import lookup_join
from tagrip.operators.ranking import top_n_multilevel
from tagrip.operators.timeline import deduplicate_skewed_slices
from tagrip.plans import (
    arms,
    devices,
    devices_sql,
    labelling,
    labelling_sql,
    staff,
    trends,
    trends_sql,
)
from tagrip.sources.tables import read_table
from tests.helpers import assert_matches_sql, settings

# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle in an executed query."""
    row_counts = {}
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_counts[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.nodeName() == "ReusedExchange":
            stack.append(node.child())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return row_counts.values()


def gesture_pieces(spark, data_dir):
    return gestures.build_segments(
        gestures.steps(read_table(spark, data_dir, "gesture_reads"))
    )


def test_ranking_pushes_down_time_filter_and_prunes_columns(spark, tables, explained):
    plan = explained(trends.trending_tags(spark, tables("awkward")))
    assert (
        "GreaterThanOrEqual(posted_at,2024-11-05T13:00), LessThan(posted_at,2024-11-15T13:00)"
        in plan
    )
    assert (
        "ReadSchema: struct<posted_at:timestamp_ntz,author:string,tags:array<string>>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and plan.count(") Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        labelling.rules_tagger,
        arms.refine_predictions,
        arms.pose_normalise,
        arms.pose_perturb,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, tables, explained, query
):
    assert not re.search(
        r"\) Exchange|Python|Pandas|Arrow", explained(query(spark, tables("awkward")))
    )


@pytest.mark.parametrize(
    "query",
    [
        devices.gripper_control_replay,
        devices.proximity_alerts_configured,
        devices.mode_mask_replay,
        gesture_pieces,
    ],
)
def test_device_windows_are_bounded_by_time_slices(spark, tables, explained, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        explained(query(spark, tables("awkward"))),
    )
    assert windows and all("slice_no" in window for window in windows)


@pytest.mark.parametrize(
    "query",
    [
        devices.gripper_control_replay,
        devices.light_level_changes,
        devices.proximity_alerts_configured,
    ],
)
def test_chained_transformations_do_not_add_scans(spark, tables, explained, query):
    result_df = query(spark, tables("awkward"))
    result_df.collect()
    final_plan = explained(result_df, "simple").partition("== Initial Plan ==")[0]
    assert len(re.findall("FileScan.*sampled_at", final_plan)) == 2


@pytest.mark.parametrize("crowded", [10**6, 50])
def test_control_replay_shuffles_samples_twice(spark, monkeypatch, crowded):
    monkeypatch.setattr("tagrip.operators.timeline.CROWDED_SLICE", crowded)
    samples_df = spark.range(30_000).selectExpr(
        "if(id < 300, -1, id % 20) AS device_id",
        "TIMESTAMP_NTZ '2024-11-01' + id * INTERVAL 61 MILLISECONDS AS sampled_at",
        "id % 7 = 0 AS in_a",
        "id % 3 = 0 AS in_b",
        "int(id % 200) AS clear_light",
    )
    replayed_df = gripper.replay_control_loop(samples_df)
    assert len(replayed_df.collect()) == 30_000
    assert (
        sum(row_count > 10_000 for row_count in get_shuffle_row_counts(replayed_df))
        == 2
    )


def test_gesture_segments_avoid_python_udfs(spark, tables, explained):
    assert not re.search(
        "Python|Pandas|Arrow", explained(gesture_pieces(spark, tables("awkward")))
    )


@pytest.mark.parametrize(
    "query",
    [labelling.label_backlog, staff.survey_preview, staff.survey_quartiles_approx],
)
def test_input_splits_are_partially_reduced_without_coalescing(
    spark, tables, explained, query
):
    plan = explained(query(spark, tables("awkward")), "simple")
    assert "Coalesce " not in plan and re.search(
        "Partial|partial_percentile_approx", plan
    )


def test_top_n_across_many_partitions(spark):
    df = spark.range(5000, numPartitions=40).selectExpr("id * 37 % 5000 AS value")
    assert top_n_multilevel(df, [F.desc("value")], 30).collect() == [
        (rank, 5000 - rank) for rank in range(1, 31)
    ]


def test_skewed_slices_are_deduplicated(spark):
    events_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS device", "TIMESTAMP_NTZ '2024-11-01' AS at"
    )
    assert deduplicate_skewed_slices(events_df, ["device"], "at").count() == 60_001


def test_unterminated_gesture_aggregates_to_one_row_per_minute(spark):
    reads_df = spark.range(6000).selectExpr(
        "1L AS device_id",
        "TIMESTAMP_NTZ '2024-11-01' + id * INTERVAL 30 MILLISECONDS AS read_at",
        "1 AS gstatus",
        "binary(repeat('d', 20)) AS fifo",
    )
    assert [
        row.tally.still
        for row in gestures.build_segments(gestures.steps(reads_df)).collect()
    ] == [2000] * 3


def test_lookup_join_splits_hot_key_across_tasks(spark, explained):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )
    with settings(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        result_df = lookup_join(
            df, df.groupBy("key").agg(F.avg("id").alias("mean")), ["key"]
        )
        result_df = result_df.groupBy("key").agg(F.expr("max(id - mean)"))
        assert len(result_df.collect()) == 500
        assert "skew=true" in explained(result_df)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (devices.gripper_control_replay, devices_sql.CONTROL_REPLAY),
        (devices.gesture_decode, devices_sql.GESTURES),
        (labelling.label_then_trend, labelling_sql.TRENDING_AFTER_LABELLING),
        (trends.tag_extractive_summary, trends_sql.TAG_EXTRACTIVE_SUMMARY),
    ],
    ids=["control", "gestures", "labels", "summaries"],
)
def test_results_match_sql_with_large_scale_settings(spark, tables, query, sql):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_matches_sql(query(spark, tables("awkward")), sql, tables("awkward"))


def test_refinement_codegen_stays_under_jit_method_size_limit(spark, tables, explained):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explained(arms.refine_predictions(spark, tables("awkward")), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000


def test_single_row_is_replicated_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.range(1).selectExpr("1001 AS times"), "times", "number", block=100
    )
    rows = replicated_df.select("number", F.spark_partition_id()).collect()
    assert (
        sorted(row[0] for row in rows) == list(range(1001))
        and len({row[1] for row in rows}) > 3
    )


def test_tree_reduce_merges_many_partial_sums(spark):
    assert reduce_matrix(spark.range(60, numPartitions=70), np.sum) == sum(range(60))
