"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import tagrip
from tagrip.cli import build_parser, main
from tagrip.plans import devices_sql, loading_sql, trends_sql
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import read_table
from tests.helpers import assert_matches_sql


def test_query_accepts_parameters_as_options(spark, tables, tmp_path):
    data_dir = tables("awkward")
    base_time = "2024-11-12 01:00:00"
    main(
        [
            "trending_tags",
            data_dir,
            "--base-time",
            base_time,
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"),
        trends_sql.ten_day_ranking_sql("posts", base_time),
        data_dir,
    )


def test_rejects_malformed_base_time(spark, tables):
    with pytest.raises(ValueError):
        main(["tag_digest", tables("awkward"), "--base-time", "yesterday"])


def test_job_output_tables_can_be_read_back(spark, tables, tmp_path):
    data_dir = tables("awkward")
    store_dir = str(tmp_path)
    main(
        [
            "label",
            data_dir,
            store_dir,
            "--now",
            "2024-11-16 00:00:00",
            "--batch-size",
            "7",
            "--labeller",
            "rules",
        ]
    )
    main(["load_feed", data_dir, store_dir])
    main(
        [
            "follow",
            "hourly-totals",
            data_dir,
            f"{store_dir}/hours",
            "--every-minutes",
            "0",
        ]
    )

    def export_and_read(table):
        main(
            [
                "show_table",
                f"{store_dir}/{table}",
                "--output",
                f"{store_dir}/shown/{table}",
            ]
        )
        return spark.read.parquet(f"{store_dir}/shown/{table}")

    assert export_and_read("labelling/runs").first().labelled == 7
    assert_matches_sql(export_and_read("listings"), loading_sql.LISTINGS, data_dir)
    assert_matches_sql(
        export_and_read("hours/totals"), trends_sql.TAG_HOURLY_TOTALS, data_dir
    )


def test_stored_labels_can_be_ranked_on_demand_or_by_scheduled_job(
    spark, tables, tmp_path
):
    data_dir = tables("sf0.001")
    base_time = "2024-11-16 00:00:00"
    main(["label_within_rules", data_dir, f"{tmp_path}/store"])
    main(
        [
            "show_table",
            f"{tmp_path}/store/posts",
            "--output",
            f"{tmp_path}/posts.parquet",
        ]
    )
    main(
        [
            "rank",
            f"{tmp_path}/store",
            "--base-time",
            base_time,
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"),
        trends_sql.ten_day_ranking_sql("posts", base_time),
        tmp_path,
    )

    main(
        [
            "label_and_rank",
            data_dir,
            f"{tmp_path}/service",
            "--every-minutes",
            "0",
            "--labeller",
            "rules",
        ]
    )
    (run,) = VersionedTable(spark, f"{tmp_path}/service/runs").read().collect()
    assert (run.labelled, run.waiting) == (
        read_table(spark, data_dir, "posts").where("tags IS NULL").count(),
        0,
    )


def test_replays_device_log(spark, tables, tmp_path):
    main(
        [
            "replay",
            "light",
            tables("sf0.001"),
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/events",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/events"),
        devices_sql.LIVE_SIGNAL_CHANGES,
        tables("sf0.001"),
    )


def test_runs_parameterised_sql(spark, tables, capsys):
    statement = "SELECT count(*) AS n FROM posts WHERE post_id < :id"
    main(["sql", tables("awkward"), statement, "--parameters", '{"id": 123}'])
    assert "|123|" in capsys.readouterr().out


def test_help_describes_every_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text
        for name in ("follow", "report_attrition", "gesture_decode", "nearest_poses")
    )


def test_tasks_run_without_package_installed_on_workers(tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tagrip.__file__).parents[1])!r})
from tagrip.cli import main
for query in "arm_dataset_build seven_joint_inverse_kinematics gesture_decode sample_throttle arm_model_train".split():
    main([query, {tables("sf0.001")!r}, "--master", "local[2]"])
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=900
    )
