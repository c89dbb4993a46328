"""Check that streaming jobs produce the same results regardless of batching, restarts and replays."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tagrip.operators.posts.labellers import make_retrying_labeller, make_rules_labeller
from tagrip.plans import devices_sql, labelling_sql, loading_sql, trends_sql
from tagrip.plans.labelling import DAILY_RUN_TIMES, label_trend_stream
from tagrip.plans.trends import BACKFILL_END
from tagrip.sources.journal import Journal
from tagrip.sources.tables import read_table, stream_table, table_path
from tagrip.streaming import devices
from tagrip.streaming.label_trends import LabelTrendService
from tagrip.streaming.labelling import LabelService, ResponseMonitor
from tagrip.streaming.trends import HourlyTotalsJob, TrendRefresher
from tagrip.streaming.upserts import create_token_upserter
from tests.awkward_tables import (
    TEN_MINUTES,
    ONE_MICROSECOND,
    arrow_schema,
    generate_edge_case_rows,
    write_rows,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    settings,
    work_done,
)

NUM_BATCHES = 5


class StreamTestCase(NamedTuple):
    table: str
    arrival: str | None
    job: Callable
    result: Callable
    sql: str
    event_time: str | None = None


def make_device_case(detector, sql):
    return StreamTestCase(
        "gesture_reads" if detector is devices.GESTURES else "gripper_samples",
        "received_at",
        lambda spark, job_dir, _: devices.DeviceEventJob(spark, job_dir, detector),
        lambda job: job.final_events(),
        sql,
        detector.time,
    )


CASES = {
    "labels": StreamTestCase(
        "posts",
        None,
        lambda spark, job_dir, data_dir: LabelService(
            spark,
            job_dir,
            make_retrying_labeller(read_table(spark, data_dir, "label_responses")),
        ),
        lambda job: job.posts.read().select("post_id", "tags", "attempts"),
        labelling_sql.LABELLED_ON_ARRIVAL,
    ),
    "replies": StreamTestCase(
        "label_responses",
        None,
        lambda spark, job_dir, _: ResponseMonitor(spark, job_dir),
        lambda job: job.runs.read(),
        labelling_sql.LABEL_RUN_LOG,
    ),
    "hours": StreamTestCase(
        "posts",
        "ingested_at",
        lambda spark, job_dir, _: HourlyTotalsJob(spark, job_dir),
        lambda job: job.totals.read(),
        trends_sql.TAG_HOURLY_TOTALS,
        "posted_at",
    ),
    "trends": StreamTestCase(
        "posts",
        None,
        lambda spark, job_dir, _: TrendRefresher(spark, job_dir, BACKFILL_END),
        lambda job: job.ranking.read().drop("base_time"),
        trends_sql.TRENDING_AT_LAST_MIDNIGHT,
    ),
    "tokens": StreamTestCase(
        "token_feed",
        None,
        lambda spark, job_dir, data_dir: create_token_upserter(
            spark, job_dir, table_path(data_dir, "tokens")
        ),
        lambda job: job.table.read().drop(
            "token_name", "loaded_at", "first_feed_id", "category_feed_id"
        ),
        loading_sql.TOKENS_AFTER_STREAM,
    ),
    "throttle": make_device_case(
        devices.THROTTLED_SAMPLES, devices_sql.LIVE_THROTTLED_SAMPLES
    ),
    "light": make_device_case(devices.SIGNAL_CHANGES, devices_sql.LIVE_SIGNAL_CHANGES),
    "proximity": make_device_case(
        devices.PROXIMITY_ALERTS, devices_sql.LIVE_PROXIMITY_ALERTS
    ),
    "states": make_device_case(devices.GRIPPER_STATES, devices_sql.LIVE_STATE_CHANGES),
    "gestures": make_device_case(devices.GESTURES, devices_sql.LIVE_GESTURES),
}


def write_input_batch(input_dir, table, batch_id, rows):
    path = input_dir / f"{table}.parquet" / f"{batch_id}.parquet"
    write_rows(path, table, rows)
    os.utime(path, (1_700_000_000 + batch_id,) * 2)


def inject_crash_after_first_commit(batch_id, patch):
    """Crash after the batch is committed to one table, before the job's other tables and checkpoint are updated."""
    original_add = Journal.add

    def add_and_crash(commit_log, version, record):
        original_add(commit_log, version, record)
        if record["notes"].get("last batch") == batch_id:
            raise ConnectionError("the application was lost")

    patch.setattr(Journal, "add", add_and_crash)


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_results_are_unaffected_by_batching_and_crash_recovery(
    spark, tables, tmp_path, monkeypatch, case
):
    data_dir = tables("awkward")
    rows = generate_edge_case_rows()[case.table]
    if case.arrival:
        arrival_index = arrow_schema(case.table).get_field_index(case.arrival)
        rows.sort(key=lambda row: row[arrival_index])
    for batch_id in range(NUM_BATCHES):
        write_input_batch(
            tmp_path,
            case.table,
            batch_id,
            rows[
                batch_id
                * len(rows)
                // NUM_BATCHES : (batch_id + 1)
                * len(rows)
                // NUM_BATCHES
            ],
        )

    def run_job():
        stream = stream_table(spark, str(tmp_path), case.table, files_per_batch=1)
        return case.job(spark, f"{tmp_path}/job", data_dir).catch_up(stream)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="application was lost"
    ):
        inject_crash_after_first_commit(3, patch)
        run_job()
    job = run_job()

    assert_matches_sql(case.result(job), case.sql, data_dir)
    if case.event_time:
        late_count_sql = f"SELECT count(*) FROM {case.table} WHERE {case.arrival} > {case.event_time} + INTERVAL 10 MINUTE"
        assert [(job.late_rows(),)] == connect_duckdb(data_dir).sql(
            late_count_sql
        ).fetchall()
    if isinstance(job, LabelService):
        assert_same_rows(
            job.runs.read().select("batch_id", "posts"),
            [(batch_id, 180) for batch_id in range(NUM_BATCHES)],
        )


@pytest.mark.parametrize(
    "name", ["throttle", "light", "proximity", "states", "gestures"]
)
def test_device_state_is_preserved_across_any_batch_boundary(spark, tmp_path, name):
    """Give each device the same history, shifted so the first batch finalises one more row for each next device."""
    case, cutoff = CASES[name], datetime(2024, 11, 5)
    history = sorted(
        {
            row[1]: row for row in generate_edge_case_rows()[case.table] if row[0] == 0
        }.items()
    )[:150]
    rows = [
        (
            device_id,
            event_time + (cutoff - split_time),
            event_time + (cutoff - split_time) + TEN_MINUTES,
            *row[3:],
        )
        for device_id, (split_time, _) in enumerate(history)
        for event_time, row in history
    ]
    boundaries = [
        datetime.min,
        cutoff,
        cutoff + timedelta(milliseconds=120),
        datetime.max,
    ]
    for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        write_input_batch(
            tmp_path,
            case.table,
            batch_id,
            [row for row in rows if start <= row[1] <= end],
        )
    job = case.job(spark, f"{tmp_path}/job", None).catch_up(
        stream_table(spark, str(tmp_path), case.table, 1)
    )
    assert_matches_sql(job.final_events(), case.sql, tmp_path)
    assert job.held.read().count() <= 3 * len(history) + 1


def test_finalised_hours_are_not_rewritten(spark, tmp_path):
    job = HourlyTotalsJob(spark, f"{tmp_path}/job")
    file_sets = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for batch_id in range(3):
            event_times = {
                post_id: datetime(2024, 11, 5) + post_id * TEN_MINUTES
                for post_id in range(100 * batch_id, 100 * batch_id + 100)
            }
            posts = [
                (post_id, "", time, "ann", [f"#{post_id % 5}"], 0, 0, time)
                for post_id, time in event_times.items()
            ]
            write_input_batch(tmp_path, "posts", batch_id, posts)
            file_sets.append(
                set(
                    job.catch_up(stream_table(spark, str(tmp_path), "posts"))
                    .totals.read()
                    .inputFiles()
                )
            )
    assert (
        len(file_sets[1] - file_sets[0]) == 8 and len(file_sets[1] - file_sets[2]) == 1
    )
    assert job.totals.read().selectExpr("sum(mentions)").first()[0] == 300


def test_on_time_row_behind_watermark_fails_job(spark, tmp_path):
    noon = datetime(2024, 11, 5, 12)
    hour = timedelta(hours=1)
    for batch_id, event_times in enumerate([[noon, noon + hour], [noon - hour]]):
        write_input_batch(
            tmp_path,
            "gripper_samples",
            batch_id,
            [(1, time, time, None, None, 200, 0, 0, 0, 0) for time in event_times],
        )
    job = devices.DeviceEventJob(spark, f"{tmp_path}/job", devices.SIGNAL_CHANGES)
    with pytest.raises(StreamingQueryException, match="1 on-time rows before"):
        job.catch_up(stream_table(spark, str(tmp_path), "gripper_samples", 1))
    assert (job.events.read().collect(), job.late_rows()) == ([(1, noon, True)], 0)


@pytest.mark.parametrize("name", ["light", "gestures"])
def test_log_partitioned_by_device_is_replayed_in_bounded_batches(
    spark, tables, tmp_path, monkeypatch, name
):
    case, data_dir = CASES[name], tables("awkward")
    rows = generate_edge_case_rows()[case.table]
    for bucket in range(3):
        write_input_batch(
            tmp_path, case.table, bucket, [row for row in rows if row[0] % 3 == bucket]
        )
    monkeypatch.setattr("tagrip.sources.stored_table.ROWS_PER_FILE", len(rows) // 3 + 1)

    def run_job():
        return case.job(spark, f"{tmp_path}/job", data_dir).replay(
            read_table(spark, str(tmp_path), case.table), 1
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="application was lost"
    ):
        inject_crash_after_first_commit(1, patch)
        run_job()
    job = run_job()
    assert_matches_sql(job.final_events(), case.sql, data_dir)
    assert job.last_batch(job.held) >= 2 and job.late_rows() == sum(
        row[2] > row[1] + TEN_MINUTES for row in rows
    )


def test_label_service_upserts_resent_posts_and_retries_backlog_on_timer(
    spark, tables, tmp_path
):
    noon = datetime(2024, 11, 5, 12)
    columns = ["post_id", "tags", "attempts", "error"]
    replies_df = spark.createDataFrame(
        [(1, 1, "made-up prose")], "response_id bigint, post_id bigint, body string"
    )
    service = LabelService(spark, f"{tmp_path}/job", make_retrying_labeller(replies_df))
    write_input_batch(
        tmp_path,
        "posts",
        0,
        [
            (1, "#one", noon, "ann", None, 0, 0, noon),
            (2, "", noon, "ann", ["old"], 0, 0, noon),
        ],
    )
    write_input_batch(tmp_path, "posts", 1, [(2, "", noon, "ann", ["new"], 0, 0, noon)])
    stream = stream_table(spark, str(tmp_path), "posts", files_per_batch=1)
    service.catch_up(stream).catch_up(stream)
    assert_same_rows(
        service.posts.read().select(columns),
        [(1, None, 1, "invalid_json"), (2, ["new"], 0, None)],
    )
    assert_same_rows(
        service.runs.read().drop("elapsed_seconds"),
        [(0, 2, 0, 0, 1), (1, 1, 1, 0, 1), (2, 0, 1, 0, 1)],
    )

    # Simulate the labeller recovering from an outage while no new input files arrive.
    service.labeller = make_rules_labeller(
        read_table(spark, tables("awkward"), "tag_vocabulary")
    )
    query = service.start(stream, every=timedelta(hours=1))
    try:
        while not query.lastProgress:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    assert_same_rows(
        service.posts.read().select(columns),
        [(1, ["#one"], 2, None), (2, ["new"], 0, None)],
    )
    assert [row.post_id for row in service.posts.untouched().collect()] == [2]


def test_batched_labelling_and_ranking_recover_from_crash_at_each_commit(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables("awkward")
    rows = generate_edge_case_rows()["posts"]
    for batch_id in range(3):
        write_input_batch(tmp_path, "posts", batch_id, rows[batch_id::3])
    replies_df = read_table(spark, data_dir, "label_responses")
    original_add = Journal.add
    crash_points = [("inbox", 3), ("posts", 3), ("runs", 4), ("rankings", 5)]

    def add_and_crash(commit_log, version, record):
        original_add(commit_log, version, record)
        if (commit_log.folder.split("/")[-2], version) in crash_points:
            raise ConnectionError("the application was lost")

    def run_service():
        service = LabelTrendService(
            spark,
            f"{tmp_path}/job",
            lambda now: make_retrying_labeller(
                replies_df.where(f"received_at <= '{now}'")
            ),
        )
        return service.serve(
            stream_table(spark, str(tmp_path), "posts", files_per_batch=1),
            DAILY_RUN_TIMES,
        )

    monkeypatch.setattr(Journal, "add", add_and_crash)
    for _ in crash_points:
        with pytest.raises(Exception, match="application was lost"):
            run_service()
    service = run_service()
    assert_matches_sql(
        service.rankings.read(), labelling_sql.RANKINGS_AFTER_EACH_RUN, data_dir
    )
    published_backlogs = (
        service.rankings.read().select("base_time", "backlog").distinct().collect()
    )
    assert_same_rows(
        service.runs.read().select("base_time", "waiting"), published_backlogs
    )


def test_late_reply_is_ranked_but_skips_repost_cleanup(spark, tmp_path):
    first_run = datetime(2024, 11, 12)
    second_run = datetime(2024, 11, 13)
    noon = first_run - timedelta(hours=12)
    write_input_batch(
        tmp_path,
        "posts",
        0,
        [
            (post_id, f"RT @u{post_id}: hi", noon, None, None, 0, 0, first_run)
            for post_id in (1, 2)
        ],
    )
    replies = [
        (1, 1, first_run, '{"tags": ["@u1", "#a"]}'),
        (2, 2, first_run + ONE_MICROSECOND, '{"tags": ["@u2"]}'),
    ]
    write_input_batch(tmp_path, "label_responses", 0, replies)
    expected = [(first_run, 1, "#a", 3.5 / 0.8, 0, 1)]
    expected += [
        (second_run, 1, "#a", 2.5 / 0.8, 0, 0),
        (second_run, 2, "@u2", 2.5 / 0.8, 0, 0),
    ]
    assert_same_rows(
        label_trend_stream(spark, str(tmp_path), [first_run, second_run]), expected
    )


def create_trend_service(spark, base_dir, replies):
    """Create a LabelTrendService whose labeller uses the given synthetic replies."""
    write_input_batch(base_dir, "label_responses", 0, replies)
    labeller = make_retrying_labeller(
        read_table(spark, str(base_dir), "label_responses")
    )
    return LabelTrendService(spark, f"{base_dir}/job", lambda _: labeller)


def test_run_scans_inbox_and_stored_posts_once_before_ranking(spark, tmp_path):
    first_run = datetime(2024, 11, 12)
    second_run = datetime(2024, 11, 13)
    num_posts = 2000
    posts = [
        (post_id, "", first_run, "ann", ["#a"] if post_id else None, 0, 0, first_run)
        for post_id in range(num_posts)
    ]
    write_input_batch(
        tmp_path,
        "posts",
        0,
        [*posts, (num_posts, "", first_run, "ann", ["#b"], 0, 0, second_run)],
    )
    service = create_trend_service(spark, tmp_path, [])
    stream = stream_table(spark, str(tmp_path), "posts")
    service.serve(stream, [first_run])
    with work_done(spark) as metrics:
        service.serve(stream, [second_run])
    assert num_posts < metrics["rows_read"] < 3.5 * num_posts


@pytest.mark.parametrize("rewritten_meanwhile", [False, True])
def test_run_upserts_resent_duplicate_and_edge_case_posts(
    spark, tmp_path, rewritten_meanwhile
):
    first_run = datetime(2024, 11, 12)
    second_run = datetime(2024, 11, 13)
    first_batch = [
        (1, "", ["#old"]),
        (2, None, None),
        (3, "RT @u: hi", ["@u", None]),
        (4, "", []),
        (5, "", None),
    ]
    first_batch += [(6, "", ["#old"]), (None, None, None)]
    second_batch = [
        (1, "", None),
        (1, "", None),
        (2, None, ["#two"]),
        (6, "", ["#six"]),
        (7, None, None),
    ]
    service = create_trend_service(
        spark, tmp_path, [(1, 1, first_run, '{"tags": ["#one"]}')]
    )
    labeller = service.labeller_at(first_run)

    def labeller_at(now):
        if rewritten_meanwhile and now == second_run:
            service.posts.rewrite(lambda df: df.repartition(3))
        return labeller

    service.labeller_at = labeller_at
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for batch_id, (now, posts) in enumerate(
            [(first_run, first_batch), (second_run, second_batch)]
        ):
            rows = [
                (post_id, content, first_run + ONE_MICROSECOND, None, tags, 0, 0, now)
                for post_id, content, tags in posts
            ]
            write_input_batch(tmp_path, "posts", batch_id, rows)
            service.serve(stream_table(spark, str(tmp_path), "posts"), [now])

    expected = [
        (1, ["#one"]),
        (2, ["#two"]),
        (3, [None]),
        (4, []),
        (5, None),
        (6, ["#six"]),
        (7, None),
    ]
    # A null merge key never matches, so retrying that post inserts a second row instead of updating the first.
    assert_same_rows(
        service.posts.read().select("post_id", "tags"),
        [*expected, (None, None), (None, None)],
    )
    assert_same_rows(
        service.runs.read().drop("labelling_seconds"),
        [(first_run, 0, 3), (second_run, 1, 3)],
    )
