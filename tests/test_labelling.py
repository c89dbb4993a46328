"""Tests for the labelling job, language model integration and tag vocabulary. All posts and responses are synthetic."""

import io
import json
import re
import threading
import urllib.request
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tagrip.jobs.labelling import clean_reposts, label_within_rules, run_labelling
from tagrip.operators.posts.digests import build_digest_chunks, build_digest_texts
from tagrip.operators.posts.labellers import (
    make_model_labeller,
    make_retrying_labeller,
    make_rules_labeller,
)
from tagrip.operators.posts.language_model import (
    REPLY_SCHEMA,
    PromptTooLongError,
    TaggingPrompt,
    send_tagging_requests,
    summarise_with_model,
    tag_with_model,
    build_tagging_requests,
)
from tagrip.operators.posts.model_calls import CallPolicy, ChatEndpoint, Request
from tagrip.operators.posts.vocabulary import tag_by_rules
from tagrip.plans import labelling, labelling_sql, trends, trends_sql
from tagrip.plans.labelling import CLOCK_TIME
from tagrip.sources.csv_files import read_csv
from tagrip.sources.lease import LeaseHeldError
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import read_table, create_working_copy
from tests.awkward_tables import ONE_MICROSECOND, write_rows
from tests.helpers import assert_matches_sql, assert_same_rows, connect_duckdb

NOW = datetime.fromisoformat(CLOCK_TIME)
NO_BACKOFF_POLICY = CallPolicy(first_pause_seconds=0)
BACKLOG_SCHEMA = "post_id bigint, content string"
DIGEST_ENTRY_SCHEMA = (
    "tag string, content string, author string, posted_at timestamp_ntz"
)


def create_table_with_file_per_post(spark, data_dir, posts):
    """Create a versioned table with one file per (content, posted_at, tags) tuple and post IDs starting at 0."""
    for post_id, (content, posted_at, tags) in enumerate(posts):
        post = (post_id, content, posted_at, "bob", tags, 0, 0, NOW)
        write_rows(data_dir / f"posts.parquet/{post_id}.parquet", "posts", [post])
    return create_working_copy(spark, str(data_dir), "posts")


@pytest.fixture
def posts(spark, tables):
    return create_working_copy(spark, tables("awkward"), "posts")


@pytest.fixture
def vocabulary(spark):
    return spark.createDataFrame(
        [("moon", "existing"), ("sun", "existing"), ("$coin", "banned")],
        "tag string, kind string",
    )


def test_runs_drain_backlog_and_write_run_records(spark, posts, vocabulary, tmp_path):
    backlog_size = posts.read().where("tags IS NULL").count()
    for _ in range(2):
        run_labelling(posts, make_rules_labeller(vocabulary), CLOCK_TIME, str(tmp_path))
    assert (
        posts.read().where("tags IS NULL OR likes IS DISTINCT FROM post_id").isEmpty()
    )

    first, second = (
        VersionedTable(spark, f"{tmp_path}/runs")
        .read()
        .orderBy("taken", ascending=False)
        .collect()
    )
    assert (first.taken, first.labelled, second.taken) == (300, 300, backlog_size - 300)
    assert (
        first.reposts_matched > first.reposts_cleaned > 0 and first.elapsed_seconds > 0
    )
    exported_df = read_csv(spark, f"{first.folder}/batch_csv", posts.read().schema)
    assert exported_df.columns == posts.read().columns
    assert exported_df.where("tags IS NOT NULL AND likes IS NULL").count() == 300


def test_concurrent_run_is_rejected_and_failed_run_releases_lease(
    posts, vocabulary, tmp_path
):
    def start_concurrent_run(_):
        run_labelling(posts, make_rules_labeller(vocabulary), CLOCK_TIME, str(tmp_path))

    with pytest.raises(LeaseHeldError):
        run_labelling(posts, start_concurrent_run, CLOCK_TIME, str(tmp_path))
    assert posts.version().number == 1
    assert (
        run_labelling(
            posts, make_rules_labeller(vocabulary), CLOCK_TIME, str(tmp_path), 5
        ).counts["taken"]
        == 5
    )


def test_run_calls_model_once_per_post(spark, posts, vocabulary, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(_):
        call_count.add(1)
        return '{"tags": ["a"]}'

    labeller = make_model_labeller(
        TaggingPrompt(vocabulary), fake_model, CallPolicy(threads=1)
    )
    run_labelling(posts, labeller, CLOCK_TIME, str(tmp_path), 40).changes.collect()
    assert call_count.value == 40


def test_clean_reposts_is_idempotent(posts):
    first, second = (clean_reposts(posts, CLOCK_TIME).counts for _ in range(2))
    assert first["reposts_cleaned"] > 0 and second == {**first, "reposts_cleaned": 0}
    assert posts.read().count() == 900


def test_run_cleans_reposts_from_last_24_hours_and_rewrites_only_changed_files(
    spark, vocabulary, tmp_path
):
    day = timedelta(hours=24)
    reposts = [
        ("RT @Ann: hi", posted_at, ["@ann", "x"])
        for posted_at in (
            NOW - day - ONE_MICROSECOND,
            NOW - day,
            NOW,
            NOW + ONE_MICROSECOND,
        )
    ]
    table = create_table_with_file_per_post(
        spark,
        tmp_path,
        [*reposts, ("RT @Ann: hi", NOW, ["x"]), ("RT @Ann: #new", NOW, None)],
    )
    files_before = set(table.read().inputFiles())
    run_labelling(
        table, make_rules_labeller(vocabulary), NOW, str(tmp_path), batch_size=None
    )
    expected_tags = [["@ann", "x"], ["x"], ["x"], ["@ann", "x"], ["x"], ["#new"]]
    assert_same_rows(table.read().select("post_id", "tags"), enumerate(expected_tags))
    assert {file[-9] for file in files_before & set(table.read().inputFiles())} == set(
        "034"
    )

    version = table.version()
    assert (
        run_labelling(
            table, make_rules_labeller(vocabulary), NOW, str(tmp_path)
        ).counts["reposts_matched"]
        == 4
    )
    assert clean_reposts(table, NOW).counts == {
        "reposts_matched": 4,
        "reposts_cleaned": 0,
    }
    assert table.version() == version


def test_label_and_validate_stores_only_valid_tags(spark, vocabulary, tmp_path):
    unlabelled_posts = [
        (text, NOW, None) for text in ("$COIN a#no #Yes $1", None, "#lost", None)
    ]
    table = create_table_with_file_per_post(
        spark, tmp_path, [*unlabelled_posts, ("RT @a: #b", NOW, ["$coin", "@a"])]
    )
    many_tags = [f"#{number:02d}" for number in range(20)]
    bodies = [
        {"tags": ["MON", "$Coin", "#sun", "suns", " x", "é", ""]},
        {},
        ["broken"],
        {"tags": many_tags[::-1]},
    ]
    responses_df = spark.createDataFrame(
        [(post_id, post_id, json.dumps(body)) for post_id, body in enumerate(bodies)],
        "response_id long, post_id long, body string",
    )
    expected = [
        (0, [" x", "#sun", "#yes", "moon", "sun"], ["", "$coin", "é"]),
        (1, [], []),
        (2, None, None),
    ]
    expected.append((3, many_tags[:17], []))
    assert_same_rows(
        label_within_rules(table, make_retrying_labeller(responses_df), vocabulary),
        expected,
    )
    assert_same_rows(
        table.read().select("post_id", "tags"),
        [*(row[:2] for row in expected), (4, ["$coin", "@a"])],
    )


def test_requests_include_existing_and_banned_tags_without_truncation(spark):
    existing = [f"tag{number:04d}" for number in range(2500)]
    banned = ["$coin", "tag0007"]
    rows = [(tag, "existing") for tag in existing] * 2 + [
        (tag, "banned") for tag in banned
    ] * 6
    vocabulary_df = spark.createDataFrame(rows, "tag string, kind string")
    examples_df = spark.createDataFrame(
        [("b", []), ("a", ["x", "y"])], "content string, tags array<string>"
    )
    expected_prompt = f"Do it.\nExisting: {', '.join(existing)}\nBanned: $coin, tag0007\nPost: a\nTags: x, y\nPost: b\nTags: \n"

    def fake_model(request):
        is_complete = (
            request.instructions == expected_prompt and request.schema == REPLY_SCHEMA
        )
        return json.dumps({"tags": [request.text, str(is_complete)]})

    backlog_df = spark.createDataFrame([(1, "hello there"), (2, None)], BACKLOG_SCHEMA)
    requests_df = build_tagging_requests(
        backlog_df, TaggingPrompt(vocabulary_df, "Do it.", examples_df)
    )
    expected = [
        (1, ["Post: hello there", "True"], None),
        (2, ["Post: None", "True"], None),
    ]
    assert_same_rows(send_tagging_requests(requests_df, fake_model), expected)
    with pytest.raises(PromptTooLongError):
        TaggingPrompt(vocabulary_df, max_characters=20_000).text()


def test_errors_are_reported_per_post_and_transient_failures_are_retried(
    spark, vocabulary
):
    call_counts = Counter()

    def fake_model(request):
        call_counts[request.text] += 1
        if (
            request.text == "Post: down"
            or request.text == "Post: flaky"
            and call_counts[request.text] < 3
        ):
            raise TimeoutError(f"call {call_counts[request.text]}")
        return "Sorry." if request.text == "Post: None" else '{"tags": ["a"]}'

    backlog_df = spark.createDataFrame(
        [(1, "flaky"), (2, None), (3, "down")], BACKLOG_SCHEMA
    )
    expected = [
        (1, ["a"], None),
        (2, None, "invalid_json"),
        (3, None, "TimeoutError: call 3"),
    ]
    assert_same_rows(
        tag_with_model(
            backlog_df, TaggingPrompt(vocabulary), fake_model, NO_BACKOFF_POLICY
        ),
        expected,
    )


def test_model_call_concurrency_is_bounded_per_task(spark, vocabulary):
    shared_state = {}

    def fake_model(_):
        shared_state.setdefault("barrier", threading.Barrier(3)).wait(timeout=30)
        return json.dumps({"tags": [str(threading.get_ident())]})

    backlog_df = spark.range(12).selectExpr("id AS post_id", "'text' AS content")
    tagged_df = tag_with_model(
        backlog_df,
        TaggingPrompt(vocabulary),
        fake_model,
        CallPolicy(tasks=1, threads=3, retries=0),
    )
    assert len({row.tags[0] for row in tagged_df.collect()}) == 3


def test_long_digest_is_summarised_in_bounded_chunks_without_dropping_posts(spark):
    rows = [
        ("#long", f"post{number}", "ann", NOW + timedelta(seconds=7 * number))
        for number in range(400)
    ]
    rows += [
        ("#huge", "😀" * 1000 + " post1", None, NOW),
        ("#short", None, "ann", NOW),
        ("#short", "post2", "", NOW),
    ]
    rows += [
        ("#down", "poison" if number == 31 else f"post{number}", "ann", NOW)
        for number in range(90)
    ]
    entries_df = spark.createDataFrame(rows, DIGEST_ENTRY_SCHEMA)
    chunks = build_digest_chunks(entries_df, 300).toPandas().sort_values("part")
    assert chunks["text"].str.len().max() <= 300
    assert chunks.groupby("tag")["text"].sum().to_dict() == dict(
        build_digest_texts(entries_df).drop("post_count").collect()
    )

    def fake_model(request):
        if "poison" in request.text:
            raise TimeoutError("no answer")
        return f"\n {' '.join(re.findall(r'post[0-9]+', request.text))} \n"

    all_posts_text = " ".join(row[1] for row in rows[:400])
    expected = [
        ("#long", all_posts_text, None),
        ("#huge", "post1", None),
        ("#short", "post2", None),
    ]
    summaries_df = summarise_with_model(
        entries_df, fake_model, NO_BACKOFF_POLICY, part_characters=300
    )
    assert_same_rows(
        summaries_df, [*expected, ("#down", "", "TimeoutError: no answer")]
    )


def test_falls_back_to_rules_and_extractive_summaries_without_model(
    spark, tables, monkeypatch
):
    monkeypatch.delenv("TAGRIP_MODEL_URL", raising=False)
    data_dir = tables("awkward")
    backlog_sql = "SELECT post_id FROM posts WHERE tags IS NULL"
    expected_sql = f"SELECT *, NULL::VARCHAR AS error FROM ({labelling_sql.TAGS_BY_RULES}) WHERE post_id IN ({backlog_sql})"
    assert_matches_sql(
        labelling.label_with_model(spark, data_dir), expected_sql, data_dir
    )
    digests = {
        tag: texts
        for tag, texts, _, _ in connect_duckdb(data_dir)
        .sql(trends_sql.TAG_DIGEST)
        .fetchall()
    }
    summaries = trends.tag_model_summaries(spark, data_dir).collect()
    assert sorted(row.tag for row in summaries) == sorted(digests)
    assert all(
        row.summary in [(text or "").strip(" \t\r\n") for text in digests[row.tag]]
        for row in summaries
    )


def test_chat_endpoint_sends_both_messages_and_response_schema(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "reply"}}]}')

    # The URL and API key are dummy values; no network request is made.
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint("https://model.invalid/chat", "small", api_key="made-up")
    assert endpoint(Request("rules", "post", 0.3, REPLY_SCHEMA)) == "reply"
    payload = json.loads(sent_requests[0].data)
    assert [message["content"] for message in payload["messages"]] == ["rules", "post"]
    assert payload["response_format"]["json_schema"]["schema"] == REPLY_SCHEMA
    assert sent_requests[0].get_header(
        "Authorization"
    ) == "Bearer made-up" and "made-up" not in repr(endpoint)


def test_vocabulary_too_large_to_inline_produces_same_tags(spark, tables):
    data_dir = tables("awkward")
    tagged_df = tag_by_rules(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "tag_vocabulary"),
        small=3,
    )
    assert_matches_sql(tagged_df, labelling_sql.TAGS_BY_RULES, data_dir)
