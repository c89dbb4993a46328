"""Job entry points for schedulers, which take paths and scalar arguments and persist their results."""

import json
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tagrip.functions.clock import clock_ticks, utc_now
from tagrip.jobs import arm_dataset, arm_models, attrition, labelling, token_tables
from tagrip.operators.posts.labellers import (
    BATCH_SIZE,
    Labeller,
    make_model_labeller,
    make_retrying_labeller,
    make_rules_labeller,
)
from tagrip.operators.posts.language_model import TaggingPrompt
from tagrip.operators.posts.model_calls import ChatEndpoint, get_configured_model
from tagrip.operators.posts.trending import rank_rising_tags
from tagrip.plans import trends
from tagrip.plans.arms import SEED
from tagrip.sources.stored_table import VersionedTable
from tagrip.sources.tables import (
    FILES_PER_BATCH,
    read_table,
    run_sql,
    stream_table,
    table_path,
)
from tagrip.streaming import devices
from tagrip.streaming.label_trends import LabelTrendService
from tagrip.streaming.labelling import LabelService, ResponseMonitor
from tagrip.streaming.standing_job import StreamingJob
from tagrip.streaming.trends import HourlyTotalsJob, TrendRefresher
from tagrip.streaming.upserts import create_token_upserter

LabellerName = Literal["replies", "rules", "model"]
ModelKind = Literal["supervised", "self-supervised", "linear", "seven-joint"]
DeviceStream = Literal["throttle", "light", "proximity", "states", "gestures"]
StreamName = Literal[
    "labels", "replies", "hourly-totals", "trends", "tokens", DeviceStream
]


def label(
    spark: SparkSession,
    data_dir: str,
    store: str,
    now: str = "",
    batch_size: int = BATCH_SIZE,
    labeller: LabellerName = "replies",
) -> DataFrame:
    """Label one batch of posts in the store; a batch size of 0 processes the whole backlog."""
    posts = _open_posts_table(spark, data_dir, store)
    label_fn = _create_labeller(spark, data_dir, labeller)
    return labelling.run_labelling(
        posts, label_fn, now or utc_now(), f"{store}/labelling", batch_size or None
    ).changes


def label_within_rules(
    spark: SparkSession, data_dir: str, store: str, labeller: LabellerName = "replies"
) -> DataFrame:
    """Label the whole backlog in the store, validating tags against the blocklist and spelling rules."""
    posts = _open_posts_table(spark, data_dir, store)
    label_fn = _create_labeller(spark, data_dir, labeller)
    return labelling.label_within_rules(
        posts, label_fn, read_table(spark, data_dir, "tag_vocabulary")
    )


def rank(spark: SparkSession, store: str, base_time: str = "") -> DataFrame:
    """Rank the top 20 trending tags over ten days, from a store or a streaming labelling job's directory."""
    return rank_rising_tags(
        VersionedTable(spark, f"{store}/posts").read(), base_time or utc_now()
    )


def label_and_rank(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    every_minutes: float = 5.0,
    labeller: LabellerName = "replies",
) -> DataFrame:
    """Periodically label incoming posts and publish the top 20 tags; an interval of 0 runs once."""
    service = LabelTrendService(
        spark, folder, lambda _: _create_labeller(spark, data_dir, labeller)
    )
    run_times = (
        clock_ticks(timedelta(minutes=every_minutes)) if every_minutes else [utc_now()]
    )
    return service.serve(
        stream_table(spark, data_dir, "posts"), run_times
    ).rankings.read()


def clean_reposts(
    spark: SparkSession, data_dir: str, store: str, now: str = ""
) -> DataFrame:
    """Remove reposted handles from the tags of the last day's reposts in the store."""
    return labelling.clean_reposts(
        _open_posts_table(spark, data_dir, store), now or utc_now()
    ).changes


def summarise(
    spark: SparkSession, data_dir: str, base_time: str = trends.DIGEST_TIME
) -> DataFrame:
    """Summarise the top 20 tags over three days using the configured language model."""
    return trends.tag_model_summaries(
        spark, data_dir, base_time, _require_chat_endpoint()
    )


def load_feed(
    spark: SparkSession, data_dir: str, store: str, load_time: str = ""
) -> DataFrame:
    """Load the token feed into the tokens, snapshots and listings tables of the store."""
    feed_df = read_table(spark, data_dir, "token_feed")
    return token_tables.load_feed(
        feed_df, store, table_path(data_dir, "tokens"), load_time or utc_now()
    )


def report_attrition(
    spark: SparkSession, csv_folder: str, report_folder: str
) -> DataFrame:
    """Run the attrition analysis on a directory of CSV files."""
    return attrition.write_report(spark, csv_folder, report_folder)


def build_dataset(
    spark: SparkSession, data_dir: str, folder: str, seed: int = SEED
) -> DataFrame:
    """Export the seven-joint arm's clustered, paired and encoded poses."""
    return arm_dataset.build_dataset(
        read_table(spark, data_dir, "arm_poses"), folder, seed
    )


def export_pairs(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Iteratively pair each arm's nearest poses, and export the pairs with their distance statistics."""
    return arm_dataset.export_pairs(read_table(spark, data_dir, "arm_poses"), folder)


def train(
    spark: SparkSession, data_dir: str, folder: str, kind: ModelKind = "supervised"
) -> DataFrame:
    """Train an arm model and save it with its test predictions and metrics."""
    trainers = {
        "supervised": arm_models.train_supervised,
        "self-supervised": arm_models.train_self_supervised,
        "linear": arm_models.train_linear_baseline,
        "seven-joint": arm_models.train_spatial,
    }
    return trainers[kind](read_table(spark, data_dir, "arm_poses"), folder)


def follow(
    spark: SparkSession,
    stream: StreamName,
    data_dir: str,
    folder: str,
    every_minutes: float = 5.0,
    files_per_batch: int = FILES_PER_BATCH,
    labeller: LabellerName = "replies",
) -> None:
    """Start or resume a streaming job in a directory; an interval of 0 processes available data and stops."""
    table_name, job = _create_streaming_job(spark, stream, data_dir, folder, labeller)
    stream_df = stream_table(spark, data_dir, table_name, files_per_batch)
    job.start(stream_df, timedelta(minutes=every_minutes) or None).awaitTermination()


def replay(
    spark: SparkSession,
    stream: DeviceStream,
    data_dir: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Start or resume a device job over a complete log whose files may be out of order, and return all events."""
    table_name, job = _create_device_stream_job(spark, stream, folder)
    return job.replay(
        read_table(spark, data_dir, table_name), files_per_batch
    ).final_events()


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    tables: str = "posts",
    parameters: str = "{}",
) -> DataFrame:
    """Run SQL over the comma-separated tables, binding :name markers from a JSON object, or ? from a list."""
    return run_sql(
        spark, data_dir, statement, tables.split(","), json.loads(parameters)
    )


def show_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a versioned table."""
    return VersionedTable(spark, path).read()


def _create_streaming_job(
    spark: SparkSession,
    stream: StreamName,
    data_dir: str,
    folder: str,
    labeller: LabellerName,
) -> tuple[str, StreamingJob]:
    match stream:
        case "labels":
            return "posts", LabelService(
                spark,
                folder,
                lambda posts: _create_labeller(spark, data_dir, labeller)(posts),
            )
        case "replies":
            return "label_responses", ResponseMonitor(spark, folder)
        case "hourly-totals":
            return "posts", HourlyTotalsJob(spark, folder)
        case "trends":
            return "posts", TrendRefresher(spark, folder)
        case "tokens":
            return "token_feed", create_token_upserter(
                spark, folder, table_path(data_dir, "tokens")
            )
    return _create_device_stream_job(spark, stream, folder)


def _create_device_stream_job(
    spark: SparkSession, stream: DeviceStream, folder: str
) -> tuple[str, devices.DeviceEventJob]:
    if stream == "gestures":
        return "gesture_reads", devices.DeviceEventJob(spark, folder, devices.GESTURES)
    detectors = {
        "throttle": devices.THROTTLED_SAMPLES,
        "light": devices.SIGNAL_CHANGES,
        "proximity": devices.PROXIMITY_ALERTS,
        "states": devices.GRIPPER_STATES,
    }
    return "gripper_samples", devices.DeviceEventJob(spark, folder, detectors[stream])


def _open_posts_table(spark: SparkSession, data_dir: str, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/posts").adopt(table_path(data_dir, "posts"))


def _create_labeller(
    spark: SparkSession, data_dir: str, name: LabellerName
) -> Labeller:
    if name == "replies":
        return make_retrying_labeller(read_table(spark, data_dir, "label_responses"))
    vocabulary = read_table(spark, data_dir, "tag_vocabulary")
    if name == "rules":
        return make_rules_labeller(vocabulary)
    return make_model_labeller(TaggingPrompt(vocabulary), _require_chat_endpoint())


def _require_chat_endpoint() -> ChatEndpoint:
    if not (endpoint := get_configured_model()):
        raise RuntimeError(
            "set TAGRIP_MODEL_URL and TAGRIP_MODEL_NAME to use a language model"
        )
    return endpoint
