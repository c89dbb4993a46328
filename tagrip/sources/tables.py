"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.stored_table import VersionedTable

FILES_PER_BATCH = 10_000

# Explicit schemas avoid a schema inference job per read and are required by file streams. Unlisted
# tables (tokens, employee_survey) use the inferred schema, because their jobs depend on the stored columns.
SCHEMAS = {
    "posts": """post_id bigint, content string, posted_at timestamp_ntz, author string, tags array<string>,
        likes int, reposts int, ingested_at timestamp_ntz""",
    "archive_posts": "content string, posted_at timestamp_ntz, author string, tags array<string>",
    "label_responses": "response_id bigint, post_id bigint, received_at timestamp_ntz, body string",
    "tag_vocabulary": "tag string, kind string",
    "token_feed": """feed_id bigint, token_id bigint, venue string, quote_asset string, observed_at timestamp_ntz,
        ticker string, token_name string, category string, price double, market_cap double, holders bigint,
        legacy_rank int""",
    "gripper_samples": """device_id bigint, sampled_at timestamp_ntz, received_at timestamp_ntz, in_a boolean,
        in_b boolean, clear_light int, red_light int, green_light int, blue_light int, proximity int""",
    "driver_calls": "device_id bigint, called_at timestamp_ntz, kind string, target int, val int",
    "gesture_reads": """device_id bigint, read_at timestamp_ntz, received_at timestamp_ntz, gstatus int,
        fifo_level int, fifo binary""",
    "arm_poses": """pose_id bigint, run_id bigint, joints int, angles array<double>, x double, y double, z double,
        is_test boolean""",
    "arm_predictions": """prediction_id bigint, model_name string, path_id bigint, step_no int, target_x double,
        target_y double, sin1 double, cos1 double, sin2 double, cos2 double""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table. A missing table raises an error instead of returning an empty DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing files, oldest first, and any that arrive later. The table must exist."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_in_order(
    df: DataFrame,
    order_column: str,
    staging_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a static DataFrame in bounded batches by ascending ``order_column``, regardless of its file layout.

    Rows are sorted into size-limited files in ``staging_dir``, which later calls reuse. The file stream
    source orders files by modification time, so those times are set to match the sort order.
    """
    spark = df.sparkSession
    staged_path = (
        VersionedTable(spark, staging_dir)
        .create_from(df.orderBy(order_column))
        .version()
        .paths[0]
    )
    part_glob = spark._jvm.org.apache.hadoop.fs.Path(f"{staged_path}/part-*")
    fs = part_glob.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.globStatus(part_glob)]
    for index, path in enumerate(
        sorted(paths, key=lambda path: _parse_part_file_name(path.getName())), start=1
    ):
        fs.setTimes(path, 1000 * index, -1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(staged_path)
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    """Create a versioned scratch table, initialised from an input table, that is safe to modify."""
    return VersionedTable(spark, new_scratch_path(spark, name)).adopt(
        table_path(data_dir, name)
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    tables: Sequence[str],
    parameters: dict[str, object] | list[object] | None = None,
) -> DataFrame:
    """Run SQL over the given tables, with a dict for named (``:name``) or a list for positional (``?``) parameters.

    Parameters are bound as values, never interpolated into the SQL text. An invalid statement or a
    missing parameter raises an error.
    """
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    if not parameters or isinstance(parameters, dict):
        return spark.sql(statement, args=parameters or {})
    # Spark 4.1 binds positional parameters in the wrong order when more than four are passed directly.
    named_parameters = {
        f"value{index}": value for index, value in enumerate(parameters)
    }
    markers = ", ".join(f":{name}" for name in named_parameters)
    return spark.sql(
        f"EXECUTE IMMEDIATE :statement USING {markers}",
        args={"statement": statement, **named_parameters},
    )


def _parse_part_file_name(name: str) -> tuple[int, ...]:
    """Return the partition index and file counter from a Spark part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))
