"""Target tables for the token feed, with their keys and write strategies.

Each target function opens its table under ``store_dir``. On first use, the tokens and snapshots
tables are seeded from the Parquet token table at ``seed_path``.
"""

from pyspark.sql import DataFrame, SparkSession

from tagrip.functions.clock import TimestampLike
from tagrip.jobs.loader import Batch, IgnoreConflicts, LoadTarget, Upsert, load_tables
from tagrip.sources.stored_table import VersionedTable

QUOTE_COLUMNS = ("price", "market_cap", "holders")
RETIRED_COLUMNS = ("legacy_rank",)

QUOTE_UPSERT = Upsert(
    ["token_id"], overwrite=[*QUOTE_COLUMNS, "loaded_at"], reject_null_keys=True
)
CATEGORY_PRESERVING_UPSERT = Upsert(
    ["token_id"],
    overwrite=["holders"],
    overwrite_unless_null=["category"],
    reject_null_keys=True,
)


def build_feed_batch(feed: DataFrame, load_time: TimestampLike) -> Batch:
    """Wrap the token feed in a loader batch ordered by ``feed_id``."""
    return Batch(feed, "feed_id", load_time, RETIRED_COLUMNS)


def tokens(
    spark: SparkSession, store_dir: str, seed_path: str, strategy: Upsert = QUOTE_UPSERT
) -> LoadTarget:
    """Return the tokens target, which has one row per token with its latest quote."""
    return LoadTarget(
        VersionedTable(spark, f"{store_dir}/tokens").adopt(seed_path), strategy
    )


def snapshots_target(spark: SparkSession, store_dir: str, seed_path: str) -> LoadTarget:
    """Return the quote history target, which has one row per token and timestamp."""
    seed_df = spark.read.parquet(seed_path).selectExpr(
        "token_id",
        "loaded_at AS snapshot_at",
        "bigint(NULL) AS feed_id",
        *QUOTE_COLUMNS,
    )
    table = VersionedTable(spark, f"{store_dir}/snapshots").create_from(seed_df)
    return LoadTarget(
        table,
        IgnoreConflicts(["token_id", "snapshot_at"]),
        renames={"observed_at": "snapshot_at"},
    )


def listings_target(spark: SparkSession, store_dir: str) -> LoadTarget:
    """Return the listings target, which records when each venue, token and quote asset was last observed."""
    schema = """feed_id bigint, venue string, token_id bigint, quote_asset string, ticker string,
        observed_at timestamp_ntz"""
    table = VersionedTable(spark, f"{store_dir}/listings").create(schema)
    return LoadTarget(
        table, Upsert(["venue", "token_id", "quote_asset"], overwrite=["observed_at"])
    )


def load_feed(
    feed: DataFrame, store_dir: str, seed_path: str, load_time: TimestampLike
) -> DataFrame:
    """Load the feed into all three tables and return the load report. Retry a failure with the same load time."""
    spark = feed.sparkSession
    targets = {
        "tokens": tokens(spark, store_dir, seed_path),
        "snapshots": snapshots_target(spark, store_dir, seed_path),
        "listings": listings_target(spark, store_dir),
    }
    return load_tables(build_feed_batch(feed, load_time), targets)
