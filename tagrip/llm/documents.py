"""Helpers for identifying and deduplicating documents, and joining per-document results back to the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagrip.functions.names import quoted

MAX_BROADCAST_ROWS = 5_000_000


def content_version(content: Column | str) -> Column:
    """Return a fingerprint that distinguishes texts sharing an id. It increases with byte length and is -1 for null."""
    return F.coalesce(
        F.shiftleft(F.octet_length(content).cast("long"), 32) + F.crc32(content),
        F.lit(-1),
    )


def dedup_priority(docs: DataFrame) -> Column:
    """Return a sort key for rows sharing a doc_id. The longest text ranks highest, with ties broken by checksums."""
    other_columns = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    return F.struct(content_version("text"), F.xxhash64(other_columns.cast("string")))


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per non-null key by ``order_by``. The helper column cannot collide with input columns."""
    row_number_col = "_" + max(df.columns, key=len)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn(row_number_col, row_number)
        .where(F.col(quoted(row_number_col)) == 1)
        .drop(row_number_col)
    )


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return True if any non-null key appears more than once."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").count()
        > 0
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return the highest-priority row per non-null doc_id. Texts are shuffled and sorted only if duplicates exist."""
    if has_duplicate_keys(docs, "doc_id"):
        return deduplicate_by_key(docs, "doc_id", dedup_priority(docs).desc())
    return docs.where("doc_id IS NOT NULL")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows, to avoid shuffling the corpus.

    Triggers a count and assumes narrow rows of a few numbers. Larger inputs use a regular shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose doc_id appears in ``ids``."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Return a join condition on doc_id (null-safe) and the ``version`` of the text."""
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        content_version(docs["text"]) == results["version"]
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose (doc_id, version) is not in ``excluded``, unchanged."""
    excluded = broadcast_if_small(excluded.select("doc_id", "version"))
    return docs.join(excluded, document_join_condition(docs, excluded), "left_anti")
