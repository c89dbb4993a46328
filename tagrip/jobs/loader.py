"""Table loader: conform a batch to each target's schema and write it using the target's write strategy."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import TimestampLike, parse_time
from tagrip.functions.names import quoted
from tagrip.operators.conform import conform_to_schema
from tagrip.operators.joins import lookup_join
from tagrip.operators.merge import has_complete_key, get_rows_to_insert, update, upsert
from tagrip.session import run_concurrently
from tagrip.sources.records import records_to_df
from tagrip.sources.stored_table import VersionedTable, Transform

LOAD_REPORT_SCHEMA = """table_name string, rows_before bigint, inserted bigint, updated bigint, ignored bigint,
    rejected bigint, rows_after bigint"""


@dataclass(frozen=True)
class Append:
    """Append every row, including duplicates. No key is required."""


@dataclass(frozen=True)
class Upsert:
    """Insert new keys and update the given columns on conflict. Rows with a null key are inserted unless rejected."""

    keys: Sequence[str]
    overwrite: Sequence[str]
    overwrite_unless_null: Sequence[str] = ()
    reject_null_keys: bool = False


@dataclass(frozen=True)
class IgnoreConflicts:
    """Insert the first row for each new key and leave existing rows unchanged."""

    keys: Sequence[str]


@dataclass(frozen=True)
class UpdateOnly:
    """Update matching rows without inserting new ones."""

    keys: Sequence[str]
    columns: Sequence[str]


WriteStrategy = Append | Upsert | IgnoreConflicts | UpdateOnly


@dataclass(frozen=True)
class LoadTarget:
    """A target table, its write strategy, and any renames from batch columns to table columns."""

    table: VersionedTable
    rule: WriteStrategy = Append()
    renames: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Batch:
    """Incoming rows, applied in the sequence given by the column named in ``order``."""

    rows: DataFrame
    order: str
    load_time: TimestampLike | None = None
    retired: Collection[str] = ()


def load(batch: Batch, target: LoadTarget, **metadata: object) -> DataFrame:
    """Atomically write a batch to one table and return the rows written.

    The result contains the inserted rows and, for Upsert and UpdateOnly, every row in a file that
    contains a batch key. UpdateOnly adds an ``updated`` flag. Other files are not rewritten.
    """
    table = target.table
    order_col = batch.order
    schema = target.table.version().schema

    def conform_batch(pad: Collection[str] = ()) -> DataFrame:
        renamed = batch.rows.withColumnsRenamed(dict(target.renames))
        return conform_to_schema(
            renamed,
            schema,
            load_time=batch.load_time,
            retired=batch.retired,
            pad=pad,
            carry=[order_col],
        )

    match target.rule:
        case Append():
            return table.append(conform_batch().to(schema), **metadata)
        case IgnoreConflicts(keys):
            return table.extend(
                lambda existing: get_rows_to_insert(
                    existing, conform_batch(), keys, order_col
                ),
                **metadata,
            )
        case Upsert(keys, overwrite, overwrite_unless_null, reject_null_keys):
            source_df = (
                conform_batch().where(has_complete_key(keys))
                if reject_null_keys
                else conform_batch()
            )
            return table.patch(
                _filter_by_keys(source_df, keys),
                lambda existing: upsert(
                    existing,
                    source_df,
                    keys,
                    order_col,
                    overwrite,
                    overwrite_unless_null,
                ),
                **metadata,
            )
        case UpdateOnly(keys, columns):
            source_df = conform_batch(
                pad=set(schema.names) - {*keys, *columns, order_col}
            )
            return table.patch(
                _filter_by_keys(source_df, keys),
                lambda existing: update(existing, source_df, keys, order_col, columns),
                **metadata,
            )
    raise TypeError(f"unknown conflict rule {target.rule!r}")


def load_tables(batch: Batch, targets: Mapping[str, LoadTarget]) -> DataFrame:
    """Load several tables concurrently and report per-table outcome counts for the batch's distinct rows.

    Loads are idempotent: each table records the batch fingerprint, load time and write strategy of
    its last load, and skips a load that matches. A failed run can therefore be retried with the same
    load time, even if rows without a key were inserted.
    """
    spark = batch.rows.sparkSession
    order_col = quoted(batch.order)
    rejection_flags = [
        _is_rejected(target).alias(f"_rejected{i}")
        for i, target in enumerate(targets.values())
    ]
    hashes = batch.rows.select(
        order_col, F.xxhash64("*").alias("_hash"), *rejection_flags
    ).distinct()
    stats = hashes.select(
        F.count("*"), F.bit_xor("_hash"), *map(F.count_if, hashes.columns[2:])
    ).first()
    distinct_rows, checksum, *rejected_counts = stats
    loads = {
        name: partial(
            _load_idempotently, batch, target, distinct_rows, checksum, rejected
        )
        for (name, target), rejected in zip(
            targets.items(), rejected_counts, strict=True
        )
    }
    reports = [
        {"table_name": name, **counts}
        for name, counts in run_concurrently(spark, loads).items()
    ]
    return records_to_df(spark, reports, LOAD_REPORT_SCHEMA)


def _filter_by_keys(source_df: DataFrame, keys: Sequence[str]) -> Transform:
    return lambda existing: lookup_join(
        existing, source_df.select(*map(quoted, keys)).distinct(), keys, "left_semi"
    )


def _is_rejected(target: LoadTarget) -> Column:
    """Return a predicate for the rows that the target rejects, using the batch's column names."""
    if not (isinstance(target.rule, Upsert) and target.rule.reject_null_keys):
        return F.lit(False)
    batch_names = {renamed: name for name, renamed in target.renames.items()}
    return ~has_complete_key([batch_names.get(key, key) for key in target.rule.keys])


def _load_idempotently(
    batch: Batch,
    target: LoadTarget,
    distinct_rows: int,
    checksum: int | None,
    rejected: int,
) -> dict[str, int]:
    load_time = batch.load_time and parse_time(batch.load_time)
    table = target.table
    idempotency_key = f"{distinct_rows}:{checksum} at {load_time} by {target.rule} {dict(target.renames)}"
    if table.version().notes.get("last_load") != idempotency_key:
        load(batch, target, last_load=idempotency_key, rows_before=table.read().count())
    rows_before = table.version().notes["rows_before"]
    rows_after = table.read().count()

    source_df = batch.rows.withColumnsRenamed(dict(target.renames))
    order_col = quoted(batch.order)
    not_inserted = distinct_rows - (rows_after - rows_before)
    updated = ignored = 0
    match target.rule:
        case IgnoreConflicts():
            ignored = not_inserted
        case Upsert():
            updated = not_inserted - rejected
        case UpdateOnly(keys):
            existing_keys = table.read().select(*map(quoted, keys)).distinct()
            updated = (
                lookup_join(source_df, existing_keys, keys, "left_semi")
                .select(order_col)
                .distinct()
                .count()
            )
            ignored = not_inserted - updated
    outcome_counts = {
        "inserted": rows_after - rows_before,
        "updated": updated,
        "ignored": ignored,
        "rejected": rejected,
    }
    return {"rows_before": rows_before, **outcome_counts, "rows_after": rows_after}
