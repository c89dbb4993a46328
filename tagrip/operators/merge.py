"""Set-based merges that give the same result as applying the batch row by row.

A batch has the target's columns plus an ordering column, ``order_col``; rows with equal values in it
are duplicates. The batch is deduplicated by key before it is joined to the target, so a hot key costs
one row per task. A key that contains a null matches nothing, not even itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.operators.joins import lookup_join


def has_complete_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when no key column is null."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    overwrite: Sequence[str] = (),
    overwrite_unless_null: Sequence[str] = (),
) -> DataFrame:
    """Insert the first row of each new key, and update the specified columns on conflict.

    ``overwrite`` columns take the value from the key's last row. ``overwrite_unless_null``
    columns take the key's last non-null value, or keep the existing value if there is none.
    """
    insert_only = [
        name
        for name in target.columns
        if name not in (*keys, *overwrite, *overwrite_unless_null)
    ]
    incoming = _deduplicate_by_key(
        batch,
        keys,
        order_col,
        first=insert_only,
        last=overwrite,
        last_known=overwrite_unless_null,
    )

    def merged_value_sql(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        if name in keys:
            return quoted(name)
        if name in overwrite:
            return f"if(_incoming, {new}, {old})"
        if name in overwrite_unless_null:
            return f"coalesce({new}, {old})"
        return f"if(_stored, {old}, {new})"

    # Rows with a null in the key hash to the same partition, so salt them with a second join key.
    existing = target.withColumns(
        {
            "_stored": F.lit(True),
            "_apart": _null_key_discriminator(keys, F.xxhash64("*")),
        }
    )
    incoming = incoming.withColumn("_incoming", F.lit(True))
    joined = existing.alias("old").join(
        incoming.alias("new"), [*keys, "_apart"], "full"
    )
    return joined.selectExpr(
        *(f"{merged_value_sql(name)} AS {quoted(name)}" for name in target.columns)
    )


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows to insert when conflicts are ignored: the first row of each key missing from the target."""
    incoming = _deduplicate_by_key(
        batch,
        keys,
        order_col,
        first=[name for name in target.columns if name not in keys],
    )
    existing_keys = target.where(has_complete_key(keys)).select(
        *map(quoted, keys), F.expr("0L AS _apart")
    )
    return incoming.join(existing_keys, [*keys, "_apart"], "left_anti").select(
        *map(quoted, target.columns)
    )


def update(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` of each matching target row from its key's last batch row, without inserting.

    The batch needs only ``keys``, ``order_col`` and ``columns``. The target may have duplicate keys.
    The result has the target's rows and columns, plus an ``updated`` flag.
    """
    incoming = _deduplicate_by_key(
        batch.where(has_complete_key(keys)), keys, order_col, last=columns
    )
    incoming = incoming.select(
        *map(quoted, keys), F.struct(*map(quoted, columns)).alias("_new")
    )
    select_exprs = (
        (
            f"if(_new IS NULL, {quoted(name)}, _new.{quoted(name)}) AS {quoted(name)}"
            if name in columns
            else quoted(name)
        )
        for name in target.columns
    )
    return lookup_join(target, incoming, keys, "left").selectExpr(
        *select_exprs, "_new IS NOT NULL AS updated"
    )


def _deduplicate_by_key(
    batch: DataFrame,
    keys: Sequence[str],
    order_col: str,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    last_known: Sequence[str] = (),
) -> DataFrame:
    """Return one row per complete key, and one per distinct batch row whose key contains a null."""
    order_by = quoted(order_col)
    agg_exprs = [
        *(f"min_by({name}, {order_by}) AS {name}" for name in map(quoted, first)),
        *(f"max_by({name}, {order_by}) AS {name}" for name in map(quoted, last)),
        *(
            f"max_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in map(quoted, last_known)
        ),
    ]
    group_cols = [
        *map(quoted, keys),
        _null_key_discriminator(keys, F.col(order_by).cast("bigint")).alias("_apart"),
    ]
    return (
        batch.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
        if agg_exprs
        else batch.select(*group_cols).distinct()
    )


def _null_key_discriminator(keys: Sequence[str], value: Column) -> Column:
    return F.when(has_complete_key(keys), 0).otherwise(value)
