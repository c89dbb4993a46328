"""Conform an incoming batch to the schema of its target table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from tagrip.functions.clock import TimestampLike, time_literal
from tagrip.functions.names import quoted
from tagrip.functions.text import parse_tag_list

LOAD_TIME_COLUMN = "loaded_at"


class MissingColumnsError(ValueError):
    """Raised when the batch is missing columns that the target schema requires."""


def conform_to_schema(
    batch_df: DataFrame,
    target_schema: StructType,
    *,
    load_time: TimestampLike | None = None,
    retired: Collection[str] = (),
    pad: Collection[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select, order and cast a batch's columns to match the target schema, replacing NaN with null.

    Column names match case-insensitively. Batch columns listed in ``retired`` are treated as missing.
    A missing ``loaded_at`` is filled with ``load_time``, missing columns listed in ``pad`` are filled
    with null, and any other missing column raises MissingColumnsError. Strings are parsed as lists
    where the target type is an array. ``carry`` lists passthrough columns to keep even though they
    are not in the target schema, such as an ordering column.
    """
    retired_names = {name.lower() for name in retired}
    source_fields = {
        field.name.lower(): field
        for field in batch_df.schema
        if field.name.lower() not in retired_names
    }
    columns, missing_cols = [], []
    for field in target_schema:
        if field.name.lower() in source_fields:
            value = _clean_column(source_fields[field.name.lower()], field)
        elif field.name == LOAD_TIME_COLUMN and load_time is not None:
            value = time_literal(load_time)
        elif field.name in pad:
            value = F.lit(None)
        else:
            missing_cols.append(field.name)
            continue
        columns.append(value.cast(field.dataType).alias(field.name))
    if missing_cols:
        raise MissingColumnsError(
            f"the batch lacks the columns: {', '.join(missing_cols)}"
        )
    return batch_df.select(
        *columns, *(name for name in carry if name not in target_schema.names)
    )


def _clean_column(source_field: StructField, target_field: StructField) -> Column:
    quoted_name = quoted(source_field.name)
    if isinstance(source_field.dataType, (DoubleType, FloatType)):
        return F.expr(f"nanvl({quoted_name}, NULL)")
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_field.dataType, ArrayType
    ):
        return parse_tag_list(F.col(quoted_name))
    return F.col(quoted_name)
