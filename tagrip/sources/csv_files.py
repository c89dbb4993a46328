"""Read and write CSV directories with headers, using a dialect that round-trips arbitrary text."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tagrip.functions.names import quoted
from tagrip.functions.text import parse_tag_list

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set charToEscapeQuoteEscaping explicitly, since the parser otherwise defaults it to NUL.
READ_OPTIONS = {
    **DIALECT,
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so file size determines the size of each read task.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new directory, serialising array columns as JSON."""
    json_columns = {
        field.name: F.to_json(quoted(field.name))
        for field in df.schema
        if _is_array_field(field)
    }
    writer = df.withColumns(json_columns).write.options(**DIALECT)
    writer.options(
        timestampNTZFormat=WRITE_TIMESTAMP_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files, resolving columns by header name rather than position.

    Each column takes the name and type of the matching ``schema`` field, ignoring case, whitespace
    and underscores, so 'MonthlyIncome' maps to monthly_income. Types of undeclared columns are
    inferred, which costs an extra pass over the data. Empty strings are read as null. The read
    fails if a value cannot be parsed as its type or a file has a different header.
    """
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )
    declared_fields = {_normalize_column_name(field.name): field for field in schema}

    source_schema = spark.read.csv(path, **READ_OPTIONS).schema
    if any(
        _normalize_column_name(name) not in declared_fields
        for name in source_schema.names
    ):
        source_schema = spark.read.csv(path, inferSchema=True, **READ_OPTIONS).schema
    target_fields = {
        field.name: declared_fields.get(_normalize_column_name(field.name), field)
        for field in source_schema
    }

    read_fields = [
        StructField(name, StringType() if _is_array_field(field) else field.dataType)
        for name, field in target_fields.items()
    ]
    df = spark.read.csv(path, schema=StructType(read_fields), **READ_OPTIONS)
    return df.select(
        *(_parse_column(name, field) for name, field in target_fields.items())
    )


def _parse_column(header_name: str, field: StructField) -> Column:
    column = F.col(quoted(header_name))
    return (parse_tag_list(column) if _is_array_field(field) else column).alias(
        field.name
    )


def _is_array_field(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()
