"""Single-pass data profiling: column summaries, null counts and value counts."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tagrip.functions.names import quoted
from tagrip.operators.ranking import top_n_multilevel


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns. Names in ``exclude`` that are not in the schema are ignored."""
    return [
        field.name
        for field in df.schema
        if _classify_type(field.dataType) == "number" and field.name not in exclude
    ]


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in df.schema if _classify_type(field.dataType) == "text"
    ]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return (
        df.withColumns(
            {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
        )
        if float_columns
        else df
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows so that a single aggregation covers all columns."""
    names = F.lit(list(columns)).cast("array<string>")
    values = F.expr(
        f"array({', '.join(f'{value_type}({quoted(name)})' for name in columns)})"
    )
    exploded = F.posexplode(values.cast(f"array<{value_type}>")).alias(
        "_place", "value"
    )
    quoted_ids = [quoted(name) for name in id_columns]
    return (
        nan_as_null(df)
        .select(*quoted_ids, exploded)
        .select(F.get(names, "_place").alias("column_name"), *quoted_ids, "value")
    )


def preview(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return ``columns`` for the first ``limit`` rows sorted by ``order_by``, using ``columns`` to break ties."""
    sort_columns = [quoted(name) for name in dict.fromkeys([*order_by, *columns])]
    top_df = top_n_multilevel(
        df.select(*sort_columns),
        [F.asc_nulls_last(name) for name in sort_columns],
        limit,
    )
    return top_df.select("pos", *map(quoted, columns))


def summarise_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, type class, and null and non-null counts."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts_df = nan_as_null(df).selectExpr(
        "count(*) AS total", f"array({count_exprs}) AS filled"
    )

    def get_by_position(values: list[str]) -> Column:
        return F.get(F.lit(values), "place")

    return counts_df.selectExpr(
        "total", "posexplode(filled) AS (place, filled_count)"
    ).select(
        get_by_position(df.columns).alias("column_name"),
        F.expr("place + 1 AS column_no"),
        get_by_position([field.dataType.simpleString() for field in df.schema]).alias(
            "data_type"
        ),
        get_by_position([_classify_type(field.dataType) for field in df.schema]).alias(
            "type_class"
        ),
        F.expr("total - filled_count AS null_count"),
        "filled_count",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``category`` per column, treating null as a separate category."""
    unpivoted_df = unpivot_columns(df, columns, "string").withColumnRenamed(
        "value", "category"
    )
    return unpivoted_df.groupBy("column_name", "category").agg(F.expr("count(*) AS n"))


def decode_ordinals(df: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Map 1-based ordinal codes in the given columns to their labels. Out-of-range codes become null."""

    def decode_column(name: str) -> Column:
        index = F.expr(
            f"if({quoted(name)} BETWEEN 1 AND {len(labels[name])}, int({quoted(name)}) - 1, NULL)"
        )
        return F.get(F.lit(list(labels[name])), index)

    return df.withColumns({name: decode_column(name) for name in labels})


def _classify_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "text" if isinstance(data_type, StringType) else "other"
