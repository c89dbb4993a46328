"""Quartiles, histograms, density curves and box plot statistics for numeric columns.

Spark's exact percentile collects all distinct values of a column in a single task. These operators
use a range-partitioned frequency table instead, which is materialised once. Cumulative partition
counts give each value its global rank, so quartiles are exact and still computed in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.operators.expand import replicate_rows, input_split_group_id
from tagrip.operators.joins import lookup_join
from tagrip.operators.stats.profile import nan_as_null, unpivot_columns
from tagrip.sources.scratch import materialise, materialise_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
CURVE_POINTS = 200
MIN_DENSITY = 1e-15

# Beyond this many bandwidths, a Gaussian kernel is below 1e-48 and cannot affect a reported density.
KERNEL_CUTOFF = 15


@dataclass(frozen=True)
class FrequencyTable:
    """The ``frequency`` of each ``value`` per series; ``part`` is the range partition ID, ordered by value."""

    rows: DataFrame
    series: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> Self:
        """Build a frequency table for each column, grouped by ``by``, ignoring null values and group keys."""
        series_keys = ("column_name", *by)
        partitioned_df = count_frequencies(df, columns, by).repartitionByRange(
            *map(quoted, series_keys), "value"
        )
        return cls(
            materialise(
                partitioned_df.withColumn("part", F.spark_partition_id()), "frequencies"
            ),
            series_keys,
        )

    def only(self, columns: Sequence[str]) -> Self:
        return replace(self, rows=self.rows.where(F.col("column_name").isin(*columns)))


def count_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count value frequencies without range partitioning, for statistics that do not need ranks."""
    unpivoted_df = unpivot_columns(df, columns, "double", by).dropna()
    return unpivoted_df.groupBy("column_name", *map(quoted, by), "value").agg(
        F.expr("count(*) AS frequency")
    )


def compute_five_number_summary(frequencies: FrequencyTable) -> DataFrame:
    """Compute n, min_value, q1, median, q3 and max_value per series, using linear interpolation."""
    series_keys = [quoted(name) for name in frequencies.series]
    series_window = f"PARTITION BY {', '.join(series_keys)}"
    target_ranks = [
        "0",
        *(f"{quantile}D * (n - 1)" for quantile in QUARTILES.values()),
        "n - 1",
    ]

    def contains_target_rank(start: str, size: str) -> str:
        return " OR ".join(
            f"({rank} > {start} - 1 AND {rank} < {start} + {size})"
            for rank in target_ranks
        )

    def interpolate(rank: str) -> str:
        lower = f"max(value) FILTER (WHERE rank <= floor({rank}))"
        upper = f"max(value) FILTER (WHERE rank <= ceil({rank}))"
        return f"if({lower} = {upper}, {lower}, {lower} + max({rank} % 1) * ({upper} - {lower}))"

    partition_offsets_df = (
        frequencies.rows.groupBy(*series_keys, "part")
        .agg(F.expr("sum(frequency) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({series_window} ORDER BY part) - size AS start",
            f"sum(size) OVER ({series_window}) AS n",
        )
        .where(contains_target_rank("start", "size"))
    )
    return (
        frequencies.rows.join(partition_offsets_df, [*frequencies.series, "part"])
        .selectExpr(
            "*",
            f"start + sum(frequency) OVER ({series_window}, part ORDER BY value) - frequency AS rank",
        )
        .where(contains_target_rank("rank", "frequency"))
        .groupBy(*series_keys)
        .agg(
            F.expr("max(n) AS n"),
            F.expr("min(value) AS min_value"),
            *(
                F.expr(f"{interpolate(rank)} AS {name}")
                for name, rank in zip(QUARTILES, target_ranks[1:])
            ),
            F.expr("max(value) AS max_value"),
        )
    )


def numeric_profile(frequencies: FrequencyTable, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per column, including empty ones."""
    spark = frequencies.rows.sparkSession
    names_df = spark.range(1).select(
        F.explode(F.lit(list(columns)).cast("array<string>")).alias("column_name")
    )
    moments_df = _compute_moments(frequencies.rows).select("column_name", "mean", "std")
    stats_df = names_df.join(
        compute_five_number_summary(frequencies).join(moments_df, "column_name"),
        "column_name",
        "left",
    )
    return stats_df.selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles in one pass with fixed-size sketches, within a relative rank error of ``rank_error``.

    Each group of input splits merges its sketches and emits evenly spaced quantiles, weighted by its
    row count. The error budget is split equally between the sketches and the quantile spacing.
    """
    num_points = round(2 / rank_error)
    accuracy = round(4 / rank_error)
    percentages = f"from_json('{[(i + 0.5) / num_points for i in range(num_points)]}', 'array<double>')"
    sketch_exprs = ", ".join(
        f"struct(count({name}) AS n, percentile_approx(double({name}), {percentages}, {accuracy}) AS points)"
        for name in map(quoted, columns)
    )
    split_groups = (
        nan_as_null(df)
        .withColumn("_splits", input_split_group_id(df))
        .groupBy("_splits")
    )
    sketches_df = split_groups.agg(
        F.expr(f"array({sketch_exprs}) AS figures")
    ).selectExpr("posexplode(figures)")
    quartiles_df = (
        sketches_df.selectExpr("pos", "col.n", "explode(col.points) AS value")
        .groupBy("pos")
        .agg(
            F.expr(f"sum(n) DIV {num_points} AS n"),
            F.percentile("value", [*QUARTILES.values()], F.col("n")).alias("q"),
        )
    )
    names_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("pos", "column_name")
    )
    quartile_exprs = (f"q[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return names_df.join(quartiles_df, "pos", "left").selectExpr(
        "column_name", "coalesce(n, 0) AS n", *quartile_exprs
    )


def compute_histograms(frequencies: FrequencyTable) -> DataFrame:
    """Compute an equal-width histogram per series, using the larger of the Sturges and Freedman-Diaconis bin counts.

    Empty bins are included. Each bin includes its lower edge, and the last bin also includes the maximum.
    """
    series_keys = [quoted(name) for name in frequencies.series]
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = (
        "ceil(try_divide((max_value - min_value) * cbrt(n), 2 * (q3 - q1)))"
    )
    bin_specs_df = compute_five_number_summary(frequencies).selectExpr(
        *series_keys,
        "if(max_value > min_value, min_value, min_value - 0.5) AS origin",
        "if(max_value > min_value, max_value - min_value, 1) AS extent",
        f"if(max_value > min_value, greatest({sturges}, {freedman_diaconis}), 1) AS bins",
    )
    bin_specs_df = materialise_summary(bin_specs_df, "histogram-layouts")

    # Use decimal division for integer values so that a value on a bin's lower edge stays in that bin.
    bin_index = """
        if(extent < 1e15 AND extent % 1 = 0 AND (value - origin) % 1 = 0,
           (CAST(value - origin AS DECIMAL(15, 0)) * bins) DIV CAST(extent AS DECIMAL(15, 0)),
           floor((value - origin) * bins / extent))"""
    binned_df = lookup_join(
        frequencies.rows, bin_specs_df, frequencies.series
    ).selectExpr(
        *map(quoted, bin_specs_df.columns),
        f"least({bin_index}, bins - 1) AS bin_no",
        "frequency",
    )
    all_bins_df = replicate_rows(bin_specs_df, "bins", "bin_no").withColumn(
        "frequency", F.lit(0)
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*map(quoted, bin_specs_df.columns), "bin_no")
        .agg(F.expr("sum(frequency) AS row_count"))
        .selectExpr(
            *series_keys,
            "int(bin_no) AS bin_no",
            "origin + bin_no * extent / bins AS lo",
            "origin + (bin_no + 1) * extent / bins AS hi",
            "row_count",
        )
    )


def density_curves(
    frequency_df: DataFrame, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a uniform grid from min to max.

    ``frequency_df`` is a frequency table keyed by column_name. Constant columns produce no curve.
    """
    grids_df = (
        _compute_moments(frequency_df)
        .where("max_value > min_value")
        .selectExpr(
            "column_name",
            "n",
            "min_value",
            f"(max_value - min_value) / {num_points - 1:d} AS step",
            "std * pow(n, -0.2D) AS bandwidth",
        )
    )
    # Explode the minimum value over the whole grid so that points far from any value are still emitted.
    radius = (
        f"if(value = min_value, {num_points:d}, {KERNEL_CUTOFF} * bandwidth / step)"
    )
    centre = "(value - min_value) / step"
    grid_indices = f"sequence(int(greatest({centre} - {radius}, 0)), int(least({centre} + {radius} + 1, {num_points - 1:d})))"
    return (
        _join_column_stats(frequency_df, grids_df)
        .withColumn("point_no", F.expr(f"explode({grid_indices})"))
        .selectExpr("*", "min_value + point_no * step AS x")
        .groupBy("column_name", "point_no")
        .agg(
            F.expr("max(x) AS x"),
            F.expr("max(n) AS n"),
            F.expr(
                "sum(frequency * exp(-pow((x - value) / bandwidth, 2) / 2)) / max(n * bandwidth) AS height"
            ),
        )
        .selectExpr(
            "*",
            f"if(height / sqrt(2 * pi()) < {MIN_DENSITY}, 0, height / sqrt(2 * pi())) AS density",
        )
        .selectExpr(
            "column_name", "point_no", "x", "density", "density * n AS rows_per_unit"
        )
    )


def box_statistics(frequencies: FrequencyTable) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and the outlier count per series."""
    low_fence = f"q1 - {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    high_fence = f"q3 + {WHISKER_IQR_FACTOR}D * (q3 - q1)"
    return (
        lookup_join(
            frequencies.rows,
            compute_five_number_summary(frequencies),
            frequencies.series,
        )
        .groupBy(*map(quoted, frequencies.series), "n", *QUARTILES)
        .agg(
            F.expr(
                f"least(min(value) FILTER (WHERE value >= {low_fence}), q1) AS whisker_low"
            ),
            F.expr(
                f"greatest(max(value) FILTER (WHERE value <= {high_fence}), q3) AS whisker_high"
            ),
            F.expr(
                f"sum(if(value < {low_fence} OR value > {high_fence}, frequency, 0)) AS outliers"
            ),
        )
    )


def _compute_moments(frequency_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation per column, using the two-pass algorithm."""
    stats_df = frequency_df.groupBy("column_name").agg(
        F.expr("sum(frequency) AS n"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(
            "least(greatest(sum(value * frequency) / sum(frequency), min(value)), max(value)) AS mean"
        ),
    )
    return (
        _join_column_stats(frequency_df, stats_df)
        .groupBy(*stats_df.columns)
        .agg(
            F.expr(
                "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), n - 1)) AS std"
            )
        )
    )


def _join_column_stats(frequency_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast join the statistics. They have one row per column, so the schema bounds the broadcast size."""
    return frequency_df.join(F.broadcast(stats_df), "column_name")
