"""Measures of association: numeric correlations, and contingency tables and chi-square tests for categories."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.functions.numbers import chi_square_tail
from tagrip.operators.batches import reduce_matrix
from tagrip.operators.joins import lookup_join
from tagrip.operators.stats.profile import unpivot_columns
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import materialise_summary

CORRELATION_THRESHOLD = 0.3

# Over billions of rows, floating-point error can leave a perfect correlation this far below 1.
_ROUNDING_TOLERANCE = 1e-12


def correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, over the ``n`` rows where both values are present.

    r is null if either column is constant on those rows. ``r_label`` is r rounded to two decimals, and
    ``r_masked`` is r where abs(r) >= ``threshold`` and r != 1, otherwise null.
    """
    numeric_exprs = (
        f"coalesce(double({quoted(name)}), double('nan')) AS c{index}"
        for index, name in enumerate(columns)
    )
    moments = reduce_matrix(
        df.selectExpr(*numeric_exprs), _compute_pairwise_moments, _merge_moments
    )
    records = []
    if moments is not None:
        counts, _, sum_squares, sum_products, mins, maxs = moments
        with np.errstate(all="ignore"):
            r = sum_products / np.sqrt(sum_squares * sum_squares.T)
        r = np.where(
            np.eye(len(r), dtype=bool) | (abs(r) > 1 - _ROUNDING_TOLERANCE),
            np.sign(r),
            r,
        )
        # Floating-point error can give a constant column non-zero variance, so compare min and max instead.
        both_vary = (mins < maxs) & (mins < maxs).T
        records = [
            {
                "column_a": columns[a],
                "column_b": columns[b],
                "n": int(n),
                "r": r[a, b] if both_vary[a, b] else None,
            }
            for (a, b), n in np.ndenumerate(counts)
        ]
    return records_to_df(
        df.sparkSession, records, "column_a string, column_b string, n bigint, r double"
    ).selectExpr(
        "*",
        "round(r, 2) AS r_label",
        f"if(abs(r) >= {float(threshold)}D AND r != 1, r, NULL) AS r_masked",
    )


def count_outcomes(
    df: DataFrame, factors: Sequence[str], outcome_col: str
) -> DataFrame:
    """Count rows as ``n`` per factor, category and outcome, excluding null categories and outcomes."""
    return (
        unpivot_columns(df, factors, "string", [outcome_col])
        .dropna()
        .groupBy(
            F.expr("column_name AS factor"),
            F.expr("value AS category"),
            quoted(outcome_col),
        )
        .agg(F.expr("count(*) AS n"))
    )


def cross_tables(counts: DataFrame, outcome_col: str) -> DataFrame:
    """Compute observed and expected counts for every cell, including empty ones, from count_outcomes output."""
    counts = materialise_summary(counts, "outcome-counts")
    category_totals_df, outcome_shares_df = _compute_marginals(counts, outcome_col)
    cells_df = lookup_join(category_totals_df, outcome_shares_df, ["factor"]).join(
        counts, ["factor", "category", outcome_col], "left"
    )
    return cells_df.selectExpr(
        "factor",
        "category",
        quoted(outcome_col),
        "coalesce(n, 0) AS observed",
        "category_n * outcome_share AS expected",
    )


def chi_square_tests(
    counts: DataFrame, factors: Sequence[str], outcome_col: str
) -> DataFrame:
    """Run a chi-square test of independence per factor from count_outcomes output.

    Yates' correction is applied to 2 x 2 tables. Empty cells are never materialised: each contributes
    its expected count to the statistic, and these sum to the total minus the expected counts of the
    non-empty cells.
    """
    counts = materialise_summary(counts, "outcome-counts")
    category_totals_df, outcome_shares_df = _compute_marginals(counts, outcome_col)
    cells_df = lookup_join(
        lookup_join(counts, category_totals_df, ["factor", "category"]),
        outcome_shares_df,
        ["factor", outcome_col],
    )
    factor_stats_df = (
        cells_df.selectExpr("*", "category_n * outcome_share AS expected")
        .groupBy("factor")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr(
                "int((round(sum(n / category_n)) - 1) * (max(outcomes) - 1)) AS dof"
            ),
            F.expr("sum(pow(n - expected, 2) / expected) AS of_filled"),
            F.expr(
                "if(count(*) < round(sum(n / category_n)) * max(outcomes), sum(n - expected), 0) AS of_empty"
            ),
            F.expr("max(abs(n - expected)) AS deviation"),
        )
    )
    # All four cells of a 2 x 2 table have the same absolute deviation, so the correction is a single multiplier.
    yates_correction_sql = "if(deviation > 0.5, pow(1 - 0.5 / deviation, 2), 0)"
    factors_df = counts.sparkSession.range(1).select(
        F.explode(F.lit(list(factors))).alias("factor")
    )
    return (
        factors_df.join(factor_stats_df, "factor", "left")
        .selectExpr(
            "factor",
            "coalesce(total, 0) AS n",
            "dof",
            f"(of_filled + of_empty) * CASE dof WHEN 0 THEN 0 WHEN 1 THEN {yates_correction_sql} ELSE 1 END AS statistic",
        )
        .withColumn("p_value", F.round(chi_square_tail("statistic", "dof"), 4))
    )


def _compute_pairwise_moments(block: np.ndarray) -> np.ndarray:
    """Return six matrices whose entry (a, b) describes column a over the rows where both a and b are present.

    In order: count, mean, centred sum of squares, centred sum of cross-products, minimum and maximum.
    """
    values = np.ascontiguousarray(block.T)
    valid_mask = (~np.isnan(values)).astype(float)
    zero_filled = np.where(np.isnan(values), 0, values)
    counts = valid_mask @ valid_mask.T
    means = zero_filled @ valid_mask.T / np.maximum(counts, 1)
    sum_squares, sum_products, mins, maxs = np.empty((4, *counts.shape))
    for b, has_b in enumerate(valid_mask > 0):
        deviations = (zero_filled - means[:, b, None]) * (valid_mask * has_b)
        sum_squares[:, b] = np.einsum("an,an->a", deviations, deviations)
        sum_products[:, b] = np.einsum(
            "an,an->a", deviations, zero_filled[b] - means[b, :, None]
        )
        mins[:, b] = np.fmin.reduce(values, axis=1, initial=np.inf, where=has_b)
        maxs[:, b] = np.fmax.reduce(values, axis=1, initial=-np.inf, where=has_b)
    return np.array([counts, means, sum_squares, sum_products, mins, maxs])


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    counts = first[0] + second[0]
    mean_delta = second[1] - first[1]
    second_weight = second[0] / np.maximum(counts, 1)
    sum_squares, sum_products = (
        first[2:4]
        + second[2:4]
        + first[0] * second_weight * mean_delta * np.array([mean_delta, mean_delta.T])
    )
    mins = np.minimum(first[4], second[4])
    maxs = np.maximum(first[5], second[5])
    return np.array(
        [
            counts,
            first[1] + second_weight * mean_delta,
            sum_squares,
            sum_products,
            mins,
            maxs,
        ]
    )


def _compute_marginals(
    counts: DataFrame, outcome_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each category's total and each outcome's share of its factor's rows."""
    category_totals_df = counts.groupBy("factor", "category").agg(
        F.expr("sum(n) AS category_n")
    )
    outcome_totals_df = counts.groupBy("factor", quoted(outcome_col)).agg(
        F.expr("sum(n) AS outcome_n")
    )
    factor_totals_df = outcome_totals_df.groupBy("factor").agg(
        F.expr("sum(outcome_n) AS factor_n"), F.expr("count(*) AS outcomes")
    )
    joined_df = lookup_join(outcome_totals_df, factor_totals_df, ["factor"])
    return category_totals_df, joined_df.selectExpr(
        "factor",
        quoted(outcome_col),
        "outcome_n / factor_n AS outcome_share",
        "outcomes",
    )
