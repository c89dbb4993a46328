"""Check statistics on non-survey tables against NumPy and hand-computed examples."""

import numpy as np
import pytest

from tagrip.jobs.attrition import write_report
from tagrip.operators.stats import association, distributions, profile
from tagrip.operators.stats.distributions import FrequencyTable
from tagrip.plans import staff, staff_sql
from tagrip.sources.csv_files import write_csv
from tagrip.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, connect_duckdb, settings


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(2)
    return {
        "smooth.one": rng.normal(1e6, 1, 3001),
        "mostly one value": np.where(
            rng.random(3001) < 0.6, 7.0, rng.exponential(9, 3001)
        ),
        "few`values": rng.integers(0, 4, 3001).astype(float),
    }


@pytest.fixture
def table(spark, samples):
    return spark.createDataFrame(
        [*np.column_stack(list(samples.values())).tolist(), [float("nan"), None, None]],
        list(samples),
    )


def test_quartiles_are_exact_across_range_partitions(spark, table, samples):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        },
    ):
        frequencies = FrequencyTable.of(table, list(samples))
    assert frequencies.rows.select("part").distinct().count() == 23
    expected = [
        (
            name,
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, values in samples.items()
    ]
    assert_same_rows(
        distributions.numeric_profile(frequencies, list(samples)), expected
    )


def test_float_histogram_matches_numpy(table, samples):
    counts, edges = np.histogram(samples["smooth.one"], bins="fd")
    expected = [
        ("smooth.one", index, edges[index], edges[index + 1], int(count))
        for index, count in enumerate(counts)
    ]
    assert_same_rows(
        distributions.compute_histograms(FrequencyTable.of(table, ["smooth.one"])),
        expected,
    )


def test_correlations_handle_constant_and_collinear_columns_across_partitions(spark):
    df = spark.range(2_000_003, numPartitions=7).selectExpr(
        "0.7D AS constant", "hash(id) / 3 AS x", "1e9 + 7 * x AS y"
    )
    actual = (
        association.correlations(df, df.columns)
        .select("column_a", "column_b", "r", "r_masked")
        .collect()
    )
    assert len(actual) == 9
    assert all(
        (r, masked) == (None if "constant" in (a, b) else 1.0, None)
        for a, b, r, masked in actual
    )


def test_nan_is_treated_as_null(table, samples):
    assert [row.null_count for row in profile.summarise_columns(table).collect()] == [
        1,
        1,
        1,
    ]
    assert [
        row.n
        for row in distributions.approximate_quartiles(table, list(samples)).collect()
    ] == [3001] * 3
    expected = [
        (a, b, 3001, np.corrcoef(samples[a], samples[b])[0, 1])
        for a in samples
        for b in samples
    ]
    assert_same_rows(
        association.correlations(table, list(samples)).drop("r_label", "r_masked"),
        expected,
    )


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, tables, data):
    estimates = staff.survey_quartiles_approx(spark, tables(data)).collect()
    assert len(estimates) == 15
    for name, n, *quartiles in estimates:
        values = (
            connect_duckdb(tables(data))
            .sql(f"SELECT {name} FROM employee_survey WHERE {name} IS NOT NULL")
            .fetchall()
        )
        assert n == len(values) and (quartiles == [None] * 3) == (n == 0)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles if n else []):
            assert (np.array(values) < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (np.array(values) <= estimate).sum() >= (quantile - 0.001) * n - 1


@pytest.mark.parametrize(
    ("cells", "dof", "statistic", "p_value"),
    [
        ([[10, 5], [3, 12]], 1, 30 * 90**2 / (15 * 15 * 13 * 17), 0.0271),
        ([[1, 0], [0, 1]], 1, 0.0, 1.0),
        ([[4, 0], [0, 4], [2, 2]], 2, 8.0, 0.0183),
        ([[3, 9]], 0, 0.0, 1.0),
    ],
)
def test_chi_square_matches_hand_computed_values(spark, cells, dof, statistic, p_value):
    rows = [
        (a, b)
        for a, counts in enumerate(cells)
        for b, count in enumerate(counts)
        for _ in range(count)
    ]
    counts_df = association.count_outcomes(
        spark.createDataFrame(rows, "a int, b int"), ["a"], "b"
    )
    assert_same_rows(
        association.chi_square_tests(counts_df, ["a"], "b"),
        [("a", len(rows), dof, statistic, p_value)],
    )


def test_report_writes_all_tables(spark, tables, tmp_path):
    write_csv(
        read_table(spark, tables("awkward"), "employee_survey"), f"{tmp_path}/csv"
    )
    write_report(spark, f"{tmp_path}/csv", f"{tmp_path}/report")
    connect_duckdb(tables("awkward")).execute(
        f"COPY ({staff_sql.STAFF_FROM_CSV}) TO '{tmp_path}/employee_survey.parquet'"
    )
    sql_by_table = {
        "columns": staff_sql.COLUMN_OVERVIEW,
        "numeric_profile": staff_sql.NUMERIC_PROFILE,
        "value_counts": staff_sql.VALUE_COUNTS,
        "correlations": staff_sql.CORRELATIONS,
        "cross_tables": staff_sql.CROSS_TABLES,
        "chi_square_tests": staff_sql.CHI_SQUARE_TESTS,
        "histograms": staff_sql.HISTOGRAMS,
        "density_curves": staff_sql.DENSITY_CURVES,
        "box_statistics": staff_sql.BOX_STATISTICS,
        "attrition_counts": staff_sql.LEAVER_COUNTS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/report/{name}"), sql, tmp_path
        )
