"""Attrition analysis comparing employees who left with those who stayed."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.operators.stats.association import (
    chi_square_tests,
    correlations,
    cross_tables,
    count_outcomes,
)
from tagrip.operators.stats.distributions import (
    FrequencyTable,
    box_statistics,
    density_curves,
    compute_histograms,
    numeric_profile,
)
from tagrip.operators.stats.profile import (
    summarise_columns,
    get_numeric_columns,
    get_text_columns,
    value_counts,
)
from tagrip.session import run_concurrently
from tagrip.sources.csv_files import read_csv
from tagrip.sources.scratch import materialise, write_and_read

STAFF_SCHEMA = """employee_number bigint, age int, attrition string, business_travel string, department string,
    distance_from_home int, education int, education_field string, employee_count int, environment_satisfaction int,
    gender string, job_involvement int, job_role string, job_satisfaction int, marital_status string,
    monthly_income int, over18 string, over_time string, performance_rating int, relationship_satisfaction int,
    standard_hours int, total_working_years int, work_life_balance int, years_at_company int"""

# Labels for the questionnaire's ordinal codes, which start at 1.
_LOW_TO_VERY_HIGH = ("Low", "Medium", "High", "Very High")
ORDINAL_LABELS = {
    "education": ("Below College", "College", "Bachelor", "Master", "Doctor"),
    "environment_satisfaction": _LOW_TO_VERY_HIGH,
    "job_involvement": _LOW_TO_VERY_HIGH,
    "job_satisfaction": _LOW_TO_VERY_HIGH,
    "performance_rating": ("Low", "Good", "Excellent", "Outstanding"),
    "relationship_satisfaction": _LOW_TO_VERY_HIGH,
    "work_life_balance": ("Bad", "Good", "Better", "Best"),
}

# Column selections for each part of the analysis.
TARGET_COLUMN = "attrition"
CORRELATION_EXCLUDED_COLUMNS = ("employee_count", "employee_number", "standard_hours")
TESTED_FACTORS = (
    "business_travel",
    "department",
    "education_field",
    "gender",
    "job_role",
    "marital_status",
    "over18",
    "over_time",
)
COUNTED_FACTORS = (
    "over_time",
    "work_life_balance",
    "job_satisfaction",
    "gender",
    "relationship_satisfaction",
)
HISTOGRAM_COLUMNS = (
    "age",
    "distance_from_home",
    "monthly_income",
    "years_at_company",
    "total_working_years",
)
BOX_COLUMNS = ("age", "monthly_income", "distance_from_home")


def compute_correlations(staff_df: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, excluding the id and constant columns."""
    return correlations(
        staff_df, get_numeric_columns(staff_df, exclude=CORRELATION_EXCLUDED_COLUMNS)
    )


def count_attrition_by_factor(staff_df: DataFrame) -> DataFrame:
    """Count employees by attrition status, overall (as factor 'all') and for each of ``COUNTED_FACTORS``."""
    return count_outcomes(
        staff_df.withColumn("all", F.lit("all")),
        ["all", *COUNTED_FACTORS],
        TARGET_COLUMN,
    )


def write_report(spark: SparkSession, csv_dir: str, report_dir: str) -> DataFrame:
    """Run the analysis on CSV files, write the report tables to a new directory, and return summary metrics."""
    staff_df = materialise(read_csv(spark, csv_dir, STAFF_SCHEMA), "staff")
    numeric_cols = get_numeric_columns(staff_df)
    frequencies = FrequencyTable.of(staff_df, numeric_cols)
    outcome_counts = count_outcomes(staff_df, TESTED_FACTORS, TARGET_COLUMN)
    builders = {
        "columns": lambda: summarise_columns(staff_df),
        "numeric_profile": lambda: numeric_profile(frequencies, numeric_cols),
        "value_counts": lambda: value_counts(staff_df, get_text_columns(staff_df)),
        "correlations": lambda: compute_correlations(staff_df),
        "cross_tables": lambda: cross_tables(outcome_counts, TARGET_COLUMN),
        "chi_square_tests": lambda: chi_square_tests(
            outcome_counts, TESTED_FACTORS, TARGET_COLUMN
        ),
        "histograms": lambda: compute_histograms(frequencies.only(HISTOGRAM_COLUMNS)),
        "density_curves": lambda: density_curves(
            frequencies.only(HISTOGRAM_COLUMNS).rows
        ),
        "box_statistics": lambda: box_statistics(
            FrequencyTable.of(staff_df, BOX_COLUMNS, by=[TARGET_COLUMN])
        ),
        "attrition_counts": lambda: count_attrition_by_factor(staff_df),
    }

    def write_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_and_read(build(), f"{report_dir}/{name}")

    return _summary_metrics(
        run_concurrently(
            spark,
            {
                name: partial(write_table, name, build)
                for name, build in builders.items()
            },
        )
    )


def _summary_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    unmasked_pairs_df = tables["correlations"].where(
        "column_a < column_b AND r_masked IS NOT NULL"
    )
    sections = {
        "missing": (tables["columns"], "column_name", "null_count"),
        "mean": (tables["numeric_profile"], "column_name", "mean"),
        "attrition": (
            tables["attrition_counts"].where("factor = 'all'"),
            TARGET_COLUMN,
            "n",
        ),
        "correlation": (unmasked_pairs_df, "column_a || ',' || column_b", "r"),
        "p_value": (tables["chi_square_tests"], "factor", "p_value"),
    }
    metric_dfs = (
        df.selectExpr(
            f"'{section}' AS section",
            f"{subject_expr} AS subject",
            f"double({metric_col}) AS figure",
        )
        for section, (df, subject_expr, metric_col) in sections.items()
    )
    return reduce(DataFrame.union, metric_dfs)
