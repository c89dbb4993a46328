"""Queries over the employee survey: individual attrition analyses and the end-to-end report."""

from pyspark.sql import DataFrame, SparkSession

from tagrip.jobs import attrition
from tagrip.jobs.attrition import (
    BOX_COLUMNS,
    HISTOGRAM_COLUMNS,
    ORDINAL_LABELS,
    TARGET_COLUMN,
    TESTED_FACTORS,
)
from tagrip.operators.stats import association, distributions, profile
from tagrip.operators.stats.distributions import FrequencyTable
from tagrip.sources.csv_files import read_csv, write_csv
from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.tables import read_table


def survey_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the survey to CSV and read it back with an explicit schema."""
    return read_csv(spark, _export_survey_csv(spark, data_dir), attrition.STAFF_SCHEMA)


def survey_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns for the first five employees."""
    survey = _read_employee_survey(spark, data_dir)
    return profile.preview(
        survey, profile.get_text_columns(survey), order_by=["employee_number"]
    )


def survey_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and number of missing values."""
    return profile.summarise_columns(_read_employee_survey(spark, data_dir))


def survey_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    survey = _read_employee_survey(spark, data_dir)
    numeric_columns = profile.get_numeric_columns(survey)
    return distributions.numeric_profile(
        FrequencyTable.of(survey, numeric_columns), numeric_columns
    )


def survey_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in a single pass."""
    survey = _read_employee_survey(spark, data_dir)
    return distributions.approximate_quartiles(
        survey, profile.get_numeric_columns(survey)
    )


def survey_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each text column, including nulls."""
    survey = _read_employee_survey(spark, data_dir)
    return profile.value_counts(survey, profile.get_text_columns(survey))


def survey_decode_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employee's ordinal codes to their text labels."""
    return profile.decode_ordinals(
        _read_employee_survey(spark, data_dir).select(
            "employee_number", *ORDINAL_LABELS
        ),
        ORDINAL_LABELS,
    )


def survey_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and flag notable correlations."""
    return attrition.compute_correlations(_read_employee_survey(spark, data_dir))


def survey_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age, distance, income, tenure and working years."""
    return distributions.compute_histograms(
        FrequencyTable.of(_read_employee_survey(spark, data_dir), HISTOGRAM_COLUMNS)
    )


def survey_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed density curves of age, distance, income, tenure and working years."""
    return distributions.density_curves(
        distributions.count_frequencies(
            _read_employee_survey(spark, data_dir), HISTOGRAM_COLUMNS
        )
    )


def attrition_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables of observed and expected attrition counts for each of eight factors."""
    return association.cross_tables(
        _count_outcomes_by_factor(spark, data_dir), TARGET_COLUMN
    )


def attrition_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between attrition and each of eight factors."""
    return association.chi_square_tests(
        _count_outcomes_by_factor(spark, data_dir), TESTED_FACTORS, TARGET_COLUMN
    )


def attrition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by attrition status, overall and by overtime, work-life balance, satisfaction and gender."""
    return attrition.count_attrition_by_factor(_read_employee_survey(spark, data_dir))


def attrition_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outliers of age, income and distance by attrition status."""
    return distributions.box_statistics(
        FrequencyTable.of(
            _read_employee_survey(spark, data_dir), BOX_COLUMNS, by=[TARGET_COLUMN]
        )
    )


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full attrition analysis on a CSV export, write the result tables and return the summary metrics."""
    return attrition.write_report(
        spark,
        _export_survey_csv(spark, data_dir),
        new_scratch_path(spark, "attrition-report"),
    )


def _read_employee_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_survey")


def _count_outcomes_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return association.count_outcomes(
        _read_employee_survey(spark, data_dir), TESTED_FACTORS, TARGET_COLUMN
    )


def _export_survey_csv(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_scratch_path(spark, "staff-csv")
    write_csv(_read_employee_survey(spark, data_dir), csv_dir)
    return csv_dir
