"""DuckDB SQL equivalents of the employee survey queries."""

_FACTORS = "business_travel department education_field gender job_role marital_status over18 over_time".split()
_STRING_COLUMNS = ["attrition", *_FACTORS]
_COLUMNS = """employee_number age attrition business_travel department distance_from_home education education_field
    employee_count environment_satisfaction gender job_involvement job_role job_satisfaction marital_status
    monthly_income over18 over_time performance_rating relationship_satisfaction standard_hours total_working_years
    work_life_balance years_at_company""".split()
_NUMERIC_COLUMNS = [name for name in _COLUMNS if name not in _STRING_COLUMNS]
_CORRELATION_COLUMNS = [
    name
    for name in _NUMERIC_COLUMNS
    if name not in ("employee_count", "employee_number", "standard_hours")
]
_DISTRIBUTION_COLUMNS = [
    "age",
    "distance_from_home",
    "monthly_income",
    "years_at_company",
    "total_working_years",
]
_COUNT_PLOT_COLUMNS = [
    "over_time",
    "work_life_balance",
    "job_satisfaction",
    "gender",
    "relationship_satisfaction",
]
_QUARTILE_EXPRS = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"


def _cells(columns: list[str], value_type: str, table: str = "employee_survey") -> str:
    cast_exprs = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"(SELECT *, unnest({columns}) AS column_name, unnest([{cast_exprs}]) AS value FROM {table})"


def _correlations_sql(table: str) -> str:
    unpivot_sql = f"(SELECT * RENAME (column_name AS column_a, value AS a) FROM {_cells(_CORRELATION_COLUMNS, 'DOUBLE', table)})"
    return f"""
    SELECT *, round(r, 2) AS r_label, CASE WHEN abs(r) >= 0.3 AND r < 1 - 1e-14 THEN r END AS r_masked
    FROM (
        SELECT column_a, column_name AS column_b, count(a + value) AS n, nullif(corr(a, value), 'nan'::DOUBLE) AS r
        FROM {_cells(_CORRELATION_COLUMNS, "DOUBLE", unpivot_sql)} GROUP BY ALL
    )"""


def _contingency_tables_sql(table: str) -> str:
    return f"""
    WITH counts AS (
        SELECT column_name AS factor, value AS category, attrition, count(*) AS n
        FROM {_cells(_FACTORS, "VARCHAR", table)} WHERE value IS NOT NULL AND attrition IS NOT NULL GROUP BY ALL
    )
    SELECT factor, category, attrition, coalesce(n, 0) AS observed, in_category * with_outcome / total AS expected
    FROM (SELECT factor, category, sum(n) AS in_category FROM counts GROUP BY ALL)
    JOIN (SELECT factor, attrition, sum(n) AS with_outcome FROM counts GROUP BY ALL) USING (factor)
    JOIN (SELECT factor, sum(n) AS total FROM counts GROUP BY ALL) USING (factor)
    LEFT JOIN counts USING (factor, category, attrition)"""


def _chi_square_tests_sql(table: str) -> str:
    return f"""
    WITH cells AS ({_contingency_tables_sql(table)}), shapes AS (
        SELECT factor, (count(DISTINCT category) - 1) * (count(DISTINCT attrition) - 1) AS dof FROM cells GROUP BY ALL
    ), tests AS (
        SELECT factor, dof, sum(observed) AS n,
               sum(pow(greatest(abs(observed - expected) - 0.5 * (dof = 1)::INT, 0), 2) / expected) AS statistic
        FROM cells JOIN shapes USING (factor) GROUP BY factor, dof
    )
    SELECT factor, coalesce(n, 0)::BIGINT AS n, dof::INT AS dof, statistic,
           CASE WHEN dof = 0 OR statistic = 0 THEN 1 ELSE abs(round(1 - list_sum(list_transform(
               range(statistic::BIGINT + 200),
               lambda k: exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
           )), 4)) END AS p_value
    FROM (SELECT unnest({_FACTORS}) AS factor) LEFT JOIN tests USING (factor)"""


STAFF_FROM_CSV = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)}) FROM employee_survey"""

PREVIEW = f"""
SELECT row_number() OVER (ORDER BY employee_number, {", ".join(_STRING_COLUMNS)})::INT AS pos, {", ".join(_STRING_COLUMNS)}
FROM employee_survey QUALIFY pos <= 5"""

COLUMN_OVERVIEW = f"""
SELECT column_name, list_position({_COLUMNS}, column_name)::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END AS data_type,
       CASE column_type WHEN 'VARCHAR' THEN 'text' ELSE 'number' END AS type_class,
       (SELECT count(*) FROM employee_survey) - count(value) AS null_count, count(value) AS filled_count
FROM (DESCRIBE employee_survey) LEFT JOIN {_cells(_COLUMNS, "VARCHAR")} USING (column_name)
GROUP BY column_name, column_type"""

NUMERIC_PROFILE = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       {_QUARTILE_EXPRS}, max(value) AS max_value
FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN {_cells(_NUMERIC_COLUMNS, "DOUBLE")} USING (column_name)
GROUP BY column_name"""

VALUE_COUNTS = f"SELECT column_name, value AS category, count(*) AS n FROM {_cells(_STRING_COLUMNS, 'VARCHAR')} GROUP BY ALL"

_RATING_LABEL_MAP = "MAP {1: 'Low', 2: 'Medium', 3: 'High', 4: 'Very High'}"

DECODED_ORDINALS = f"""
SELECT employee_number,
       (MAP {{1: 'Below College', 2: 'College', 3: 'Bachelor', 4: 'Master', 5: 'Doctor'}})[education] AS education,
       ({_RATING_LABEL_MAP})[environment_satisfaction] AS environment_satisfaction,
       ({_RATING_LABEL_MAP})[job_involvement] AS job_involvement,
       ({_RATING_LABEL_MAP})[job_satisfaction] AS job_satisfaction,
       (MAP {{1: 'Low', 2: 'Good', 3: 'Excellent', 4: 'Outstanding'}})[performance_rating] AS performance_rating,
       ({_RATING_LABEL_MAP})[relationship_satisfaction] AS relationship_satisfaction,
       (MAP {{1: 'Bad', 2: 'Good', 3: 'Better', 4: 'Best'}})[work_life_balance] AS work_life_balance
FROM employee_survey"""

CORRELATIONS = _correlations_sql("employee_survey")

HISTOGRAMS = f"""
WITH cells AS (
    SELECT column_name, value FROM {_cells(_DISTRIBUTION_COLUMNS, "BIGINT")} WHERE value IS NOT NULL
), layouts AS (
    SELECT column_name, low, CASE WHEN extent = 0 THEN low - 0.5 ELSE low END::DOUBLE AS origin,
           greatest(extent, 1) AS width,
           CASE WHEN extent = 0 THEN 1
                ELSE greatest(ceil(log2(n) + 1), ceil(extent * cbrt(n) / nullif(2 * (q3 - q1), 0))) END::BIGINT AS bins
    FROM (
        SELECT column_name, count(*) AS n, min(value) AS low, max(value) - min(value) AS extent, {_QUARTILE_EXPRS}
        FROM cells GROUP BY column_name
    )
), filled AS (
    SELECT column_name, least((value - low) * bins // width, bins - 1) AS bin_no, count(*) AS row_count
    FROM cells JOIN layouts USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no::INT AS bin_no, origin + bin_no * width / bins AS lo,
       origin + (bin_no + 1) * width / bins AS hi, coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layouts) LEFT JOIN filled USING (column_name, bin_no)"""

DENSITY_CURVES = f"""
WITH cells AS (
    SELECT column_name, value FROM {_cells(_DISTRIBUTION_COLUMNS, "DOUBLE")} WHERE value IS NOT NULL
), grid AS (
    SELECT column_name, n, h, point_no, low + point_no * (high - low) / 199 AS x
    FROM (
        SELECT column_name, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
               min(value) AS low, max(value) AS high, unnest(range(200))::INT AS point_no
        FROM cells GROUP BY column_name HAVING min(value) < max(value)
    )
), heights AS (
    SELECT column_name, point_no, x, n, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN cells USING (column_name) GROUP BY ALL
)
SELECT column_name, point_no, x, CASE WHEN height < 1e-15 THEN 0 ELSE height END AS density,
       density * n AS rows_per_unit
FROM heights"""

CROSS_TABLES = _contingency_tables_sql("employee_survey")

CHI_SQUARE_TESTS = _chi_square_tests_sql("employee_survey")

LEAVER_COUNTS = f"""
SELECT factor, category, attrition, count(*) AS n
FROM (
    SELECT column_name AS factor, value AS category, attrition FROM {_cells(_COUNT_PLOT_COLUMNS, "VARCHAR")}
    UNION ALL
    SELECT 'all', 'all', attrition FROM employee_survey
)
WHERE category IS NOT NULL AND attrition IS NOT NULL GROUP BY ALL"""

BOX_STATISTICS = f"""
WITH cells AS (
    SELECT column_name, attrition, value FROM {_cells(["age", "monthly_income", "distance_from_home"], "DOUBLE")}
    WHERE value IS NOT NULL
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN (SELECT column_name, attrition, {_QUARTILE_EXPRS} FROM cells GROUP BY ALL) USING (column_name, attrition)
)
SELECT column_name, attrition, count(*) AS n, q1, median, q3, least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY column_name, attrition, q1, median, q3"""

HEADLINE_FIGURES = f"""
WITH staff AS ({STAFF_FROM_CSV})
SELECT 'missing' AS section, column_name AS subject, ((SELECT count(*) FROM staff) - count(value))::DOUBLE AS figure
FROM (SELECT unnest({_COLUMNS}) AS column_name) LEFT JOIN {_cells(_COLUMNS, "VARCHAR", "staff")} USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'mean', column_name, avg(value)
FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN {_cells(_NUMERIC_COLUMNS, "DOUBLE", "staff")} USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'attrition', attrition, count(*) FROM staff WHERE attrition IS NOT NULL GROUP BY attrition
UNION ALL
SELECT 'correlation', column_a || ',' || column_b, r FROM ({_correlations_sql("staff")})
WHERE column_a < column_b AND r_masked IS NOT NULL
UNION ALL
SELECT 'p_value', factor, p_value FROM ({_chi_square_tests_sql("staff")})"""
