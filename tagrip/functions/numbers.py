"""Numeric predicates, deterministic random sampling and the chi-square distribution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagrip.functions.names import quoted


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite, and false or null otherwise."""
    return F.expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


def all_elements_finite(column: str) -> Column:
    """Check that no element of the array column is null, NaN or infinite."""
    return F.expr(f"forall({quoted(column)}, entry -> abs(entry) < double('inf'))")


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double of moderate magnitude, avoiding the decimal conversion that round() performs."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the seed and the key columns.

    Unlike rand(), it does not depend on row order or partitioning, so a task that is
    retried after an executor failure produces the same values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def chi_square_tail(statistic_col: str, dof_col: str) -> Column:
    """Compute the chi-square upper-tail probability (p-value) from a statistic and its degrees of freedom.

    With a = dof / 2 and x = statistic / 2, the lower tail is x^a e^-x / Gamma(a + 1) times the
    sum of x^n / ((a + 1) ... (a + n)). Gamma is approximated by Stirling's series at z = a + 9. In the
    extreme tail, where the sum would overflow, the result is 0 to double precision.
    """
    a = f"({quoted(dof_col)} / 2)"
    x = f"({quoted(statistic_col)} / 2)"
    z = f"({a} + 9)"
    log_gamma = f"""
        ({z} - 0.5) * ln({z}) - {z} + ln(2 * pi()) / 2
        + 1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)) - 1 / (1680 * pow({z}, 7))
        - aggregate(sequence(1, 8), 0D, (total, n) -> total + ln({a} + n))"""
    series = f"aggregate(sequence(int(24 * sqrt({x})) + 100, 1), 1D, (total, n) -> 1 + total * {x} / ({a} + n))"
    return F.expr(f"""
        CASE WHEN {a} = 0 OR {x} <= 0 THEN 1D
             WHEN {x} > {a} + 10 * sqrt({a}) + 40 THEN 0D
             WHEN {x} > 0 THEN greatest(0D, 1 - exp({a} * ln({x}) - {x} - ({log_gamma})) * {series})
        END""")
