"""Alerts and gesture sessions from runs of proximity readings. A failed read counts as 0.

Each run is keyed by the last preceding reading that is not part of it, then reduced with a
regular aggregation, so a run of any length is distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.timeline import with_previous_values

# The sensor's default alert thresholds, and the registers that configure them.
LOW_THRESHOLD = 0
HIGH_THRESHOLD = 50
LOW_THRESHOLD_REGISTER = 137
HIGH_THRESHOLD_REGISTER = 139

# A gesture session opens above the first value and closes below the second.
SESSION_OPEN_THRESHOLD = 40
SESSION_CLOSE_THRESHOLD = 30


def detect_alerts(
    samples: DataFrame, low: int = LOW_THRESHOLD, high: int = HIGH_THRESHOLD
) -> DataFrame:
    """Return one row per run of two or more out-of-range readings. The second reading raises the alert."""
    runs = _find_out_of_range_runs(samples, low, high)
    return runs.select(
        "device_id", "started_at", "raised_at", "last_at", "sample_count", "peak"
    )


def raised_alerts(
    samples: DataFrame, low: int = LOW_THRESHOLD, high: int = HIGH_THRESHOLD
) -> DataFrame:
    """Return each alert as of the time it was raised: its first two timestamps and the second reading."""
    return _find_out_of_range_runs(samples, low, high).select(
        "device_id", "started_at", "raised_at", "proximity"
    )


def detect_configured_alerts(samples: DataFrame, calls: DataFrame) -> DataFrame:
    """Detect alerts using the latest thresholds written to each device at or before each reading."""
    writes = calls.where(
        f"kind = 'write' AND target IN ({LOW_THRESHOLD_REGISTER}, {HIGH_THRESHOLD_REGISTER}) AND val BETWEEN 0 AND 255"
    ).selectExpr(
        "device_id",
        "called_at AS sampled_at",
        f"if(target = {LOW_THRESHOLD_REGISTER}, val, NULL) AS low",
        f"if(target = {HIGH_THRESHOLD_REGISTER}, val, NULL) AS high",
    )
    events = _select_readings(samples).unionByName(writes, allowMissingColumns=True)
    events = events.withColumn("is_reading", F.isnotnull("proximity"))
    lag_exprs = {"set_low": F.col("low"), "set_high": F.col("high")}
    lagged = with_previous_values(
        events, ["device_id"], "sampled_at", lag_exprs, ties=["is_reading"]
    )
    flagged = lagged.where("is_reading").selectExpr(
        "device_id",
        "sampled_at",
        f"coalesce(set_low, {LOW_THRESHOLD}) AS low_threshold",
        f"coalesce(set_high, {HIGH_THRESHOLD}) AS high_threshold",
        "proximity < low_threshold OR proximity > high_threshold AS outside",
    )
    return _aggregate_persistent_runs(
        flagged,
        "min_by(low_threshold, sampled_at) AS low_threshold",
        "min_by(high_threshold, sampled_at) AS high_threshold",
        costly=True,
    )


def sessionise(
    samples: DataFrame,
    open_above: int = SESSION_OPEN_THRESHOLD,
    close_below: int = SESSION_CLOSE_THRESHOLD,
) -> DataFrame:
    """Build sessions from a reading above ``open_above`` up to, but excluding, the next one below ``close_below``."""
    if close_below > open_above:
        raise ValueError("a session cannot close above the level at which it opens")
    is_opening = f"proximity > {open_above:d}"
    is_closing = f"proximity < {close_below:d}"
    lag_exprs = {
        "was_open": F.expr(
            f"CASE WHEN {is_opening} THEN true WHEN {is_closing} THEN false END"
        ),
        "closed_at": F.expr(f"if({is_closing}, sampled_at, NULL)"),
    }
    return (
        with_previous_values(
            _select_readings(samples), ["device_id"], "sampled_at", lag_exprs
        )
        .where(f"was_open OR {is_opening}")
        .groupBy("device_id", "closed_at")
        .agg(
            F.expr("min(sampled_at) AS started_at"),
            F.expr(f"max(sampled_at) FILTER (WHERE {is_closing}) AS ended_at"),
            F.expr(f"count_if(NOT {is_closing}) AS sample_count"),
            F.expr("max(proximity) AS peak"),
        )
        .drop("closed_at")
    )


def _select_readings(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "device_id", "sampled_at", "coalesce(proximity, 0) AS proximity"
    )


def _find_out_of_range_runs(samples: DataFrame, low: int, high: int) -> DataFrame:
    skip_first_filter = "FILTER (WHERE previous_at IS DISTINCT FROM calm_at)"
    return _aggregate_persistent_runs(
        _select_readings(samples).selectExpr(
            "*", f"proximity NOT BETWEEN {low:d} AND {high:d} AS outside"
        ),
        f"min(sampled_at) {skip_first_filter} AS raised_at",
        f"min_by(proximity, sampled_at) {skip_first_filter} AS proximity",
        "max(proximity) AS peak",
    )


def _aggregate_persistent_runs(
    flagged: DataFrame, *agg_exprs: str, costly: bool = False
) -> DataFrame:
    """Aggregate runs of at least two readings flagged ``outside``, adding the SQL aggregates in ``agg_exprs``."""
    lag_exprs = {"calm_at": F.expr("if(outside, NULL, sampled_at)")}
    return (
        with_previous_values(
            flagged, ["device_id"], "sampled_at", lag_exprs, costly=costly
        )
        .where("outside")
        .groupBy("device_id", "calm_at")
        .agg(
            F.expr("min(sampled_at) AS started_at"),
            F.expr("max(sampled_at) AS last_at"),
            F.expr("count(*) AS sample_count"),
            *map(F.expr, agg_exprs),
        )
        .where("sample_count >= 2")
        .drop("calm_at")
    )
