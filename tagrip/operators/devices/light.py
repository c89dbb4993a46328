"""Hysteresis thresholding of noisy light readings into a stable high or low signal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import interval_micros
from tagrip.operators.timeline import with_previous_values

# Clear-light counts: the signal goes low below the dark threshold and high above the bright one.
DARK_THRESHOLD = 35
BRIGHT_THRESHOLD = 150


def threshold_level(
    dark: int = DARK_THRESHOLD, bright: int = BRIGHT_THRESHOLD
) -> Column:
    """Return the signal level a reading sets, or null between the thresholds. A failed read counts as 0."""
    light_sql = "coalesce(clear_light, 0)"
    return F.expr(
        f"CASE WHEN {light_sql} > {bright:d} THEN true WHEN {light_sql} < {dark:d} THEN false END"
    )


def compute_light_signal(
    samples: DataFrame, dark: int = DARK_THRESHOLD, bright: int = BRIGHT_THRESHOLD
) -> DataFrame:
    """Return each distinct sample with the resulting ``signal_high``. The signal starts low."""
    return _with_signal_levels(samples, dark, bright).select(
        "device_id", "sampled_at", "clear_light", "signal_high"
    )


def signal_changes(
    samples: DataFrame, dark: int = DARK_THRESHOLD, bright: int = BRIGHT_THRESHOLD
) -> DataFrame:
    """Return the timestamp and new level of each device's signal transitions."""
    transitions = _with_signal_levels(samples, dark, bright).where(
        "signal_high != was_high"
    )
    return transitions.selectExpr(
        "device_id", "sampled_at AS changed_at", "signal_high"
    )


def find_timed_signal_changes(
    samples: DataFrame, dark: int = DARK_THRESHOLD, bright: int = BRIGHT_THRESHOLD
) -> DataFrame:
    """Return signal transitions with ``held_us``, the time since the previous one or the device's first sample."""
    transitions = _with_signal_levels(samples, dark, bright).where(
        "signal_high != was_high"
    )
    transitions = transitions.selectExpr(
        "device_id", "sampled_at AS changed_at", "signal_high", "first_at AS began_at"
    )
    held_us = interval_micros(F.expr("changed_at - coalesce(previous_at, began_at)"))
    return with_previous_values(
        transitions, ["device_id"], "changed_at", costly=True
    ).select("device_id", "changed_at", "signal_high", held_us.alias("held_us"))


def _with_signal_levels(samples: DataFrame, dark: int, bright: int) -> DataFrame:
    level = threshold_level(dark, bright)
    readings = samples.select("device_id", "sampled_at", "clear_light")
    lagged = with_previous_values(
        readings, ["device_id"], "sampled_at", {"was_high": level}
    )
    return lagged.fillna({"was_high": False}).withColumn(
        "signal_high", F.coalesce(level, "was_high")
    )
