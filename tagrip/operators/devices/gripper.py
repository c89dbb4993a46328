"""Reconstruction of a gripper's state machine from its two logged inputs.

``in_b`` selects the measuring state; otherwise ``in_a`` selects closing. The initial state is measuring.
With no input for the idle timeout, the gripper enters the waiting state. A null input is inactive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import interval_micros
from tagrip.operators.devices.light import threshold_level
from tagrip.operators.throttle import throttle
from tagrip.operators.timeline import with_previous_values, deduplicate_skewed_slices

MEASURING, CLOSING, WAITING = 0, 1, 2

# Controller timings, and servo pulse widths in microseconds.
IDLE_TIMEOUT = timedelta(milliseconds=200)
MEASURING_PERIOD = timedelta(milliseconds=150)
OPEN_PULSE = 700
CLOSED_PULSE = 2400

_COMMANDED_STATE_SQL = f"CASE WHEN in_b THEN {MEASURING} WHEN in_a THEN {CLOSING} END"


def throttled_samples(
    samples: DataFrame, period: timedelta = MEASURING_PERIOD
) -> DataFrame:
    """Keep samples that are at least ``period`` after the last accepted one, adding ``gap_us``."""
    readings = deduplicate_skewed_slices(
        samples.select("device_id", "sampled_at", "clear_light"),
        ["device_id"],
        "sampled_at",
    )
    return (
        throttle(readings, "device_id", "sampled_at", period)
        .where("accepted")
        .drop("accepted")
    )


def find_idle_gaps(samples: DataFrame, timeout: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Find consecutive inputs more than ``timeout`` apart. ``idle_us`` is the time in excess of the timeout."""
    inputs = samples.where("in_a OR in_b").select("device_id", "sampled_at")
    idle_us = interval_micros(F.expr("sampled_at - previous_at") - F.lit(timeout))
    return (
        with_previous_values(inputs, ["device_id"], "sampled_at")
        .withColumn("idle_us", idle_us)
        .where("idle_us > 0")
        .selectExpr(
            "device_id",
            "previous_at AS last_input_at",
            "sampled_at AS next_input_at",
            "idle_us",
        )
    )


def state_changes(samples: DataFrame, timeout: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return each device's initial state and every state transition, with ``previous_state``.

    The waiting state begins exactly when the timeout expires. ``known_at`` is the timestamp of the
    sample at which the transition is detected.
    """
    transitions_sql = f"""
        inline(array(
            struct(deadline AS changed_at, if(timed_out, {WAITING}, NULL) AS state, last_command AS previous_state),
            struct(sampled_at AS changed_at, command AS state, state_before AS previous_state)))"""
    return (
        _with_previous_state(samples, timeout)
        .selectExpr("device_id", transitions_sql, "sampled_at AS known_at")
        .where("state IS NOT NULL AND state IS DISTINCT FROM previous_state")
    )


def compute_state_durations(
    samples: DataFrame, timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Compute the entry count and total duration per device and state, up to the last sample."""
    # Split the time since the previous sample at the deadline; a new command has no duration yet.
    durations_sql = f"""
        inline(array(
            struct(last_command AS state, false AS entered, least(deadline, sampled_at) - previous_at AS spent),
            struct({WAITING} AS state, timed_out AS entered, sampled_at - greatest(deadline, previous_at) AS spent),
            struct(command AS state, command IS DISTINCT FROM state_before AS entered, NULL AS spent)))"""
    return (
        _with_previous_state(samples, timeout)
        .selectExpr("device_id", durations_sql)
        .where("state IS NOT NULL AND (entered OR spent > INTERVAL 0 SECONDS)")
        .groupBy("device_id", "state")
        .agg(
            F.expr("count_if(entered) AS entries"),
            F.sum(F.zeroifnull(interval_micros(F.col("spent")))).alias("total_us"),
        )
    )


def replay_control_loop(
    samples: DataFrame,
    timeout: timedelta = IDLE_TIMEOUT,
    period: timedelta = MEASURING_PERIOD,
) -> DataFrame:
    """Return each distinct sample with the resulting state, measurement flag, output signal and servo pulse.

    Light is measured only in the measuring state, at most once per ``period``. The signal follows
    the measurements and is forced low in other states. The waiting state leaves the servo unchanged.
    """
    states = _with_commands(samples, timeout, "clear_light").selectExpr(
        "device_id",
        "sampled_at",
        "clear_light",
        "slice_no",
        f"coalesce(command, if(sampled_at >= deadline, {WAITING}, last_command)) AS state",
        f"if(coalesce(command, last_command) = {CLOSING}, {CLOSED_PULSE}, {OPEN_PULSE}) AS pulse_us",
    )
    is_measuring = F.expr(f"state = {MEASURING}")
    level = F.when(F.col("accepted"), threshold_level()).when(~is_measuring, False)
    throttled = throttle(
        states, "device_id", "sampled_at", period, eligible=is_measuring
    ).withColumn("level", level)
    levels = throttled.drop("clear_light", "gap_us", "slice_no")
    return with_previous_values(
        levels, ["device_id"], "sampled_at", {"was_high": F.col("level")}, costly=True
    ).selectExpr(
        "device_id",
        "sampled_at",
        "state",
        "accepted AS measured",
        "coalesce(level, was_high, false) AS signal_high",
        "pulse_us",
    )


def _with_commands(
    samples: DataFrame, timeout: timedelta, *extra_columns: str
) -> DataFrame:
    """Add the state each sample sets (``command``), the previous command, and that command's timeout ``deadline``."""
    commands = samples.selectExpr(
        "device_id", "sampled_at", *extra_columns, f"{_COMMANDED_STATE_SQL} AS command"
    )
    lag_exprs = {
        "last_command": F.col("command"),
        "commanded_at": F.expr("if(command IS NULL, NULL, sampled_at)"),
    }
    lagged = with_previous_values(commands, ["device_id"], "sampled_at", lag_exprs)
    return lagged.withColumns(
        {
            "command": F.expr(
                f"coalesce(command, if(previous_at IS NULL, {MEASURING}, NULL))"
            ),
            "last_command": F.expr(
                f"coalesce(last_command, if(previous_at IS NULL, NULL, {MEASURING}))"
            ),
            "deadline": F.coalesce("commanded_at", "first_at") + F.lit(timeout),
        }
    )


def _with_previous_state(samples: DataFrame, timeout: timedelta) -> DataFrame:
    """Add the command columns, the state just before each sample, and whether it timed out since the previous one."""
    is_waiting = (
        "(sampled_at > deadline OR (sampled_at = deadline AND command IS NULL))"
    )
    return _with_commands(samples, timeout).selectExpr(
        "*",
        f"if({is_waiting}, {WAITING}, last_command) AS state_before",
        f"{is_waiting} AND previous_at < deadline AS timed_out",
    )
