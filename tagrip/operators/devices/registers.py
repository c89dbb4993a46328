"""Decoding of traced calls to a gripper's sensor and servo."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.timeline import with_previous_values

# The register that holds each light channel's low byte; the high byte is in the next register.
LIGHT_REGISTERS = {148: "clear", 150: "red", 152: "green", 154: "blue"}

# The sensor's bit-packed settings: name -> (register, bit offset, bit width).
SETTING_BIT_FIELDS = {
    "led_drive": (143, 6, 2),
    "proximity_gain": (143, 2, 2),
    "light_gain": (143, 0, 2),
    "led_boost": (144, 4, 2),
    "gain_compensation": (159, 5, 1),
    "photo_mask": (159, 0, 4),
    "gesture_gain": (163, 5, 2),
    "gesture_led_drive": (163, 3, 2),
    "gesture_wait": (163, 0, 3),
}

# Features 0 to 6 are the bits of the enable mask; feature 7 selects all of them.
ALL_FEATURES = 7

# The servo's pulse width range in microseconds, and the angle at the maximum width.
MIN_PULSE_WIDTH = 500
MAX_PULSE_WIDTH = 18_500
MAX_ANGLE = 180

_IS_BYTE_SQL = "val BETWEEN 0 AND 255"


def decode_light_words(calls: DataFrame) -> DataFrame:
    """Decode a 16-bit light value from each low-byte read that is immediately followed by its high-byte read."""
    reads = calls.selectExpr(
        "device_id",
        "called_at",
        "target",
        f"if(kind = 'read' AND {_IS_BYTE_SQL}, val, -1) AS byte",
    )
    channel_cases = " ".join(
        f"WHEN {register} THEN '{name}'" for register, name in LIGHT_REGISTERS.items()
    )
    return (
        with_previous_values(
            reads,
            ["device_id"],
            "called_at",
            {"low_target": F.col("target"), "low_byte": F.col("byte")},
        )
        .withColumn("channel", F.expr(f"CASE low_target {channel_cases} END"))
        .where(
            "channel IS NOT NULL AND target = low_target + 1L AND low_byte >= 0 AND byte >= 0"
        )
        .selectExpr(
            "device_id",
            "previous_at AS read_at",
            "channel",
            "low_byte + 256 * byte AS light",
        )
    )


def find_setting_changes(calls: DataFrame) -> DataFrame:
    """Return the first value written to each device setting and every subsequent change."""
    registers = sorted({register for register, _, _ in SETTING_BIT_FIELDS.values()})
    writes = calls.where(f"kind = 'write' AND {_IS_BYTE_SQL}").where(
        F.col("target").isin(registers)
    )
    writes = writes.select("device_id", "target", "called_at", "val")
    bit_fields_sql = ", ".join(
        f"('{name}', {register}, {bit_offset}, {2**bit_width - 1})"
        for name, (register, bit_offset, bit_width) in SETTING_BIT_FIELDS.items()
    )
    return (
        with_previous_values(
            writes, ["device_id", "target"], "called_at", {"earlier_val": F.col("val")}
        )
        .selectExpr(
            "*",
            f"inline(array({bit_fields_sql})) AS (setting, register, lowest_bit, mask)",
        )
        .where("register = target")
        .selectExpr(
            "device_id",
            "setting",
            "called_at AS changed_at",
            "shiftright(earlier_val, lowest_bit) & mask AS old_value",
            "shiftright(val, lowest_bit) & mask AS new_value",
        )
        .where("new_value IS DISTINCT FROM old_value")
    )


def compute_enable_masks(calls: DataFrame) -> DataFrame:
    """Compute the enable mask after each mode call. Each bit takes its value from the latest call that targeted it."""
    modes = calls.where("kind = 'mode'").select(
        "device_id", "called_at", "target", "val"
    )
    bit_exprs = {
        bit: f"if(target IN ({bit}, {ALL_FEATURES}), val & 1, NULL)"
        for bit in range(ALL_FEATURES)
    }
    lagged = with_previous_values(
        modes,
        ["device_id"],
        "called_at",
        {f"bit{bit}": F.expr(sql) for bit, sql in bit_exprs.items()},
    )
    mask_sql = " | ".join(
        f"shiftleft(coalesce({sql}, bit{bit}, 0), {bit})"
        for bit, sql in bit_exprs.items()
    )
    return lagged.selectExpr(
        "device_id",
        "called_at",
        f"{mask_sql} AS enable_mask",
        "called_at = last_at AS is_current",
    )


def compute_servo_pulses(
    calls: DataFrame, min_pulse: int = MIN_PULSE_WIDTH, max_pulse: int = MAX_PULSE_WIDTH
) -> DataFrame:
    """Compute each servo command's pulse width and read-back angle. Values below ``min_pulse`` are degrees."""
    pulse_range = max_pulse - min_pulse
    commands = calls.where("kind = 'servo' AND val IS NOT NULL").select(
        "device_id", "called_at", "target", "val"
    )
    return (
        commands.distinct()
        .selectExpr("*", f"val < {min_pulse:d} AS in_degrees")
        .selectExpr(
            "*",
            f"if(in_degrees, least(greatest(val, 0), {MAX_ANGLE}), least(val, {max_pulse:d})) AS limited",
        )
        .selectExpr(
            "device_id",
            "called_at",
            "target AS pin",
            f"int(if(in_degrees, {min_pulse} + limited * {pulse_range} DIV {MAX_ANGLE}, limited)) AS pulse_us",
            f"int((pulse_us + 1 - {min_pulse}) * {MAX_ANGLE} DIV {pulse_range}) AS angle",
            "limited != val AS clamped",
        )
    )
