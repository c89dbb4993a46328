"""DuckDB SQL equivalents of the device queries, using per-device window functions and recursive CTEs.

The final output of each streaming query matches the same logic run in batch with late rows excluded.
"""

_SAMPLES = "(SELECT DISTINCT * FROM gripper_samples)"
_SAMPLES_ON_TIME = "(SELECT DISTINCT * FROM gripper_samples WHERE received_at <= sampled_at + INTERVAL 10 MINUTE)"
_READS = "(SELECT DISTINCT * FROM gesture_reads)"
_READS_ON_TIME = "(SELECT DISTINCT * FROM gesture_reads WHERE received_at <= read_at + INTERVAL 10 MINUTE)"
_CALLS = "(SELECT DISTINCT * FROM driver_calls)"
_DEVICE_WINDOW = "(PARTITION BY device_id ORDER BY sampled_at)"


def _fifo_byte_sql(offset: str) -> str:
    return f"('0x' || substr(hex(fifo), 2 * ({offset}) + 1, 2))::INT"


def _throttle_sql(samples: str) -> str:
    return f"""
    WITH RECURSIVE linked AS MATERIALIZED (
        SELECT one.device_id, one.sampled_at, one.clear_light, other.sampled_at AS next_at
        FROM {samples} AS one ASOF LEFT JOIN {samples} AS other
          ON one.device_id = other.device_id AND one.sampled_at + INTERVAL 150 MILLISECOND <= other.sampled_at
    ), accepted AS (
        (SELECT * FROM linked QUALIFY row_number() OVER {_DEVICE_WINDOW} = 1)
        UNION ALL
        SELECT linked.* FROM accepted
        JOIN linked ON linked.device_id = accepted.device_id AND linked.sampled_at = accepted.next_at
    )
    SELECT device_id, sampled_at, clear_light FROM accepted"""


def _light_signal_sql(samples: str) -> str:
    level_expr = "CASE WHEN coalesce(clear_light, 0) < 35 THEN false WHEN clear_light > 150 THEN true END"
    return f"""
    SELECT device_id, sampled_at, clear_light,
           coalesce(last_value({level_expr} IGNORE NULLS) OVER {_DEVICE_WINDOW}, false) AS signal_high
    FROM {samples}"""


def _alert_runs_sql(
    samples: str, low_threshold: str = "0", high_threshold: str = "50"
) -> str:
    out_of_range = f"(coalesce(proximity, 0) < {low_threshold} OR coalesce(proximity, 0) > {high_threshold})"
    return f"""
    FROM (SELECT *, sum((NOT {out_of_range})::INT) OVER {_DEVICE_WINDOW} AS run FROM {samples})
    WHERE {out_of_range} GROUP BY device_id, run HAVING count(*) >= 2"""


def _state_changes_sql(samples: str) -> str:
    return f"""
    WITH settings AS (
        SELECT device_id, sampled_at, max(sampled_at) OVER (PARTITION BY device_id) AS last_at,
               CASE WHEN in_b THEN 0 WHEN in_a THEN 1 WHEN row_number() OVER {_DEVICE_WINDOW} = 1 THEN 0 END AS state
        FROM {samples} QUALIFY state IS NOT NULL
    ), events AS (
        SELECT device_id, sampled_at AS changed_at, state, last_at FROM settings
        UNION ALL
        SELECT device_id, sampled_at + INTERVAL 200 MILLISECOND AS deadline, 2, last_at FROM settings
        QUALIFY deadline <= last_at AND coalesce(lead(sampled_at) OVER {_DEVICE_WINDOW} > deadline, true)
    )
    SELECT *, lag(state) OVER (PARTITION BY device_id ORDER BY changed_at) AS previous_state
    FROM events QUALIFY state IS DISTINCT FROM previous_state"""


def _gestures_sql(reads: str) -> str:
    def ratio_delta_sql(column_a: str, column_b: str) -> str:
        ratio_expr = f"trunc(100 * ({column_a} - {column_b}) / ({column_a} + {column_b}))::BIGINT"
        return f"arg_max({ratio_expr}, frame_no) - arg_min({ratio_expr}, frame_no)"

    return f"""
    WITH RECURSIVE runs AS MATERIALIZED (
        SELECT *, min(CASE WHEN gstatus % 2 = 0 THEN read_at END)
                  OVER (PARTITION BY device_id ORDER BY read_at DESC) AS ended_at
        FROM {reads} QUALIFY gstatus % 2 <> 0 AND ended_at IS NOT NULL
    ), moves AS MATERIALIZED (
        SELECT device_id, ended_at, row_number() OVER (PARTITION BY device_id, ended_at ORDER BY read_at) AS n,
               {ratio_delta_sql("up_level", "down_level")} AS du, {ratio_delta_sql("left_level", "right_level")} AS dl
        FROM runs JOIN ({GESTURE_FRAMES}) USING (device_id, read_at)
        WHERE octet_length(fifo) // 4 BETWEEN 5 AND 32 AND least(up_level, down_level, left_level, right_level) > 10
        GROUP BY device_id, ended_at, read_at
    ), tally(device_id, ended_at, n, su, sl, near, far, mark) AS (
        SELECT DISTINCT device_id, ended_at, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0, 0, NULL::VARCHAR FROM runs
        UNION ALL
        SELECT device_id, ended_at, n, CASE WHEN cancel THEN 0 ELSE u END, CASE WHEN cancel THEN 0 ELSE l END,
               nears, fars,
               CASE WHEN NOT (small AND inside AND nears >= 10 AND fars >= 2) THEN mark
                    WHEN still THEN 'near' WHEN du <> 0 AND dl <> 0 THEN 'far' ELSE mark END
        FROM (
            SELECT moves.*, mark, su + du AS u, sl + dl AS l, abs(du) < 20 AND abs(dl) < 20 AS small,
                   du = 0 AND dl = 0 AS still, abs(u) < 50 AND abs(l) < 50 AS inside, near + still::INT AS nears,
                   far + (small AND inside AND NOT still)::INT AS fars, small AND NOT inside AND nears >= 10 AS cancel
            FROM tally JOIN moves
              ON moves.device_id = tally.device_id AND moves.ended_at = tally.ended_at AND moves.n = tally.n + 1
        )
    )
    SELECT device_id, ended_at, coalesce(mark,
           CASE WHEN abs(su) < 50 AND abs(sl) < 50 THEN 'none'
                WHEN abs(su) > abs(sl) AND su < 0 THEN 'up' WHEN abs(su) > abs(sl) THEN 'down'
                WHEN sl < 0 THEN 'left' ELSE 'right' END) AS motion
    FROM tally QUALIFY n = max(n) OVER (PARTITION BY device_id, ended_at)"""


THROTTLED_SAMPLES = f"""
SELECT *, epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER {_DEVICE_WINDOW}) AS gap_us FROM ({_throttle_sql(_SAMPLES)})"""

LIVE_THROTTLED_SAMPLES = _throttle_sql(_SAMPLES_ON_TIME)

LIGHT_SIGNAL = _light_signal_sql(_SAMPLES)

SIGNAL_CHANGES = f"""
SELECT device_id, sampled_at AS changed_at, signal_high,
       epoch_us(sampled_at) - epoch_us(coalesce(lag(sampled_at) OVER {_DEVICE_WINDOW}, first_at)) AS held_us
FROM (
    SELECT *, min(sampled_at) OVER {_DEVICE_WINDOW} AS first_at FROM ({_light_signal_sql(_SAMPLES)})
    QUALIFY signal_high <> lag(signal_high, 1, false) OVER {_DEVICE_WINDOW}
)"""

LIVE_SIGNAL_CHANGES = f"""
SELECT device_id, sampled_at AS changed_at, signal_high FROM ({_light_signal_sql(_SAMPLES_ON_TIME)})
QUALIFY signal_high <> lag(signal_high, 1, false) OVER {_DEVICE_WINDOW}"""

CONTROL_REPLAY = f"""
WITH commanded AS (
    SELECT *, coalesce(last_value(CASE WHEN in_b THEN 0 WHEN in_a THEN 1 END IGNORE NULLS) OVER so_far, 0) AS command,
           coalesce(max(sampled_at) FILTER (in_a OR in_b) OVER so_far, min(sampled_at) OVER so_far) AS input_at
    FROM {_SAMPLES} WINDOW so_far AS {_DEVICE_WINDOW}
), states AS MATERIALIZED (
    SELECT *, CASE WHEN sampled_at >= input_at + INTERVAL 200 MILLISECOND THEN 2 ELSE command END AS state
    FROM commanded
), measurements AS (
    SELECT device_id, sampled_at, coalesce(clear_light, 0) AS light
    FROM ({_throttle_sql("(SELECT * FROM states WHERE state = 0)")})
)
SELECT device_id, sampled_at, state, light IS NOT NULL AS measured,
       coalesce(last_value(CASE WHEN state <> 0 OR light < 35 THEN false WHEN light > 150 THEN true END IGNORE NULLS)
                OVER {_DEVICE_WINDOW}, false) AS signal_high,
       CASE command WHEN 0 THEN 700 ELSE 2400 END AS pulse_us
FROM states LEFT JOIN measurements USING (device_id, sampled_at)"""

STATE_DURATIONS = f"""
SELECT device_id, state, count(*) AS entries, sum(epoch_us(left_at) - epoch_us(changed_at))::BIGINT AS total_us
FROM (
    SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY device_id ORDER BY changed_at), last_at) AS left_at
    FROM ({_state_changes_sql(_SAMPLES)})
)
GROUP BY device_id, state"""

LIVE_STATE_CHANGES = f"SELECT device_id, changed_at, state, previous_state FROM ({_state_changes_sql(_SAMPLES_ON_TIME)})"

IDLE_GAPS = f"""
SELECT device_id, lag(sampled_at) OVER {_DEVICE_WINDOW} AS last_input_at, sampled_at AS next_input_at,
       epoch_us(sampled_at) - epoch_us(last_input_at) - 200000 AS idle_us
FROM {_SAMPLES} WHERE in_a OR in_b QUALIFY idle_us > 0"""

PROXIMITY_ALERTS = f"""
SELECT device_id, min(sampled_at) AS started_at, min(sampled_at, 2)[2] AS raised_at, max(sampled_at) AS last_at,
       count(*) AS sample_count, max(proximity) AS peak
{_alert_runs_sql(_SAMPLES)}"""

LIVE_PROXIMITY_ALERTS = f"""
SELECT device_id, min(sampled_at) AS started_at, min(sampled_at, 2)[2] AS raised_at,
       arg_min(proximity, sampled_at, 2)[2] AS proximity
{_alert_runs_sql(_SAMPLES_ON_TIME)}"""

CONFIGURED_PROXIMITY_ALERTS = f"""
WITH writes AS (
    SELECT * FROM {_CALLS} WHERE kind = 'write' AND val BETWEEN 0 AND 255
), configured AS (
    SELECT samples.*, coalesce(lows.val, 0) AS low, coalesce(highs.val, 50) AS high
    FROM {_SAMPLES} AS samples
    ASOF LEFT JOIN (SELECT * FROM writes WHERE target = 137) AS lows
      ON samples.device_id = lows.device_id AND sampled_at >= lows.called_at
    ASOF LEFT JOIN (SELECT * FROM writes WHERE target = 139) AS highs
      ON samples.device_id = highs.device_id AND sampled_at >= highs.called_at
)
SELECT device_id, min(sampled_at) AS started_at, max(sampled_at) AS last_at, count(*) AS sample_count,
       arg_min(low, sampled_at) AS low_threshold, arg_min(high, sampled_at) AS high_threshold
{_alert_runs_sql("configured", "low", "high")}"""

PROXIMITY_SESSIONS = f"""
WITH readings AS (
    SELECT device_id, sampled_at, proximity,
           min(sampled_at) FILTER (coalesce(proximity, 0) < 30)
           OVER (PARTITION BY device_id ORDER BY sampled_at DESC) AS ended_at
    FROM {_SAMPLES} QUALIFY proximity >= 30
)
SELECT device_id, min(sampled_at) AS started_at, ended_at, count(*) AS sample_count, max(proximity) AS peak
FROM (SELECT * FROM readings QUALIFY max(proximity) OVER (PARTITION BY device_id, ended_at ORDER BY sampled_at) > 40)
GROUP BY device_id, ended_at"""

GESTURE_FRAMES = f"""
SELECT device_id, read_at, frame_no, {_fifo_byte_sql("4 * frame_no")} AS up_level, {_fifo_byte_sql("4 * frame_no + 1")} AS down_level,
       {_fifo_byte_sql("4 * frame_no + 2")} AS left_level, {_fifo_byte_sql("4 * frame_no + 3")} AS right_level
FROM (SELECT *, unnest(range(octet_length(fifo) // 4))::INT AS frame_no FROM {_READS} WHERE gstatus % 2 <> 0)"""

GESTURES = _gestures_sql(_READS)

LIVE_GESTURES = _gestures_sql(_READS_ON_TIME)

LIGHT_WORDS = f"""
SELECT device_id, called_at AS read_at, ['clear', 'red', 'green', 'blue'][(target - 146) // 2] AS channel,
       val + 256 * high.val AS light
FROM (
    SELECT *, lead(struct_pack(kind, target, val)) OVER (PARTITION BY device_id ORDER BY called_at) AS high
    FROM {_CALLS}
)
WHERE kind = 'read' AND target IN (148, 150, 152, 154) AND val BETWEEN 0 AND 255
  AND high.kind = 'read' AND high.target = target::BIGINT + 1 AND high.val BETWEEN 0 AND 255"""

SETTING_CHANGES = f"""
SELECT device_id, setting, called_at AS changed_at,
       lag((val >> lowest_bit) % (1 << bits)) OVER (PARTITION BY device_id, setting ORDER BY called_at) AS old_value,
       (val >> lowest_bit) % (1 << bits) AS new_value
FROM {_CALLS} JOIN (VALUES
    (143, 'led_drive', 6, 2), (143, 'proximity_gain', 2, 2), (143, 'light_gain', 0, 2), (144, 'led_boost', 4, 2),
    (159, 'gain_compensation', 5, 1), (159, 'photo_mask', 0, 4),
    (163, 'gesture_gain', 5, 2), (163, 'gesture_led_drive', 3, 2), (163, 'gesture_wait', 0, 3)
) AS settings(target, setting, lowest_bit, bits) USING (target)
WHERE kind = 'write' AND val BETWEEN 0 AND 255
QUALIFY new_value IS DISTINCT FROM old_value"""

ENABLE_MASKS = f"""
SELECT device_id, called_at, sum(coalesce(flag, 0) << feature)::INT AS enable_mask,
       called_at = max(called_at) OVER (PARTITION BY device_id) AS is_current
FROM (
    SELECT *, last_value(CASE WHEN target IN (feature, 7) THEN abs(val % 2) END IGNORE NULLS)
              OVER (PARTITION BY device_id, feature ORDER BY called_at) AS flag
    FROM (SELECT *, unnest(range(7)) AS feature FROM {_CALLS} WHERE kind = 'mode')
)
GROUP BY device_id, called_at"""

SERVO_PULSES = f"""
SELECT device_id, called_at, target AS pin,
       CASE WHEN val < 500 THEN 500 + 100 * least(greatest(val, 0), 180) ELSE least(val, 18500) END AS pulse_us,
       (pulse_us - 499) // 100 AS angle, val < 0 OR val BETWEEN 181 AND 499 OR val > 18500 AS clamped
FROM {_CALLS} WHERE kind = 'servo' AND val IS NOT NULL"""
