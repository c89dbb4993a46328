"""Boundary-case tests of named queries against hand-computed results or plain Python reference implementations."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tagrip.plans import arms, devices, labelling, staff, trends
from tests.awkward_tables import ONE_MICROSECOND, arrow_schema, write_rows
from tests.helpers import assert_same_rows

T = datetime(2024, 11, 15, 1)
HOUR = timedelta(hours=1)


@pytest.fixture
def table(tmp_path):
    """Provide a function that writes a table, filling omitted columns with nulls, and returns the data directory."""

    def write_table(name, columns, rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        write_rows(
            tmp_path / f"{name}.parquet",
            name,
            [tuple(map(row.get, arrow_schema(name).names)) for row in records],
        )
        return str(tmp_path)

    return write_table


def at(step):
    """Return the timestamp of a step, spaced so that most consecutive steps fall in different minutes."""
    return T + timedelta(seconds=45 * step)


def make_device_log_rows(values):
    """Build one row per step for device 1, then reverse and duplicate the rows."""
    return [(1, at(step), *value) for step, value in enumerate(values)][::-1] * 2


def test_three_day_trending_score_and_digest(spark, table):
    posts = [
        ("b", T - 24 * HOUR, "ann", ["two", "two", "one", None]),
        ("b", T - 24 * HOUR, "Ann", ["two"]),
        ("b", T - 48 * HOUR, "ann", ["two"]),
        (None, T - 72 * HOUR, None, ["two", "one"]),
        ("a", T - 72 * HOUR, None, ["two"]),
        ("too old", T - 72 * HOUR - ONE_MICROSECOND, "bob", ["two", "one"]),
        ("too new", T, "bob", ["two", "one"]),
        *(
            ("c", T - 36 * HOUR, author, ["five"] + ["four"] * (author != "a"))
            for author in "abcde"
        ),
    ]
    data_dir = table("archive_posts", "content posted_at author tags", posts)
    day_old_score = 10 / 1.0695**24
    expected_ranking = [
        (1, "four", 4 * 1.5, 4),
        (2, "two", (2 * day_old_score + 1) / 3 + day_old_score + 0, 2),
    ]
    assert_same_rows(trends.trending_recent(spark, data_dir), expected_ranking)
    tag_two_digest = (
        "two",
        [None, "a", "b"],
        [None, None, "Ann"],
        [T - 72 * HOUR, T - 72 * HOUR, T - 24 * HOUR],
    )
    assert_same_rows(
        trends.tag_digest(spark, data_dir),
        [tag_two_digest, ("four", ["c"], ["b"], [T - 36 * HOUR])],
    )


def test_tag_usage(spark, table):
    posts = [
        (1, T, "ann", ["a", "a", None, ""]),
        (2, T + HOUR, "", ["a"]),
        (3, None, None, ["a", "A"]),
    ]
    expected = [
        ("a", 4, 3, 2, T, T + HOUR),
        ("", 1, 1, 1, T, T),
        ("A", 1, 1, 0, None, None),
    ]
    assert_same_rows(
        trends.tag_usage(spark, table("posts", "post_id posted_at author tags", posts)),
        expected,
    )


def test_canonical_tags(spark, table):
    entries = [(tag, "existing") for tag in ("moon", "mood", "moon", "#sun", "rug")] + [
        ("rug", "banned")
    ]
    table("tag_vocabulary", "tag kind", entries)
    matched = {
        "moon": ("moon", 0),
        "moo": ("mood", 1),
        "m🚀on": ("moon", 1),
        "Moon": ("moon", 1),
        "sun": ("#sun", 1),
    }
    expected = matched | {
        tag: (tag, None) for tag in ("omon", "#sin", "#moon", "rug", "rugs")
    }
    data_dir = table("posts", "tags", [([*expected, None, *expected],)])
    assert_same_rows(
        labelling.canonical_tags(spark, data_dir),
        [(tag, 2, *match) for tag, match in expected.items()],
    )


def test_label_rule_audit(spark, table):
    posts = [
        ("#A #a #b x#c $1 @Ann", ["#a", "@Ann"]),
        ("RT @Bob: @bob #d", ["#d"]),
        ("$up", None),
        (None, ["$up"]),
    ]
    expected = [("#", 3, 2, 1, 2 / 3), ("@", 1, 0, 1, 0.0)]
    assert_same_rows(
        labelling.label_rule_audit(spark, table("posts", "content tags", posts)),
        expected,
    )


def test_extractive_summaries(spark, table):
    posts = [
        (" a B b\n", ["x"]),
        (" a B b\n", ["x"]),
        ("a d", ["x", "y"]),
        ("a c", ["y"]),
        ("!", ["z"]),
        ("e", None),
    ]
    data_dir = table("archive_posts", "content tags", [*posts, (None, ["x", "silent"])])
    common_idf = math.log(5 / 3)
    rare_idf = math.log(5)
    expected = [
        ("x", 2, common_idf + 2 * rare_idf, "a B b"),
        ("y", 2, common_idf + rare_idf, "a c"),
        ("z", 1, 0.0, "!"),
    ]
    assert_same_rows(trends.tag_extractive_summary(spark, data_dir), expected)


def test_phrase_search_matches_special_characters_literally(spark, table):
    end = datetime(2024, 11, 15, 13)
    start = end - 240 * HOUR
    archived_posts = [
        ("100%", T, None),
        ("100%", T, None),
        ("ax $5k It's", T, "a"),
        (None, T, "a"),
    ]
    table("archive_posts", "content posted_at author", archived_posts)
    posts = [
        ("a\\b\\", start, "a"),
        ("\\", end - ONE_MICROSECOND, "A"),
        ("\\", end, "b"),
        ("\\", start - ONE_MICROSECOND, "b"),
    ]
    actual = trends.sql_phrase_search(
        spark, table("posts", "content posted_at author", posts)
    ).collect()
    expected_hits = [
        ("\\", "posts", 2, 2, start, end - ONE_MICROSECOND),
        ("%", "archive_posts", 2, 0, T, T),
    ]
    assert len(actual) == 12
    assert_same_rows(
        [row for row in actual if row[2:] != (0, 0, None, None)], expected_hits
    )


def test_box_plot_statistics(spark, table):
    ages = {
        "Yes": [-5, -4, 2, 3, 4, 5, 6, 12, 13],
        "No": [0, 0, 0, 100, None],
        None: [1],
        "yes": [None],
    }
    data_dir = table(
        "employee_survey",
        "attrition age",
        [(key, age) for key, group_ages in ages.items() for age in group_ages],
    )
    expected = [
        ("age", "Yes", 9, 2.0, 4.0, 6.0, -4.0, 12.0, 2),
        ("age", "No", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
    ]
    assert_same_rows(staff.attrition_box_stats(spark, data_dir), expected)


def test_density_curves(spark, table):
    ages = np.array([20] * 300 + [21] * 100 + [219])
    data_dir = table(
        "employee_survey",
        "age monthly_income",
        [(age, 7) for age in [*ages.tolist(), None]],
    )
    bandwidth = ages.std(ddof=1) * len(ages) ** -0.2
    curve = [
        np.exp(-(((x - ages) / bandwidth) ** 2) / 2).mean()
        / (bandwidth * math.sqrt(2 * math.pi))
        for x in range(20, 220)
    ]
    curve = [density * (density >= 1e-15) for density in curve]
    actual = staff.survey_density_curves(spark, data_dir).orderBy("point_no").collect()
    assert_same_rows(
        actual,
        [
            ("age", point, 20.0 + point, y, y * len(ages))
            for point, y in enumerate(curve)
        ],
    )
    assert [row.density == 0 for row in actual] == [
        density == 0 for density in curve
    ] and 0 in curve


def test_gripper_control_replay_matches_reference_loop(spark, table):
    rng, samples, expected = random.Random(3), [], []
    for device in range(4):
        times = itertools.accumulate(
            rng.choices([1, 49_999, 50_000, 150_000, 200_000, 59_900_000], k=1500)
        )
        state = 0
        is_high = False
        pulse = 700
        last_input_at = None
        last_measured_at = None
        for time in times:
            in_a = rng.choices([True, False, None], [device, 4, 4])[0]
            in_b = rng.choice([True, False, None])
            light = rng.choice([None, 34, 35, 90, 90, 90, 150, 151, 151])
            last_input_at = (
                time if in_a or in_b or last_input_at is None else last_input_at
            )
            state = (
                0
                if in_b
                else 1 if in_a else 2 if time - last_input_at >= 200_000 else state
            )
            is_measured = state == 0 and (
                last_measured_at is None or time - last_measured_at >= 150_000
            )
            if is_measured:
                last_measured_at = time
                is_high = (light or 0) > 150 or is_high and (light or 0) >= 35
            is_high = is_high and state == 0
            pulse = (700, 2400, pulse)[state]
            samples.append((device, T + time * ONE_MICROSECOND, in_a, in_b, light))
            expected.append(
                (device, T + time * ONE_MICROSECOND, state, is_measured, is_high, pulse)
            )
    data_dir = table(
        "gripper_samples",
        "device_id sampled_at in_a in_b clear_light",
        samples[::-1] + samples[::5],
    )
    assert_same_rows(devices.gripper_control_replay(spark, data_dir), expected)


def test_proximity_alerts_and_sessions(spark, table):
    readings = [51, 50, 51, 90, 52, None, 40, 41, 30, 29, 60, 55]
    table(
        "gripper_samples",
        "device_id sampled_at proximity",
        make_device_log_rows(zip(readings)),
    )
    calls = [
        (at(3), "write", 139, 52),
        (at(5), "write", 137, 41),
        (at(9), "write", 137, 256),
        (at(0), "read", 139, 9),
    ]
    data_dir = table(
        "driver_calls",
        "device_id called_at kind target val",
        [(1, *call) for call in calls],
    )
    expected_alerts = [
        (1, at(2), at(3), at(4), 3, 90),
        (1, at(10), at(11), at(11), 2, 60),
    ]
    assert_same_rows(devices.proximity_alerts(spark, data_dir), expected_alerts)
    expected_configured_alerts = [
        (1, at(2), at(3), 2, 0, 50),
        (1, at(5), at(6), 2, 41, 52),
        (1, at(8), at(11), 4, 41, 52),
    ]
    assert_same_rows(
        devices.proximity_alerts_configured(spark, data_dir), expected_configured_alerts
    )
    expected_sessions = [
        (1, at(0), at(5), 5, 90),
        (1, at(7), at(9), 2, 41),
        (1, at(10), None, 2, 60),
    ]
    assert_same_rows(devices.proximity_sessions(spark, data_dir), expected_sessions)


def create_driver_calls_df(write_table, calls):
    return write_table(
        "driver_calls",
        "device_id called_at kind target val",
        make_device_log_rows(calls),
    )


def test_light_words_decode_only_valid_byte_pairs(spark, table):
    valid_calls = [
        ("read", 148, 255),
        ("read", 149, 255),
        ("read", 154, 9),
        ("read", 154, 1),
        ("read", 155, 2),
    ]
    invalid_calls = [
        ("read", 150, 1),
        ("mode", 1, 1),
        ("read", 151, 1),
        ("read", 152, None),
        ("read", 153, 1),
    ]
    invalid_calls += [
        ("read", 152, 1),
        ("read", 153, 256),
        ("write", 148, 1),
        ("read", 149, 1),
        ("read", 150, 1),
    ]
    expected = [(1, at(0), "clear", 65535), (1, at(3), "blue", 513)]
    assert_same_rows(
        devices.light_words(
            spark, create_driver_calls_df(table, valid_calls + invalid_calls)
        ),
        expected,
    )


def test_register_drift(spark, table):
    writes = [
        (143, 0b10_00_01_11),
        (143, None),
        (143, 256),
        (143, 0b10_11_01_00),
        (144, 0b110000),
        (159, 0b101010),
    ]
    calls = [
        *(("write", *write) for write in writes),
        ("write", 163, 0b1_10_01_101),
        ("read", 144, 0),
    ]
    initial_values = {
        0: {"led_drive": 2, "proximity_gain": 1, "light_gain": 3},
        4: {"led_boost": 3},
    }
    initial_values |= {5: {"gain_compensation": 1, "photo_mask": 10}}
    initial_values |= {
        6: {"gesture_gain": 2, "gesture_led_drive": 1, "gesture_wait": 5}
    }
    expected = [
        (1, name, at(step), None, value)
        for step, fields in initial_values.items()
        for name, value in fields.items()
    ]
    assert_same_rows(
        devices.register_drift(spark, create_driver_calls_df(table, calls)),
        [*expected, (1, "light_gain", at(3), 3, 0)],
    )


def test_mode_mask_replay(spark, table):
    steps = [
        (0, 1, 1),
        (6, 3, 65),
        (0, 2, 64),
        (7, -1, 127),
        (2, 0, 123),
        (8, 0, 123),
        (7, None, 123),
        (7, 0, 0),
    ]
    data_dir = create_driver_calls_df(
        table,
        [*(("mode", target, value) for target, value, _ in steps), ("write", 1, 1)],
    )
    expected = [
        (1, at(step), mask, step == 7) for step, (_, _, mask) in enumerate(steps)
    ]
    assert_same_rows(devices.mode_mask_replay(spark, data_dir), expected)


def test_servo_pulses(spark, table):
    degree_cases = {
        -1: (500, 0, True),
        0: (500, 0, False),
        180: (18500, 180, False),
        499: (18500, 180, True),
    }
    cases = degree_cases | {
        500: (500, 0, False),
        598: (598, 0, False),
        599: (599, 1, False),
        18501: (18500, 180, True),
    }
    data_dir = create_driver_calls_df(
        table, [("servo", 9, value) for value in [*cases, None]]
    )
    expected = [
        (1, at(step), 9, *outcome) for step, outcome in enumerate(cases.values())
    ]
    assert_same_rows(devices.servo_pulses(spark, data_dir), expected)


PREDICTION_COLUMNS = (
    "prediction_id model_name path_id target_x target_y sin1 cos1 sin2 cos2"
)


def test_model_metrics_and_path_errors(spark, table):
    # With the shoulder at 0 degrees (also encoded as sin = cos = 0) and the elbow at 90, the tip is at (400, 300).
    targets = [
        (1, 397.0, 302.0, 0.0),
        (1, 401.0, 302.0, 2.0),
        (1, 401.0, 302.0, 2.0),
        (2, 405.0, 302.0, 1.0),
    ]
    rows = [
        (0, "m", path, x, y, 0.0, cos, 0.5, 0.0)
        for path, x, y, cos in [*targets, (1, math.nan, 0.0, 1.0)]
    ]
    data_dir = table("arm_predictions", PREDICTION_COLUMNS, rows)
    expected_by_axis = [
        ("m", "x", 4, 2.5, 9.0, 3.0, 1 - 36 / 32, 1 - 3 * 36 / 32),
        ("m", "y", 4, 2.0, 4.0, 2.0, None, None),
    ]
    assert_same_rows(arms.model_metrics(spark, data_dir), expected_by_axis)
    expected_by_path = [
        ("m", 1, 3, 11 / 6, math.sqrt(2) / 3, 1 - 23 / (32 / 3)),
        ("m", 2, 1, 3.5, 0.0, None),
    ]
    assert_same_rows(arms.path_report(spark, data_dir), expected_by_path)


def test_prediction_refinement_matches_reference_loop(spark, table):
    def position_error(target, a, b):
        return abs(
            400 * np.exp(1j * math.radians(a))
            + 300 * np.exp(1j * math.radians(a + b))
            - target
        )

    rng, rows, expected = random.Random(2), [], []
    for prediction_id in range(300):
        target = complex(rng.uniform(-800, 800), rng.uniform(-800, 800))
        initial_angles = a, b = (
            rng.uniform(-180, 180),
            rng.choice([-30, -5, 3, 90, 177]) + rng.random(),
        )
        for step in (8, 4, 2, 1, 0.5):
            candidates = [
                (a + i, b + j)
                for i in (-step, 0, step)
                for j in (-step, 0, step)
                if 0 <= b + j <= 180
            ]
            a, b = min(
                [(a, b), *candidates],
                key=lambda angles: position_error(target, *angles),
            )
        encoded_angles = [
            trig_fn(math.radians(angle))
            for angle in initial_angles
            for trig_fn in (math.sin, math.cos)
        ]
        rows.append((prediction_id, "m", 1, target.real, target.imag, *encoded_angles))
        expected.append(
            (
                prediction_id,
                a,
                b,
                position_error(target, *initial_angles),
                position_error(target, a, b),
            )
        )
    assert_same_rows(
        arms.refine_predictions(
            spark, table("arm_predictions", PREDICTION_COLUMNS, rows)
        ),
        expected,
    )


def test_iterative_pairing(spark, table):
    # Both arms first pair poses 2 apart. The next pair is exactly at the limit of 4 for one arm, beyond it for the other.
    positions = {
        2: [(-1, 0), (1, 0), (0, 2), (0, -2), (0, 9), (0, -9)],
        7: [(-1, 0), (1, 0), (0, 2), (0, -2.001)],
    }
    poses = [
        (10 * joints + index, joints, x, y, 0)
        for joints, coords in positions.items()
        for index, (x, y) in enumerate(coords)
    ]
    poses += [(pose_id, 3, 5, 5, 5) for pose_id in range(30, 35)] + [
        (35, 3, None, 5, 5)
    ]
    expected = [
        (20, 21, 2, 1, 2.0),
        (22, 23, 2, 2, 4.0),
        (70, 71, 7, 1, 2.0),
        (30, 31, 3, 1, 0.0),
        (32, 33, 3, 2, 0.0),
    ]
    assert_same_rows(
        arms.pair_poses_iterative(
            spark, table("arm_poses", "pose_id joints x y z", poses)
        ),
        expected,
    )
