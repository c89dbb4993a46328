"""Tests of order-dependent device operators against sequential reference implementations and hand-written cases."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagrip.operators.devices import gestures, gripper
from tagrip.operators.devices.gesture_tally import (
    GestureState,
    advance_state,
    enumerate_outcomes,
    apply_outcome,
)
from tagrip.operators.throttle import throttle
from tagrip.operators.timeline import with_previous_values
from tagrip.plans import devices, devices_sql
from tests.awkward_tables import ONE_MICROSECOND, write_rows
from tests.helpers import assert_matches_sql, assert_same_rows

START = datetime(2024, 11, 1, 23, 59, 59)
EVENT_SCHEMA = "device bigint, at timestamp_ntz, value int"


@pytest.fixture(scope="module")
def events():
    """Generate events for three devices: fixed intervals (throttle chains never converge), irregular ones, and long gaps."""
    rng = random.Random(4)
    intervals_by_device = {
        1: [30_000],
        2: [1, 7_000, 49_999, 120_000],
        3: [1, 149_999, 150_000, 59_950_000, 10**11],
    }
    return [
        (
            device,
            START + elapsed * ONE_MICROSECOND,
            rng.choice([None, None, rng.randrange(9)]),
        )
        for device, intervals in intervals_by_device.items()
        for elapsed in itertools.accumulate(rng.choices(intervals, k=7000))
    ]


@pytest.mark.parametrize(
    "gap",
    [timedelta(milliseconds=150), timedelta(milliseconds=590), timedelta(seconds=70)],
)
def test_throttle_matches_reference_loop(spark, events, gap):
    expected, last_accepted = [], {}
    for device, time, value in events:
        accepted = (
            value is not None and time - last_accepted.get(device, datetime.min) >= gap
        )
        expected.append(
            (
                device,
                time,
                value,
                accepted,
                (
                    (time - last_accepted[device]) // ONE_MICROSECOND
                    if accepted and device in last_accepted
                    else None
                ),
            )
        )
        if accepted:
            last_accepted[device] = time
    assert_same_rows(
        throttle(
            spark.createDataFrame(events, EVENT_SCHEMA),
            "device",
            "at",
            gap,
            F.isnotnull("value"),
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("costly", "crowded"), [(False, 10**6), (False, 1500), (True, 10**6)]
)
def test_with_previous_values_matches_reference_loop(
    spark, events, monkeypatch, costly, crowded
):
    monkeypatch.setattr("tagrip.operators.timeline.CROWDED_SLICE", crowded)
    monkeypatch.setattr("tagrip.operators.timeline.MOST_CROWDED_SLICES", 2)
    expected = []
    for _, group in itertools.groupby(events, lambda event: event[0]):
        history = list(group)
        previous_time = None
        last_non_null = None
        for device, time, value in history:
            expected.append(
                (
                    device,
                    time,
                    value,
                    previous_time,
                    last_non_null,
                    history[0][1],
                    history[-1][1],
                )
            )
            previous_time = time
            last_non_null = last_non_null if value is None else value
    duplicated_df = spark.createDataFrame(events[::-1] + events[::7], EVENT_SCHEMA)
    assert_same_rows(
        with_previous_values(
            duplicated_df, ["device"], "at", {"known": F.col("value")}, costly=costly
        ).drop("slice_no"),
        expected,
    )


def test_command_exactly_at_timeout_prevents_waiting_state(spark):
    inputs = {
        0: (None, None),
        200: (True, False),
        400: (False, False),
        900: (True, True),
        1101: (False, True),
        1300: (None, None),
    }
    rows = [
        (1, START + timedelta(milliseconds=ms), *pair) for ms, pair in inputs.items()
    ]
    samples_df = spark.createDataFrame(
        rows, "device_id bigint, sampled_at timestamp_ntz, in_a boolean, in_b boolean"
    )
    actual = gripper.state_changes(samples_df).collect()
    changes = [
        ((row.changed_at - START) // timedelta(milliseconds=1), row.state)
        for row in actual
    ]
    assert sorted(changes) == [
        (0, 0),
        (200, 1),
        (400, 2),
        (900, 0),
        (1100, 2),
        (1101, 0),
    ]
    assert_same_rows(
        gripper.compute_state_durations(samples_df),
        [(1, 0, 3, 599_000), (1, 1, 1, 200_000), (1, 2, 2, 501_000)],
    )


def test_decodes_each_gesture_type(spark):
    still, drift = [(0, 0)] * 10, [(1, 1), (-1, -1)]
    cases = [
        ("up", [(-50, 0)]),
        ("down", [(25, 0), (25, 49)]),
        ("left", [(0, -50)]),
        ("right", [(-60, 60)]),
        ("up", [(-61, 60)]),
        ("none", [(49, -49)]),
        ("near", [*drift, *still, (80, 0)]),
        ("far", [*still, *drift]),
        ("none", [*still, (1, 0), (0, 1)]),
        ("none", [(60, 0), *still]),
        ("down", [(60, 0), *still[1:]]),
        ("left", [*[(20, 20), (-20, -20)] * 3000, (0, -50)]),
    ]
    reads, expected, time = [], [], START
    for motion, deltas in cases:
        for up, left in deltas:
            time += timedelta(milliseconds=30)
            reads.append(
                (
                    1,
                    time,
                    1,
                    bytes([100] * 16 + [100 + up, 100 - up, 100 + left, 100 - left]),
                )
            )
        time += ONE_MICROSECOND
        reads.append((1, time, 0, None))
        expected.append((1, time, motion))
    unterminated_read = (1, time + ONE_MICROSECOND, 1, reads[0][3])
    reads_df = spark.createDataFrame(
        [*reads, unterminated_read],
        "device_id bigint, read_at timestamp_ntz, gstatus int, fifo binary",
    )
    assert_same_rows(gestures.decode_gestures(reads_df), expected)


def test_enumerated_outcomes_cover_every_initial_state():
    rng = random.Random(8)
    for _ in range(1500):
        delta_choices = rng.choice(
            [[0, 1, -1], [0, 0, 7, -7, 19], [0, 3, -19, 20, -20, 60], [1]]
        )
        deltas = [
            rng.choices(delta_choices, k=2) for _ in range(rng.choice([0, 3, 40, 150]))
        ]
        initial_state = GestureState(
            *rng.choices(range(-70, 71), k=2),
            rng.choice([0, 9, 10, 10, 99]),
            rng.randrange(3),
        )
        known_state = (
            GestureState(*initial_state[:3])
            if initial_state.still < 10
            else GestureState(-1234, 5678, initial_state.still)
        )
        outcomes = list(enumerate_outcomes(deltas, known_state))
        assert (
            apply_outcome(initial_state, outcomes)
            == advance_state(initial_state, deltas)
            and len(outcomes) < 200
        )


def test_decodes_gestures_spanning_many_time_slices(spark, tmp_path):
    rng, rows = random.Random(9), []
    for device in range(60):
        delta_choices = rng.choice([[0, 1], [0, 0, 9, -9], [0, 0, 0, 5, 25, -30]])
        interval_seconds = rng.choice([2, 9, 40])
        for index in range(200):
            (up, left), time = rng.choices(delta_choices, k=2), START + timedelta(
                seconds=interval_seconds * index
            )
            fifo = bytes([100] * 16 + [100 + up, 100 - up, 100 + left, 100 - left])
            rows.append(
                (
                    device,
                    time,
                    time,
                    int(rng.random() > 0.015),
                    5,
                    rng.choice([fifo] * 9 + [None]),
                )
            )
    write_rows(tmp_path / "gesture_reads.parquet", "gesture_reads", rows)
    assert_matches_sql(
        devices.gesture_decode(spark, str(tmp_path)), devices_sql.GESTURES, tmp_path
    )
