"""Small test tables dominated by edge cases: boundary values, ties, duplicates and malformed input.

All data is synthetic, including the deliberately malformed model responses.
"""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tagrip.jobs.attrition import STAFF_SCHEMA
from tagrip.sources.tables import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "employee_survey": STAFF_SCHEMA,
    "tokens": """token_id bigint, ticker string, token_name string, category string, price double, market_cap double,
        holders bigint, loaded_at timestamp_ntz""",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

ONE_MICROSECOND = timedelta(microseconds=1)
TEN_MINUTES = timedelta(minutes=10)
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
INT32_MAX = 2**31 - 1

WINDOW_BOUNDARIES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 5, 13),
    datetime(2024, 11, 6),
    datetime(2024, 11, 12, 1),
    datetime(2024, 11, 14, 1),
    datetime(2024, 11, 15),
    datetime(2024, 11, 15, 1),
    datetime(2024, 11, 15, 13),
    datetime(2024, 11, 16),
]
TEXT_FRAGMENTS = [
    *"$Ab $1x #tag ##two a#b @Ann @ann_ $coin moon Moon moonlight swap c++ .net :-) İmoon \u212aey é 🚀 \uff5e".split(),
    *[
        "moon swap",
        "moon  swap",
        " ",
        "\n",
        "\r\n",
        "\r",
        "\t",
        ",",
        '"',
        '""',
        "'",
        "\\",
        '\\"',
        "\x00",
        "\ufeff",
        "%s",
    ],
]
TAGS = [
    *"$ab #tag @ann @Ann @bob moon mon moons noon m🚀on omon x@y \uff5e 🚀 None a\\b a\"b it's".split(),
    "",
    " moon",
    None,
]
AUTHORS = ["ann", "Ann", "bob", "", "🚀", "\uff5e", None]
RESPONSE_BODIES = [
    None,
    "",
    " \n",
    '{"tags": ["@ann", "$ab", "@ann"]}',
    ' {"tags":["b","a","\\u00e9","\\ud83d\\ude80","\\uff5e"]}\r\n',
    '{"t\\u0061gs": ["\\u0061"]}',
    '{"tags": ["a\\n"]}',
    '{"tags": ["a\n"]}',
    '{"tags": ["", "s", "end", "a\\"b", "\\\\"]}',
    '{"tags": []}',
    '{"tags": [' + ", ".join(['"a"'] * 17) + "]}",
    '{"tags": [' + ", ".join(['"a"'] * 18) + '], "x": 1}',
    '{"tags": ["a"], "tags": ["b"]}',
    '{"tags": ["a"], "tags": null}',
    '{"tags": 1, "tags": ["b"], "x": {"k": 1, "k": 2}}',
    '{"tags": "[\\"a\\"]"}',
    '{"tags": [1, "a"]}',
    '{"tags": [true]}',
    '{"tags": [null]}',
    '{"tags": [["a"]]}',
    '{"tags": {"a": "b"}}',
    '{"Tags": ["a"]}',
    '{"x": {"tags": ["a"]}}',
    "{}",
    '[{"tags": ["a"]}]',
    '"{}"',
    "null",
    "1e999",
    "01",
    '{"tags": ["a"], "x": NaN}',
    '{"tags": ["a",]}',
    '{"tags": ["a"]} {"tags": ["b"]}',
    '{"tags": ["a"]},"end"',
    '{"tags": ["a"]}]',
    '{"tags": ["a"]}\x00',
    '{"tags": ["a',
    "{'tags': ['a']}",
    '{tags: ["a"]}',
    '```json\n{"tags": ["a"]}\n```',
]


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in ALL_SCHEMAS[table].split(","))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows, with values in the table's column order, to a single Parquet file."""
    schema = arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1, empty: bool = False) -> None:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    for table, rows in generate_edge_case_rows(seed).items():
        for part in range(3):
            write_rows(
                data_dir / f"{table}.parquet" / f"part{part}.parquet",
                table,
                [] if empty else rows[part::3],
            )


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    posts = list(_generate_posts(rng))
    unique_tables = {
        "posts": posts,
        "tokens": [
            (token_id, *_random_token(rng), rng.choice(WINDOW_BOUNDARIES))
            for token_id in range(0, 40, 2)
        ],
        "arm_poses": list(_generate_poses(rng)),
        "arm_predictions": list(_generate_predictions(rng)),
    }
    tables_allowing_duplicates = {
        "archive_posts": [
            (*post[1:4], _random_tags(rng))
            for post in [*rng.choices(posts, k=200), *_generate_posts(rng)]
        ],
        "label_responses": [
            (
                response_id,
                rng.randrange(1000),
                _random_timestamp(rng),
                rng.choice(RESPONSE_BODIES),
            )
            for response_id in range(1500)
        ],
        "tag_vocabulary": [
            *(
                (tag, "existing")
                for tag in ["moon", "Noon", "mood", "moon swap", "swap", "key", ""]
            ),
            *(
                (tag, "existing")
                for tag in ["c++", ".net", ":-)", "$ab", "$ac", "é", "it's"]
            ),
            *((tag, "banned") for tag in ["swap", "$COIN"]),
        ],
        "token_feed": list(_generate_token_feed(rng)),
        "employee_survey": list(_generate_employees(rng)),
        "gripper_samples": list(_generate_gripper_samples(rng)),
        "driver_calls": list(_generate_driver_calls(rng)),
        "gesture_reads": list(_generate_gesture_reads(rng)),
    }
    tables = unique_tables | {
        table: rows + rng.choices(rows, k=len(rows) // 5)
        for table, rows in tables_allowing_duplicates.items()
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(WINDOW_BOUNDARIES)
        + rng.choice([0, 0, 1, -1, rng.randrange(-(10**11), 10**11)]) * ONE_MICROSECOND
    )


def _random_tags(rng: random.Random) -> list[str | None] | None:
    rare_tags = [f"#rare{rng.randrange(60)}"] * rng.choice([0, 1, 1, 2, 4])
    return (
        None
        if rng.random() < 0.4
        else rng.choices(TAGS, k=rng.randrange(4)) + rare_tags
    )


def _generate_posts(rng: random.Random) -> Iterator[tuple]:
    prefixes = [
        "",
        "",
        "RT @Ann: ",
        "RT @bob: ",
        "RT @ann:",
        "rt @ann: ",
        " RT @ann: ",
        "RT @é: ",
        "x\nRT @ann: ",
    ]
    many_tags = " ".join(f"#t{index}" for index in range(20))
    for post_id in range(900):
        text = rng.choice(prefixes) + rng.choice(["", " "]).join(
            rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))
        )
        event_time = _random_timestamp(rng)
        delay = rng.choice(
            [
                -ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                TEN_MINUTES,
                TEN_MINUTES + ONE_MICROSECOND,
                timedelta(days=1),
                timedelta(days=1) + ONE_MICROSECOND,
            ]
        )
        content = rng.choice([text] * 18 + [None, many_tags])
        posted_at = rng.choice([event_time] * 19 + [None])
        yield post_id, content, posted_at, rng.choice(AUTHORS), _random_tags(
            rng
        ), post_id, None, event_time + delay


def _random_token(rng: random.Random) -> tuple:
    string_values = rng.choices(["a", "A", "", " a", None], k=3)
    return (
        *string_values,
        *rng.choices([1.5, 2.5, 0.0, *NULL_AND_NON_FINITE], k=2),
        rng.choice([None, 1, 2**62]),
    )


def _generate_token_feed(rng: random.Random) -> Iterator[tuple]:
    for feed_id in range(-5, 150):
        token_id = rng.choice([None, 3, rng.randrange(30)])
        observed_at = rng.choice([None, *WINDOW_BOUNDARIES])
        yield feed_id, token_id, *rng.choices(
            ["x", "X", "", None], k=2
        ), observed_at, *_random_token(rng), feed_id


def _generate_employees(rng: random.Random) -> Iterator[tuple]:
    schema = arrow_schema("employee_survey")
    for index in range(200):
        string_values = ["a", "A", "", " a ", 'b, "c"\r\nd', "#e\\", None]
        codes = [-1, 0, 1, 2, 3, 4, 5, 6, None]
        row = {
            field.name: rng.choice(
                string_values if field.type == pa.string() else codes
            )
            for field in schema
        }
        age = rng.randrange(18, 60)
        row |= {
            "employee_number": rng.choice([None, 1, 10**12 + index]),
            "age": age,
            "total_working_years": 3 * age - 54,
            "job_involvement": -age,
            "attrition": rng.choice(["Yes", "No", "No", None]),
            "gender": rng.choice(["Female", "Male"]),
            "over18": "Y",
            "marital_status": None,
            "department": f"unit {rng.randrange(70)}",
            "monthly_income": 900_000 if index == 0 else rng.randrange(1000, 5000),
            "distance_from_home": 7,
            "years_at_company": 5 if index % 10 else index,
            "standard_hours": None,
            "performance_rating": 3 if index == 1 else None,
        }
        yield tuple(row.values())


def _generate_device_timestamps(
    rng: random.Random, count: int
) -> Iterator[tuple[int, datetime, datetime]]:
    """Yield (device_id, event_time, received_at). Device 0 runs for minutes without a gap; device 5 has one row."""
    for device_id in range(6):
        event_time = datetime(2024, 11, 3, 0, 59, 59)
        intervals_us = [1, 49_999, 50_000, 50_000, 100_000, 149_999]
        if device_id:
            intervals_us = intervals_us * 4 + [
                150_000,
                200_000,
                200_001,
                59_900_000,
                400_000_000,
            ]
        for _ in range({0: 6 * count, 5: 1}.get(device_id, count)):
            event_time += rng.choice(intervals_us) * ONE_MICROSECOND
            yield device_id, event_time, event_time + rng.choice(
                [ONE_MICROSECOND] * 12
                + [TEN_MINUTES / 2, TEN_MINUTES, TEN_MINUTES + ONE_MICROSECOND]
            )


def _generate_gripper_samples(rng: random.Random) -> Iterator[tuple]:
    for device_id, sampled_at, received_at in _generate_device_timestamps(rng, 500):
        inputs = (
            rng.choices([True, False, None], [1, 4, 1], k=2)
            if device_id != 4
            else [None, False]
        )
        light_levels = (
            [None, 34, 35, 150, 151] if device_id != 3 else [100] * 50 + [0, 200]
        )
        yield device_id, sampled_at, received_at, *inputs, rng.choice(
            light_levels
        ), 1, 2, 3, rng.choice([None, -1, 29, 30, 40, 41, 50, 51, 255])


def _generate_driver_calls(rng: random.Random) -> Iterator[tuple]:
    targets_by_kind = {
        "read": range(148, 156),
        "write": [137, 139, 143, 144, 149, 159, 163],
        "mode": range(-1, 9),
        "servo": [3],
    }
    values = [
        None,
        -3,
        0,
        1,
        30,
        45,
        180,
        181,
        255,
        256,
        499,
        500,
        599,
        18_500,
        18_501,
        INT32_MAX,
        -INT32_MAX - 1,
    ]
    target = 0
    for device_id, called_at, _ in _generate_device_timestamps(rng, 200):
        kind = rng.choice([*targets_by_kind, "read", "read"])
        target = (
            target + 1
            if kind == "read" and target in (148, 150, 152, 154)
            else rng.choice([*targets_by_kind[kind], INT32_MAX])
        )
        yield device_id, called_at, kind, target, rng.choice(
            [rng.choice(values), rng.randrange(256)]
        )


def _generate_gesture_reads(rng: random.Random) -> Iterator[tuple]:
    for device_id, read_at, received_at in _generate_device_timestamps(rng, 400):
        up, left = rng.choice(
            [(0, 0), rng.choices([0, 1, -5, 19, -19, 20, -20, 30, 49, 50, -50], k=2)]
        )
        dark_frame = bytes([10, 200, 0, 13])
        neutral_frame = bytes([100] * 4)
        frames = [
            dark_frame,
            neutral_frame,
            *rng.choices(
                [dark_frame, neutral_frame], k=rng.choice([0, 1, 1, 1, 28, 29])
            ),
        ]
        payload = b"".join(
            [
                *frames,
                bytes([100 + up, 100 - up, 100 + left, 100 - left]),
                dark_frame,
                b"\xff" * rng.randrange(4),
            ]
        )
        fifo = rng.choice(
            [payload] * 12 + [None, b"", b"abc", dark_frame * 6, rng.randbytes(24)]
        )
        yield device_id, read_at, received_at, rng.choice(
            [1] * 30 + [3, -1, 0, -2]
        ), 0, fifo


def _generate_poses(rng: random.Random) -> Iterator[tuple]:
    for pose_id in range(1400):
        joints = rng.choice([2, 7])
        angles = [
            rng.uniform(-180, 180),
            rng.uniform(5, 175),
            *(rng.gauss(0, 30) for _ in range(joints - 2)),
        ]
        shoulder_rad = math.radians(angles[0])
        forearm_rad = math.radians(angles[0] + angles[1])
        position = [
            400 * math.cos(shoulder_rad) + 300 * math.cos(forearm_rad),
            400 * math.sin(shoulder_rad) + 300 * math.sin(forearm_rad),
            0,
        ]
        if joints == 7:
            position = rng.choice(
                [
                    [0.0, -0.0, 0.0],
                    *([rng.randrange(-6, 6) for _ in "xyz"] for _ in range(3)),
                ]
            )
        position = [round(float(value), 0) for value in position]
        if rng.random() < 0.05:
            position[rng.randrange(3)] = rng.choice([*NULL_AND_NON_FINITE, 1e6])
        if rng.random() < 0.05:
            angles = rng.choice(
                [
                    None,
                    [],
                    angles[1:],
                    [*angles, 1.0],
                    [rng.choice(NULL_AND_NON_FINITE), *angles[1:]],
                ]
            )
        yield pose_id, rng.choice(
            [0, rng.randrange(150)]
        ), joints, angles, *position, rng.random() < 0.2


def _generate_predictions(rng: random.Random) -> Iterator[tuple]:
    for prediction_id in range(600):
        path_id = rng.randrange(60)
        target = (
            [0.1, 0.1]
            if path_id < 5
            else [
                rng.choice(
                    [rng.uniform(-800, 800)] * 30 + [0.0] * 9 + NULL_AND_NON_FINITE
                )
                for _ in "xy"
            ]
        )
        sin_cos_values = [
            rng.choice(
                [rng.uniform(-2, 2)] * 60
                + [0.0, -0.0, -1.0, -1e-300] * 5
                + NULL_AND_NON_FINITE
            )
            for _ in range(4)
        ]
        yield prediction_id, (
            "level" if path_id < 5 else rng.choice(["dense", "Dense"])
        ), path_id, prediction_id % 7, *target, *sin_cos_values
    yield 600, "broken", 0, 0, 1.0, 1.0, None, 1.0, 1.0, 1.0
