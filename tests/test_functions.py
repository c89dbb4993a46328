"""Tests of column expressions against closed-form results and hand-written cases."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagrip.functions.angles import decode_angle, encode_angles
from tagrip.functions.clock import (
    HOUR,
    interval_micros,
    parse_time,
    time_bucket_start,
    time_literal,
    format_timestamp,
)
from tagrip.functions.numbers import chi_square_tail
from tagrip.functions.text import ascii_lower, extract_tags, parse_tag_list


@pytest.mark.parametrize(
    "moment",
    [
        "2024-11-15",
        "2024-13-01 00:00:00",
        "2024-11-15 13:00:00' OR true --",
        None,
        datetime.now(UTC),
    ],
)
def test_parse_time_rejects_malformed_timestamps(moment):
    with pytest.raises(ValueError):
        parse_time(moment)


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 1, 1),
    ],
)
def test_time_arithmetic_ignores_session_time_zone(spark, moment):
    time_col = time_literal(moment)
    reference_time = datetime(2024, 11, 3, 1, 30)
    actual = (
        spark.range(1)
        .select(
            interval_micros(time_col - time_literal(reference_time)),
            time_bucket_start(time_col, HOUR),
            format_timestamp(time_col),
        )
        .first()
    )
    hour_start = moment.replace(minute=0, second=0, microsecond=0)
    assert actual == (
        (moment - reference_time) // timedelta(microseconds=1),
        hour_start,
        f"{moment:%Y-%m-%d %H:%M:%S}",
    )


def test_chi_square_tail_matches_finite_series(spark):
    def reference_tail(statistic, dof):
        x = statistic / 2
        powers = [dof / 2 - step for step in range(1, dof // 2 + 1)]
        terms = (
            math.exp(power * math.log(x) - x - math.lgamma(power + 1))
            for power in powers
        )
        return sum(terms) + dof % 2 * math.erfc(math.sqrt(x))

    cases = [
        (dof * ratio, dof)
        for dof in (1, 2, 3, 10, 69, 5000)
        for ratio in (1e-9, 0.3, 0.97, 1.0, 1.05, 3.84, 40.0, 1e9)
    ]
    df = spark.createDataFrame(cases, "statistic double, dof int")
    for statistic, dof, p_value in df.withColumn(
        "p", chi_square_tail("statistic", "dof")
    ).collect():
        assert p_value == pytest.approx(reference_tail(statistic, dof), abs=1e-9)


def test_angle_encoding_round_trips(spark):
    df = spark.createDataFrame(
        [([float(angle)],) for angle in range(-533, 540, 23)], "angles array<double>"
    )
    encoded_df = df.withColumn("codes", encode_angles("angles", 1)).selectExpr(
        "angles[0]", "codes[0] AS s", "codes[1] AS c"
    )
    for angle, _, _, decoded in encoded_df.withColumn(
        "decoded", decode_angle("s", "c")
    ).collect():
        assert decoded == pytest.approx(180 - (180 - angle) % 360)


def test_extract_tags_requires_word_boundary_and_letter_in_cashtags(spark):
    text = F.lit("$Moon $5 #1 me@mail ##Twice é@Ann. \u212a#K #a#b $moon")
    assert spark.range(1).select(extract_tags(ascii_lower(text))).first()[0] == [
        "$moon",
        "#1",
        "#twice",
        "@ann",
        "#k",
        "#a",
    ]


def test_parse_tag_list_accepts_python_and_json_quoting(spark):
    tags = ["a", None, "None", "it's", 'say "None"', "back\\slash", None]
    texts = [repr(tags), '["a", null]', "[]", "not a list", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in df.select(parse_tag_list(F.col("text"))).collect()] == [
        tags,
        ["a", None],
        [],
        None,
        None,
    ]
