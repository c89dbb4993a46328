"""Fuzz-test reply parsing against Python's JSON parser using randomly mutated synthetic replies."""

import json
import random
import re

import pytest

from tagrip.operators.posts.replies import (
    with_failure_flag,
    with_parsed_tags,
    with_violations,
)
from tests.awkward_tables import RESPONSE_BODIES

INVALID = object()


def parse_strict_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def replies(spark):
    rng, bodies = random.Random(3), []
    fragments = [
        *'{}[]",:\\ \n\t\f\x00\x7f-+.e01su/\ufeff\xa0é',
        "",
        "",
        "null",
        "true",
        '"end"',
        '"tags":',
        "/**/",
    ]
    seed_bodies = [body for body in RESPONSE_BODIES if body and "ud83d" not in body]
    for body in rng.choices(seed_bodies, k=6000):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randrange(2) :]
            )
        bodies.append((body, body))
    return spark.createDataFrame(bodies, "original string, body string")


def test_status_and_tags(replies):
    for body, status, tags in with_parsed_tags(replies).collect():
        match parse_strict_json(body):
            case {"tags": list(items)} if all(isinstance(item, str) for item in items):
                expected = "ok", sorted(set(items))
            case dict(members) if "tags" not in members:
                expected = "missing_key", []
            case other:
                expected = "invalid_json" if other is INVALID else "wrong_shape", None
        assert (status, tags) == expected, body


def test_violations(replies):
    for body, is_valid, violations in with_violations(replies).collect():
        parsed = parse_strict_json(body)
        expected = ["not_object"]
        if isinstance(parsed, dict):
            items = parsed["tags"] if isinstance(parsed.get("tags"), list) else None
            violation_flags = {
                "bad_item": any(
                    not (isinstance(tag, str) and re.fullmatch("[a-z0-9 @#$_]+", tag))
                    for tag in items or []
                ),
                "extra_key": set(parsed) - {"tags"},
                "missing_tags": "tags" not in parsed,
                "not_list": "tags" in parsed and items is None,
                "too_few": items == [],
                "too_many": len(items or []) > 17,
            }
            expected = [
                rule for rule, is_violated in violation_flags.items() if is_violated
            ]
        assert (is_valid, violations) == (not expected, expected), body


def test_failure_flag(replies):
    for body, failed in with_failure_flag(replies).collect():
        assert failed == (not isinstance(parse_strict_json(body), dict)), body


def test_large_bodies_do_not_fail_the_job(spark):
    bodies = [
        "[" * 100_000 + "]",
        json.dumps({"tags": ["a"] * 50_000}),
        json.dumps({"tags": ["\n" * 100_000]}),
        '"' * 99_999,
    ]
    parsed_df = with_parsed_tags(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    assert [row.status for row in parsed_df.collect()] == [
        "invalid_json",
        "ok",
        "ok",
        "invalid_json",
    ]
