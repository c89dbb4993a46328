"""Test secret detection and redaction. All credentials, digests and identifiers here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

from tagrip.llm import queries
from tagrip.llm.secret_scan import find_secrets, redact_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_pattern_matches(text):
    text = text or ""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def find_high_entropy_secrets(spark, candidates, **options):
    docs = documents(
        spark,
        ((doc_id, f"😀 see {text} here") for doc_id, text in enumerate(candidates)),
    )
    rows = find_secrets(docs, **options).orderBy("doc_id").collect()
    return [
        [row.text[start:end] for kind, start, end in row.secrets if kind == "random"]
        for row in rows
    ]


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    fragments = "token PassWord api_key APIKEY ſecret toKen = : \" ' AKIA ABCDEFGH 0123456789ab abcde f é 😀 . \n".split(
        " "
    )
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*fragments, " "], k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "a" * 23,
        "a" * 24,
    ]
    texts += [
        "f" * 23 + "apikey=123456",
        generate_text(1, 300_000) + " secret='at-the-very-end'",
        "Zq" * 200_000,
    ]
    rows = [*enumerate(texts), (None, texts[-3]), (None, texts[-3])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def expected_summary(text):
        spans = ",".join(expected_pattern_matches(text))
        return (
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    findings = queries.secret_findings(spark, str(tmp_path)).collect()
    pattern_findings = [
        (*row[:5], re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(","))
        for row in findings
    ]
    assert_same_rows(
        pattern_findings, [(doc_id, *expected_summary(text)) for doc_id, text in rows]
    )
    assert min(sum(row[column] for row in findings) for column in (1, 2, 3)) > 10


def test_detects_high_entropy_strings_of_unknown_format(spark):
    rng = random.Random(5)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randrange(18, 50))).decode()
        for _ in range(300)
    ]
    assert sum(
        detected == [key]
        for detected, key in zip(find_high_entropy_secrets(spark, keys), keys)
    ) >= 0.97 * len(keys)


def test_detects_short_grouped_and_punctuated_secrets(spark):
    # These keys and passwords are fake test data.
    secrets = [
        "q8Zr2LxV0pTb7KfW",
        "XQZJV-KWPFH-GTYRM-BDLCS",
        "xqzjv_kwpfh_gtyrm_bdlcs",
        "q8Z#r2L!xV0$pT;b7K",
    ]
    assert find_high_entropy_secrets(spark, secrets) == [[secret] for secret in secrets]
    rng = random.Random(7)
    keys = [
        "-".join("".join(rng.choices(string.ascii_uppercase, k=5)) for _ in range(4))
        for _ in range(300)
    ]
    assert sum(
        detected == [key]
        for detected, key in zip(find_high_entropy_secrets(spark, keys), keys)
    ) >= 0.97 * len(keys)


def test_min_length_is_configurable(spark):
    # These keys are fake test data.
    keys = ["q8Zr2LxV0pTb", "q8Zr2LxV0pTb7KfW"]
    assert find_high_entropy_secrets(spark, keys, min_length=12) == [
        [key] for key in keys
    ]
    assert find_high_entropy_secrets(spark, keys, min_length=17) == [[], []]


def test_ignores_names_timestamps_emails_and_urls(spark):
    non_secrets = [
        "HAVE_SYS_PARAM_H",
        "2024-11-15T13-00-00Z",
        "Jo.Lee.55@mail4.example.com",
        "https://x.io/?q=Z&p=2",
    ]
    non_secrets += ["20241115T130000Z", "einieerpfverkeit"]
    assert find_high_entropy_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_ignores_digests_identifiers_and_long_words(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByClassName",
        "MAX_CONNECTIONS_PER_HOST_V2",
        "usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtskapitaen",
        "2024-11-15_13-00-00_000123",
        str(uuid.UUID(int=random.Random(1).getrandbits(128))),
        hashlib.sha256(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
    ]
    assert find_high_entropy_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_masks_overlapping_findings_once(spark):
    expected_by_input = {
        f"😀 token = '{'ab12' * 8}', then q8Zr2LxV0pTb7KfWc3YhN5 end": "😀 [SECRET]', then [SECRET] end",
        "xqzjvkwpfhgtyrmbdlcsqx": "[SECRET]",
        "nothing": "nothing",
        None: None,
    }
    expected = documents(spark, enumerate(expected_by_input.values())).collect()
    assert_same_rows(
        redact_secrets(documents(spark, enumerate(expected_by_input))), expected
    )


def test_scan_handles_empty_input_and_avoids_shuffle(spark):
    assert find_secrets(documents(spark, [])).collect() == []
    assert "Exchange" not in get_executed_plan(
        find_secrets(documents(spark, [(1, "text")]))
    )
