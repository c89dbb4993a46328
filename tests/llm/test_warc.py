"""Round-trip tests for deduplicated WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from tagrip.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    rewrite_archives,
    write_archives,
)
from tagrip.llm.warc_records import CorruptArchiveError, build_gzip_record, read_records
from tagrip.sources.scratch import write_and_read
from tests.helpers import assert_same_rows, settings
from tests.llm.corpus import CONFLICTING_COLUMNS

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_BY_PAGE_ID = {
    -3: "<p>same</p>",
    1: "<p>same</p>",
    2: None,
    3: "",
    4: "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    5: "long " * 400_000,
    6: "long " * 400_000,
    7: "<p>the longer of two</p>",
    **dict.fromkeys(range(100, 400), "<p>same</p>"),
}


@pytest.fixture(scope="module")
def pages(spark):
    urls = {1: None, 399: "http://example.com/é b\r\nWARC-Type: forged"}
    rows = [
        (page_id, urls.get(page_id, f"http://example.com/{page_id}"), html)
        for page_id, html in HTML_BY_PAGE_ID.items()
    ]
    rows += [
        rows[0],
        rows[-1],
        (7, "http://example.com/7", "<p>same</p>"),
        (None, "http://example.com/", "lost"),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: F.lit(1) for name in (*CONFLICTING_COLUMNS, "payload")}
    )


def expected_rows(min_bytes):
    for page_id, html in HTML_BY_PAGE_ID.items():
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, other_html in HTML_BY_PAGE_ID.items()
            if (other_html or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, "revisit" if is_revisit else "response", (
            canonical_id if is_revisit else None
        ), len(payload), digest, payload


def read_archived_pages(spark, archive_dir):
    records = resolve_revisits(read_archives(spark, str(archive_dir)))
    return records.select(
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )


def read_raw_warc_records(archive_dir):
    return [
        record
        for path in archive_dir.glob("*.warc.gz")
        for record in read_records(gzip.open(path))
    ]


def test_payloads_round_trip_and_are_deduplicated(spark, pages, tmp_path):
    archive_dir = tmp_path / "my archives"
    files = write_archives(
        pages_to_captures(pages), str(archive_dir), archive_bytes=20_000
    ).collect()
    assert_same_rows(read_archived_pages(spark, archive_dir), expected_rows(0))
    assert len(files) > 3 and all(
        (archive_dir / file.name).stat().st_size == file.bytes for file in files
    )

    records = {
        fields["warc-record-id"]: (fields, block)
        for fields, block in read_raw_warc_records(archive_dir)
    }
    assert len(records) == len(HTML_BY_PAGE_ID) + len(files)
    assert sum(b"<p>same</p>" in block for _, block in records.values()) == 1
    for fields, _ in records.values():
        if fields["warc-type"] == "revisit":
            original, _ = records[fields["warc-refers-to"]]
            assert original["warc-payload-digest"] == fields["warc-payload-digest"]
            assert original["warc-target-uri"] == fields["warc-refers-to-target-uri"]

    first_member = zlib.decompressobj(31).decompress(
        (archive_dir / files[0].name).read_bytes()
    )
    assert [
        fields["warc-type"] for fields, _ in read_records(io.BytesIO(first_member))
    ] == ["warcinfo"]


@pytest.mark.parametrize(("broadcast_rows", "shuffled"), [(1000, False), (10, True)])
def test_shuffles_payloads_only_when_revisits_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_rows, shuffled
):
    plans = []

    def capture_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_and_read(df, path)

    monkeypatch.setattr("tagrip.llm.warc.write_and_read", capture_plan_and_write)
    unique_pages = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in HTML_BY_PAGE_ID.items()],
        PAGE_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_archives(
            pages_to_captures(unique_pages),
            f"{tmp_path}/new",
            broadcast_rows=broadcast_rows,
        )
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [shuffled]
    assert_same_rows(read_archived_pages(spark, tmp_path / "new"), expected_rows(0))


def test_rewrite_resolves_existing_revisits_with_new_min_bytes(spark, pages, tmp_path):
    write_archives(pages_to_captures(pages), f"{tmp_path}/old")
    rewrite_archives(spark, f"{tmp_path}/old", f"{tmp_path}/new", min_bytes=12)
    assert_same_rows(read_archived_pages(spark, tmp_path / "new"), expected_rows(12))


def test_handles_third_party_archives_and_orphaned_revisits(spark, tmp_path):
    def build_record(record_type, name, payload, block):
        header = (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI:\r\n {name}\r\n"
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    (tmp_path / "plain.warc").write_bytes(
        build_record("response", "a", b"body", b"HTTP/1.1 200 OK\r\n\r\nbody")
        + build_record("request", "q", b"", b"GET / HTTP/1.1")
        + build_record("revisit", "b", b"body", b"")
        + build_record("revisit", "c", b"elsewhere", b"")
    )
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_same_rows(
        records.select("url", "payload"), [("a", b"body"), ("b", b"body"), ("c", None)]
    )
    with pytest.raises(Exception, match="no response holds the payload of c"):
        rewrite_archives(spark, str(tmp_path), f"{tmp_path}/new")


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(
    spark, pages, tmp_path
):
    assert write_archives(
        pages_to_captures(pages.limit(0)), f"{tmp_path}/none"
    ).isEmpty()
    assert read_archived_pages(spark, tmp_path / "none").isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_to_captures(pages), f"{tmp_path}/none")


# Each of these corrupts a record on purpose.
@pytest.mark.parametrize(
    "damage",
    [lambda raw: raw[:-6], lambda raw: raw.replace(b"body", b"BODY"), bytes.lower],
)
def test_detects_corrupt_records(damage):
    raw = gzip.decompress(build_gzip_record({"WARC-Type": "response"}, b"body"))
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damage(raw))))
