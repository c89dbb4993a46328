"""Read and write WARC archives, storing each payload once and its duplicates as revisit records.

A *capture* has the columns page_id, url, fetched_at (a WARC date), http_headers and payload (both
binary). Deduplication uses only capture metadata, which is aggregated to one original per payload
digest before the shuffle, so even a payload that makes up a third of a crawl causes no skew.
Revisits are written from that metadata, and responses from the partitions that hold their payloads.
"""

import gzip
import io
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagrip.llm.documents import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    deduplicate_by_key,
    has_duplicate_keys,
    content_version,
)
from tagrip.llm.files import list_files, create_folder, open_file, publishing
from tagrip.llm.texts import CHUNK_BYTES
from tagrip.llm.warc_records import (
    BLANK_LINE,
    normalise_digest,
    build_gzip_record,
    format_digest,
    read_records,
    compute_sha1_digest,
)
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise, write_and_read

ARCHIVE_BYTES = 1 << 30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
HTML_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# WARC 1.1 profile for revisits whose payload is identical to that of an earlier record.
REVISIT_PROFILE_URI = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(pages: DataFrame, fetched_at: str = UNKNOWN_DATE) -> DataFrame:
    """Convert pages (page_id, url, html) to HTTP 200 captures with UTF-8 payloads, treating null html as empty."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    http_headers = F.concat(F.lit(HTML_HEADERS), F.octet_length(payload)).cast("binary")
    return pages.select(
        "page_id",
        "url",
        F.lit(fetched_at).alias("fetched_at"),
        http_headers.alias("http_headers"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Write captures to ``*.warc.gz`` files in a new folder and return a manifest of those files.

    Among captures with identical payloads of at least ``min_bytes``, the largest page_id is written
    as a response and the rest as revisits. Record ids, digests and lengths are regenerated. The
    manifest is also saved under ``manifest``, which marks the folder as complete. Payloads are
    shuffled only if there are duplicate page_ids or more than ``broadcast_rows`` revisits.

    Captures with a null page_id are dropped, and duplicate page_ids keep the longest payload.
    A null payload is treated as empty; a null url, date or HTTP header gets a placeholder.
    Other columns are ignored. Empty input produces no archives.
    """
    output_folder = create_folder(captures.sparkSession, folder)
    version = F.struct(
        content_version("payload"),
        F.xxhash64("url", "fetched_at", "http_headers", "payload"),
    )
    captures = (
        _fill_missing_fields(captures)
        .where("page_id IS NOT NULL")
        .withColumn("version", version)
    )
    metadata = materialise(_get_capture_metadata(captures), "capture-headers")
    if has_duplicate_keys(metadata, "page_id"):
        captures, metadata = (
            deduplicate_by_key(df, "page_id", F.desc("version"))
            for df in (captures, metadata)
        )
    revisits = materialise(
        _find_revisits(metadata.where(F.col("payload_bytes") >= min_bytes)), "revisits"
    )
    responses = captures.join(
        broadcast_if_small(revisits.select("page_id"), broadcast_rows),
        "page_id",
        "left_anti",
    )
    records = (
        responses.drop("version")
        .unionByName(revisits, allowMissingColumns=True)
        .sortWithinPartitions("page_id")
    )
    manifest = records.mapInArrow(
        partial(_write_files, output_folder, archive_bytes),
        "name string, records long, bytes long",
    )
    return write_and_read(manifest, f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, headers_only: bool = False
) -> DataFrame:
    """Read the response and revisit records from all ``*.warc`` and ``*.warc.gz`` files in a folder.

    Each row is a capture plus record_type, payload_digest and payload_bytes. Revisits have a null
    payload and size until they are resolved. Records written by other tools use a hash of their
    record id as page_id. A corrupt archive raises an error.
    """
    files = list_files(spark, folder, "*.{warc,warc.gz}")
    records = files.mapInArrow(
        partial(_read_files, headers_only), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.drop("http_headers", "payload") if headers_only else records


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on payload digest, adding the payload, its size and the page_id as ``refers_to``.

    If several responses match, the one with the largest page_id is used. If none match, all three
    columns are null. ``refers_to`` is always null for responses.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    originals = deduplicate_by_key(responses, "payload_digest", F.desc("page_id"))
    resolved = lookup_join(
        records.where("record_type = 'revisit'").drop(*payload_columns),
        originals.select(
            "payload_digest", F.col("page_id").alias("refers_to"), *payload_columns
        ),
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def rewrite_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate existing archives into a new folder. Fails if a revisit has no matching response."""
    missing_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response holds the payload of"), "url")
    )
    captures = resolve_revisits(read_archives(spark, source)).withColumn(
        "payload", F.coalesce("payload", missing_error)
    )
    return write_archives(captures, target, min_bytes)


def _fill_missing_fields(captures: DataFrame) -> DataFrame:
    return captures.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce("fetched_at", F.lit(UNKNOWN_DATE)).alias("fetched_at"),
        F.coalesce("http_headers", F.lit(b"HTTP/1.1 200 OK")).alias("http_headers"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    )


def _get_capture_metadata(captures: DataFrame) -> DataFrame:
    """Replace each payload with its size, SHA-1 digest and xxHash checksum."""
    metadata_columns = {
        "payload_bytes": F.octet_length("payload"),
        "digest": F.unhex(F.sha1("payload")),
        "checksum": F.xxhash64("payload"),
    }
    return captures.withColumns(metadata_columns).drop("payload")


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return the metadata of captures with a duplicate payload, each with the ``original`` that stores it."""
    original = F.max(F.struct("page_id", "url", "fetched_at", "checksum")).alias(
        "original"
    )
    originals = metadata.groupBy("digest").agg(original, F.count("*").alias("captures"))
    duplicates = lookup_join(metadata, originals.where("captures > 1"), ["digest"])
    # SHA-1 collisions can be crafted, so a second hash must also match before a payload is dropped.
    duplicates = duplicates.where(
        "page_id != original.page_id AND checksum = original.checksum"
    )
    return duplicates.select(
        "page_id", "url", "fetched_at", "http_headers", "digest", "original"
    )


def _write_files(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch[offset : offset + 64].to_pylist()
    )
    for first in captures:
        name = f"pages-{first['page_id']}.warc.gz"
        record_count = 0
        with publishing(folder, name) as archive:
            bytes_written = archive.write(
                _build_warcinfo_record(name, first["fetched_at"])
            )
            for capture in chain([first], captures):
                bytes_written += archive.write(_build_capture_record(capture, name))
                record_count += 1
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "bytes": [bytes_written]}
        )


def _build_warcinfo_record(archive_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(archive_name),
        "WARC-Date": _escape_header_value(date),
        "WARC-Filename": archive_name,
        "Content-Type": "application/warc-fields",
    }
    return build_gzip_record(
        fields, b"software: tagrip\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(capture: dict[str, Any], archive_name: str) -> bytes:
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_capture_id(capture),
        "WARC-Warcinfo-ID": _make_record_id(archive_name),
        "WARC-Date": _escape_header_value(capture["fetched_at"]),
        "WARC-Target-URI": _escape_header_value(capture["url"]),
        "WARC-Payload-Digest": (
            format_digest(capture["digest"])
            if original
            else compute_sha1_digest(capture["payload"])
        ),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return build_gzip_record(
            fields, capture["http_headers"] + BLANK_LINE + capture["payload"]
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE_URI,
        "WARC-Refers-To": _make_capture_id(original),
        "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
        "WARC-Refers-To-Date": _escape_header_value(original["fetched_at"]),
        "WARC-Truncated": "length",
    }
    return build_gzip_record(fields, capture["http_headers"] + BLANK_LINE)


def _make_capture_id(capture: dict[str, Any]) -> str:
    return _make_record_id(
        f"{capture['page_id']} {capture['fetched_at']} {capture['url']}"
    )


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _escape_header_value(value: str) -> str:
    """Percent-encode characters that could terminate a header line or are not allowed in a URI."""
    return quote(value, safe=string.punctuation)


def _read_files(
    headers_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        with open_file(uri) as raw_file:
            stream = (
                gzip.GzipFile(fileobj=raw_file)
                if uri.endswith(".gz")
                else io.BufferedReader(raw_file)
            )
            rows, buffered_bytes = [], 0
            for fields, block in read_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block, headers_only))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(
    fields: dict[str, str], block: bytes, headers_only: bool
) -> dict[str, Any]:
    http_headers, separator, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest")
    else:
        http_headers, payload = (http_headers, payload) if separator else (None, block)
        digest = compute_sha1_digest(payload)
    row = {
        "page_id": int(
            fields.get("page-id")
            or xxhash.xxh3_64_intdigest(fields["warc-record-id"].encode()) >> 1
        ),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fetched_at": fields.get("warc-date"),
        "payload_digest": digest and normalise_digest(digest),
        "payload_bytes": None if payload is None else len(payload),
    }
    return (
        row
        if headers_only
        else row | {"http_headers": http_headers, "payload": payload}
    )
