"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or fails a digest check."""


def format_digest(digest: bytes) -> str:
    """Format a raw SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def compute_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as a WARC header value."""
    return format_digest(hashlib.sha1(content).digest())


def normalise_digest(digest: str) -> str:
    """Strip the algorithm prefix from a base32 or hexadecimal digest and return it in upper-case base32."""
    value = digest.rpartition(":")[2]
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if len(value) == 40
        else value.upper()
    )


def build_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a separate gzip member, which allows random access by offset."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": compute_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    header = LINE_END.join(line.encode() for line in lines)
    return gzip.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lower-case names) and validated block of each record in an uncompressed stream."""
    while version := stream.readline(64):
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"expected the start of a record, found {version!r}"
            )
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is cut off"
            )
        expected_digest = fields.get("warc-block-digest", "")
        if expected_digest.lower().startswith("sha1:") and normalise_digest(
            expected_digest
        ) != normalise_digest(compute_sha1_digest(block)):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} fails its digest"
            )
        yield fields, block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(LINE_END).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
