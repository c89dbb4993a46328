"""Reader and writer for the token file format. All numbers are little-endian.

    file        = MAGIC, block..., table, checkpoints, trailer
    block       = doc_id i64[n], has_id u8[n], length u32[n], encoded token ids of the n documents
    table       = zlib-compressed frequency table shared by all blocks
    checkpoints = one CHECKPOINT_DTYPE record per block
    trailer     = table size u32, checkpoints size u32, CRC-32 of both u32, MAGIC

Documents never span blocks. Any block can be decoded independently, given the table and its checkpoint.
"""

import struct
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagrip.llm.ragged import Ragged
from tagrip.llm.rans import CorruptDataError, FrequencyTable

MAGIC = b"RANSTOK1"
CHECKPOINT_DTYPE = np.dtype(
    [
        ("offset", "<u8"),
        ("bytes", "<u8"),
        ("tokens", "<u8"),
        ("documents", "<u4"),
        ("stored_crc", "<u4"),
        ("decoded_crc", "<u4"),
    ]
)
_TRAILER_FORMAT = f"<III{len(MAGIC)}s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


@dataclass(frozen=True)
class Block:
    """Consecutive documents and their token ids."""

    doc_ids: pa.Int64Array
    ids: Ragged


def write_blocks(file: pa.NativeFile, blocks: Sequence[Block]) -> int:
    """Write a complete token file, with one frequency table built from all blocks, and return its size in bytes."""
    vocab_size = 1 + max(int(block.ids.values.max()) for block in blocks)
    table = FrequencyTable.from_counts(
        sum(np.bincount(block.ids.values, minlength=vocab_size) for block in blocks)
    )
    offset, checkpoints = file.write(MAGIC), []
    for block in blocks:
        ids = block.ids.values.astype("<u4")
        header_columns = (
            block.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            block.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            block.ids.lengths.astype("<u4"),
        )
        payload = b"".join(
            column.tobytes() for column in header_columns
        ) + table.encode(ids)
        checkpoints.append(
            (
                offset,
                len(payload),
                len(ids),
                len(block.ids),
                zlib.crc32(payload),
                zlib.crc32(ids),
            )
        )
        offset += file.write(payload)
    table_data = zlib.compress(table.to_bytes())
    checkpoint_data = np.array(checkpoints, CHECKPOINT_DTYPE).tobytes()
    footer = table_data + checkpoint_data
    trailer = struct.pack(
        _TRAILER_FORMAT,
        len(table_data),
        len(checkpoint_data),
        zlib.crc32(footer),
        MAGIC,
    )
    return offset + file.write(footer + trailer)


class TokenFile:
    """Random-access reader for a token file. Raises CorruptDataError on any checksum mismatch."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_end = file.size() - _TRAILER_BYTES
        if footer_end < len(MAGIC) or file.read_at(len(MAGIC), 0) != MAGIC:
            raise CorruptDataError("not a token file")
        table_size, checkpoints_size, crc, magic = struct.unpack(
            _TRAILER_FORMAT, file.read_at(_TRAILER_BYTES, footer_end)
        )
        footer_size = table_size + checkpoints_size
        if magic != MAGIC or footer_size > footer_end:
            raise CorruptDataError("the file is cut off")
        footer = file.read_at(footer_size, footer_end - footer_size)
        if zlib.crc32(footer) != crc:
            raise CorruptDataError("the table or the checkpoints fail their checksum")
        self._table = FrequencyTable.from_bytes(zlib.decompress(footer[:table_size]))
        self.checkpoints = np.frombuffer(footer, CHECKPOINT_DTYPE, offset=table_size)

    def block(self, index: int) -> Block:
        """Read and decode one block."""
        offset, size, n_tokens, n_docs, stored_crc, decoded_crc = self.checkpoints[
            index
        ].tolist()
        payload = self._file.read_at(size, offset)
        if zlib.crc32(payload) != stored_crc:
            raise CorruptDataError(f"block {index} fails its checksum")
        doc_ids = np.frombuffer(payload, "<i8", n_docs)
        has_id = np.frombuffer(payload, bool, n_docs, doc_ids.nbytes)
        lengths = np.frombuffer(payload, "<u4", n_docs, doc_ids.nbytes + has_id.nbytes)
        ids = self._table.decode(
            payload[doc_ids.nbytes + has_id.nbytes + lengths.nbytes :], n_tokens
        ).astype("<u4")
        if zlib.crc32(ids) != decoded_crc:
            raise CorruptDataError(f"the ids of block {index} fail their checksum")
        return Block(pa.array(doc_ids, mask=~has_id), Ragged.from_lengths(ids, lengths))
