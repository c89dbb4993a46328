"""Write a corpus as entropy-coded token ids, and read its blocks back in parallel.

Texts are sorted once and tokenised once. Each file embeds the frequency table shared by its blocks,
so it can be read, copied or replaced independently. See ``token_format`` for the file layout.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.llm.documents import content_version
from tagrip.llm.files import resolve_uri, create_folder, open_file, publishing
from tagrip.llm.ragged import Ragged, split_ranges_by_size
from tagrip.llm.texts import (
    sanitise_text,
    release_memory,
    small_batches,
    iter_text_chunks,
)
from tagrip.llm.token_format import Block, TokenFile, write_blocks
from tagrip.llm.tokenising import TOKENIZER_FILE, TextEncoder, make_encoder_factory
from tagrip.operators.expand import repartition_by_keys
from tagrip.operators.running_totals import with_start_offsets
from tagrip.sources.scratch import write_and_read

EOS_TOKEN_ID = 2
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 25
BLOCKS_PER_READ = 4
# Larger chunks deduplicate more words, but encoding needs about 15x the chunk size in memory.
ENCODING_CHUNK_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = EOS_TOKEN_ID,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, to ``*.rans`` files in a new folder, sorted by doc_id.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``.
    Returns the manifest of files, whose names also sort in doc_id order. It is saved under
    ``manifest``, which marks the folder as complete.

    Every row is written, including duplicates. Rows with the same doc_id are ordered shortest text
    first, and null doc_ids sort last. A null or empty text is written as just ``end_id``. Other
    columns are ignored. Empty input produces no token files.
    """
    output_dir = create_folder(docs.sparkSession, folder)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        sanitise_text("text").alias("text"),
        content_version("text").alias("version"),
        F.spark_partition_id().alias("origin"),
    )
    # Duplicate rows are interchangeable, so sorting by source partition spreads a skewed key across tasks.
    sorted_rows = rows.orderBy(F.asc_nulls_last("doc_id"), "version", "origin").select(
        "doc_id", "text"
    )
    build_blocks = partial(
        _blocks, make_encoder_factory(tokenizer_file), end_id, block_tokens
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, blocks in enumerate(
            _group_blocks_into_files(build_blocks(batches), file_tokens)
        ):
            name = f"tokens-{partition_id:07d}-{file_index:05d}.rans"
            with publishing(output_dir, name) as file:
                size = write_blocks(file, blocks)
            n_tokens = [len(block.ids.values) for block in blocks]
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "name": [name],
                    "bytes": [size],
                    "block_tokens": [n_tokens],
                }
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from write_files(batches)
        release_memory()

    manifest = sorted_rows.mapInArrow(
        write_partition, "part long, name string, bytes long, block_tokens array<long>"
    )
    with small_batches(docs.sparkSession, ENCODING_CHUNK_BYTES):
        return write_and_read(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ``ids`` (little-endian uint32).

    Fails if a file listed in the manifest is missing or corrupt.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    blocks = manifest.select(
        "part", "name", F.posexplode("block_tokens").alias("block", "tokens")
    )
    offsets = with_start_offsets(blocks, "tokens", [], "part", ["name", "block"])
    partitioned = repartition_by_keys(
        offsets.withColumn("run", F.floor(F.col("block") / BLOCKS_PER_READ)),
        "name",
        "run",
    )
    reader = partial(_read_blocks, resolve_uri(spark, folder))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return partitioned.sortWithinPartitions("name", "block").mapInArrow(reader, schema)


def _blocks(
    new_encoder: Callable[[], TextEncoder],
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Block]:
    encode = None
    for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
        encode = encode or new_encoder()
        encoded = encode(chunk["text"])
        with_eos = Ragged.from_lengths(
            np.insert(encoded.values, encoded.offsets[1:], end_id), encoded.lengths + 1
        )
        for start, end in split_ranges_by_size(with_eos.lengths, block_tokens):
            offsets = with_eos.offsets[start : end + 1]
            ids = with_eos.values[offsets[0] : offsets[-1]]
            # Blocks are buffered until their file is full, so store downcast copies that do not retain the texts.
            doc_ids = chunk["doc_id"].take(np.arange(start, end))
            yield Block(
                doc_ids,
                Ragged(ids.astype(np.min_scalar_type(ids.max())), offsets - offsets[0]),
            )


def _group_blocks_into_files(
    blocks: Iterator[Block], file_tokens: int
) -> Iterator[list[Block]]:
    buffer, n_tokens = [], 0
    for block in blocks:
        buffer.append(block)
        n_tokens += len(block.ids.values)
        if n_tokens >= file_tokens:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_refs = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, file_block_refs in groupby(block_refs, itemgetter("name")):
        with open_file(f"{folder}/{name}") as stream:
            token_file = TokenFile(stream)
            for block_ref in file_block_refs:
                block = token_file.block(block_ref["block"])
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": block_ref["start"] + block.ids.offsets[:-1],
                        "n_tokens": block.ids.lengths,
                        "ids": pa.array(
                            [ids.tobytes() for ids in block.ids], pa.binary()
                        ),
                    }
                )
