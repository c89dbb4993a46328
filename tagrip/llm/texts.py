"""Run vectorised kernels over whole texts inside Spark tasks, in chunks of bounded byte size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tagrip.llm.ragged import Ragged, split_ranges_by_size

CHUNK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.Array], pa.Array]


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


@contextmanager
def small_batches(spark: SparkSession, limit: int = CHUNK_BYTES) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``limit`` bytes.

    Spark's default batch size is large, and every task holds several copies of a batch off-heap.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, limit)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers outlive their tasks and compete with the JVM for memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, end in _byte_ranges(batch["text"], limit):
            yield batch[start:end]


def apply_text_kernel(
    text: Column | str,
    make_kernel: Callable[[], TextKernel],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF. ``make_kernel`` initialises the kernel once per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in filter(len, batches):
            kernel = kernel or make_kernel()
            yield pa.concat_arrays(
                [
                    kernel(texts[start:end])
                    for start, end in _byte_ranges(texts, chunk_bytes)
                ]
            )

    def text_kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        release_memory()

    return F.arrow_udf(text_kernel_udf, result_type)(sanitise_text(text))


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and dictionary-encode them, returning per-text word ids and the dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_ids = Ragged.from_lengths(
        words.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(words.dictionary).to_numpy() > 0
    return word_ids.where(non_empty[word_ids.values]), words.dictionary


def _byte_ranges(texts: pa.Array, limit: int) -> list[tuple[int, int]]:
    return split_ranges_by_size(pc.binary_length(texts).to_numpy(), limit)
