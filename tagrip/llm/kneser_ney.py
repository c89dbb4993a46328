"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998) with distributed counts.

The model operates on UTF-8 bytes, so it needs no word segmentation and has no out-of-vocabulary
symbols. Each n-gram packs losslessly into a 64-bit key, with its last byte least significant.

Counts are sharded by the two symbols before the predicted one. Unigram and bigram counts (at most
65,792) are replicated to every shard (Brants et al. 2007), so each shard can interpolate across all
orders. For scoring, texts are packed into blocks, and each block sends its distinct n-grams to their
shards once. This limits skew: even the most frequent n-gram adds only one lookup per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.llm.ragged import lengths_to_offsets
from tagrip.llm.texts import sanitise_text, iter_text_chunks
from tagrip.session import get_target_parallelism
from tagrip.sources.scratch import materialise

ORDER = 5
BLOCK_BYTES = 8 << 20
COUNTS_PER_SHARD = 250_000
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Start-of-text and end-of-text sentinels. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"
_SHARD_HASH_MULTIPLIER = 2_654_435_761
_LOOKUP_BATCH_SIZE = 1 << 20

Discounts = dict[int, tuple[float, float, float]]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``counts`` (n, gram, count) has raw counts at the top order and continuation counts below."""

    order: int
    counts: DataFrame
    discounts: Discounts
    shards: int


def train(
    docs: DataFrame, order: int = ORDER, counts_per_shard: int = COUNTS_PER_SHARD
) -> KneserNeyModel:
    """Train on every ``text``, including duplicates. Nulls are treated as empty; no rows yields a uniform model."""
    if not 2 <= order <= 7:
        raise ValueError("the order must be between 2 and 7")
    texts = docs.select(sanitise_text("text").alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "gram long, count long"
    )
    top_order_counts = materialise(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    extensions = top_order_counts.select(
        F.explode(F.sequence(F.lit(1), F.lit(order - 1))).alias("n"), "gram"
    )
    extensions = extensions.select("n", _ngram_suffix("n + 1").alias("gram")).distinct()
    continuation_counts = materialise(
        extensions.groupBy("n", _ngram_suffix("n").alias("gram")).count(),
        "continuation-counts",
    )
    counts = continuation_counts.unionByName(
        top_order_counts.withColumn("n", F.lit(order))
    )

    count_of_counts = {
        (n, count): num_grams
        for n, count, num_grams in counts.groupBy("n", F.least("count", F.lit(5)))
        .count()
        .collect()
    }
    discounts = {
        n: _estimate_discounts(
            [count_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)]
        )
        for n in range(1, order + 1)
    }
    return KneserNeyModel(
        order, counts, discounts, sum(count_of_counts.values()) // counts_per_shard + 1
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return doc_id, lang, n_symbols (byte length plus the end marker) and per-symbol perplexity for each row.

    Null ids and languages are preserved, and duplicate rows are each scored. A null text is treated
    as empty and scored on the end marker alone. Other columns are ignored.
    """
    num_partitions = get_target_parallelism(docs.sparkSession)
    num_replicas = -(-num_partitions // model.shards)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        sanitise_text("text").alias("text"),
    )
    # Sorting keeps blocks deterministic across task retries. Both uses of the blocks below share one shuffle.
    blocks = (
        texts.sortWithinPartitions(*texts.columns)
        .mapInArrow(partial(_pack_blocks, block_bytes), "block string, packed binary")
        .repartition(num_partitions, "block")
    )
    requests = blocks.mapInArrow(
        partial(_emit_lookup_requests, model.order, model.shards),
        "block string, shard long, grams array<long>",
    ).withColumn("copy", F.pmod(F.hash("block"), F.lit(num_replicas)))
    responses = (
        requests.unionByName(
            _sharded_counts(model, num_replicas), allowMissingColumns=True
        )
        .repartition(num_partitions, "shard", "copy")
        .sortWithinPartitions("shard", "copy", F.asc_nulls_last("n"))
        .mapInArrow(
            partial(_serve_lookup_requests, model.discounts),
            "asker string, shard long, log_probs array<float>",
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    order, shards = model.order, model.shards

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(order, shards, block, block_responses)

    return cogrouped.applyInArrow(
        score_block, "doc_id long, lang string, n_symbols long, perplexity double"
    )


class _NgramLevel:
    """Discounted n-gram probabilities and context backoff weights for one order of one shard."""

    def __init__(
        self,
        n: int,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: tuple[float, float, float],
    ):
        context_ids, contexts = pd.factorize(grams >> 8)
        context_totals = np.bincount(context_ids, counts)
        gram_discounts = np.array(discounts)[np.minimum(counts, 3) - 1]
        self._mask = (1 << 8 * n) - 1
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(contexts)
        # A lookup miss returns -1, which selects the default appended for unseen n-grams and contexts.
        self._kept = np.append(
            (counts - gram_discounts) / context_totals[context_ids], 0.0
        )
        self._passed_down = np.append(
            np.bincount(context_ids, gram_discounts) / context_totals, 1.0
        )

    def interpolate(
        self, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        suffixes = grams & self._mask
        discounted_probs = self._kept[self._grams.get_indexer(suffixes)]
        return (
            discounted_probs
            + self._passed_down[self._contexts.get_indexer(suffixes >> 8)]
            * lower_order_probs
        )


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, float, float]:
    """Estimate the three discounts for one order from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _ngram_suffix(length_expr: str) -> Column:
    return F.expr(f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1)")


def _sharded_counts(model: KneserNeyModel, num_replicas: int) -> DataFrame:
    """Return one row of arrays per shard and order, replicated so that a small model still uses all tasks."""
    shard_id = F.expr(
        f"shiftright((shiftright(gram, 8) & 65535) * {_SHARD_HASH_MULTIPLIER}, 16) % {model.shards}"
    )
    all_shards = F.sequence(F.lit(0).cast("long"), F.lit(model.shards - 1))
    sharded = model.counts.withColumn(
        "shard",
        F.explode(F.when(F.col("n") > 2, F.array(shard_id)).otherwise(all_shards)),
    )
    levels = sharded.groupBy("shard", "n").agg(
        F.collect_list(F.struct("gram", "count")).alias("entries")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("copy")
    return levels.select(
        "shard",
        replica_id,
        "n",
        F.expr("entries.gram AS grams"),
        F.expr("entries.count AS counts"),
    )


def _shard_ids(grams: np.ndarray, shards: int) -> np.ndarray:
    return ((grams >> 8 & 65535) * _SHARD_HASH_MULTIPLIER >> 16) % shards


def _grams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of each text, including its end marker."""
    padding = BEGIN * (order - 1)
    stream = (
        bytes(7)
        + padding
        + (END + padding).join(texts.cast(pa.binary()).to_pylist())
        + END
    )
    byte_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,))
    grams = (
        byte_windows[np.frombuffer(stream, np.uint8, offset=7) != BEGIN[0]]
        .byteswap(inplace=True)
        .view("<i8")
    )
    grams &= (1 << 8 * order) - 1
    return grams


def _unique_ngram_counts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and their counts."""
    grams = _grams(texts, order)
    grams.sort()
    run_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[run_starts], np.diff(run_starts, append=len(grams))


def _ngrams_by_shard(texts: pa.Array, order: int, shards: int) -> np.ndarray:
    grams, _ = _unique_ngram_counts(texts, order)
    return grams[np.argsort(_shard_ids(grams, shards), kind="stable")]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BLOCK_BYTES):
        yield pa.record_batch(
            list(_unique_ngram_counts(chunk["text"], order)), names=["gram", "count"]
        )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress rows into blocks. Block ids include a content hash, so responses cannot match the wrong block."""
    for chunk_index, chunk in enumerate(iter_text_chunks(batches, block_bytes)):
        packed = zstandard.compress(
            chunk.schema.serialize().to_pybytes() + chunk.serialize().to_pybytes()
        )
        block_id = f"{TaskContext.get().partitionId()}-{chunk_index}-{xxhash.xxh3_64_hexdigest(packed)}"
        yield pa.record_batch({"block": [block_id], "packed": [packed]})


def _unpack_block(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(packed.as_buffer())
    ).read_next_batch()


def _emit_lookup_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["packed"]):
            grams = _ngrams_by_shard(_unpack_block(packed)["text"], order, shards)
            shard_ids, sizes = np.unique(_shard_ids(grams, shards), return_counts=True)
            grams_per_shard = pa.ListArray.from_arrays(lengths_to_offsets(sizes), grams)
            yield pa.record_batch(
                {
                    "block": [block_id] * len(shard_ids),
                    "shard": shard_ids,
                    "grams": grams_per_shard,
                }
            )


def _serve_lookup_requests(
    discounts: Discounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream requests against one shard at a time. Its counts must arrive before its requests, lowest order first."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for (shard, _), shard_rows in groupby(
        rows, lambda row: (row["shard"].as_py(), row["copy"].as_py())
    ):
        levels = []
        for row in shard_rows:
            grams = row["grams"].values.to_numpy()
            if n := row["n"].as_py():
                levels.append(
                    _NgramLevel(
                        n, grams.copy(), row["counts"].values.to_numpy(), discounts[n]
                    )
                )
                continue
            probabilities = np.full(len(grams), 1 / 256)
            for level in levels:
                probabilities = level.interpolate(grams, probabilities)
            log_probs = pa.ListArray.from_arrays(
                [0, len(grams)], np.log(probabilities).astype(np.float32)
            )
            yield pa.record_batch(
                {
                    "asker": [row["block"].as_py()],
                    "shard": [shard],
                    "log_probs": log_probs,
                }
            )


def _score_block(
    order: int, shards: int, block: pa.Table, responses: pa.Table
) -> pa.Table:
    if not block.num_rows or not responses.num_rows:
        raise RuntimeError("the documents changed while they were being scored")
    docs = _unpack_block(block["packed"][0])
    requested_grams = pd.Index(_ngrams_by_shard(docs["text"], order, shards))
    response_log_probs = pc.list_flatten(
        responses.sort_by("shard")["log_probs"]
    ).to_numpy()
    grams = _grams(docs["text"], order)
    batch_bounds = pairwise([*range(0, len(grams), _LOOKUP_BATCH_SIZE), len(grams)])
    log_probs = np.concatenate(
        [
            response_log_probs[requested_grams.get_indexer(grams[start:end])]
            for start, end in batch_bounds
        ]
    )
    n_symbols = pc.binary_length(docs["text"]).to_numpy().astype(np.int64) + 1
    doc_log_probs = np.add.reduceat(
        log_probs, lengths_to_offsets(n_symbols)[:-1], dtype=np.float64
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "lang": docs["lang"],
            "n_symbols": n_symbols,
            "perplexity": np.exp(-doc_log_probs / n_symbols),
        }
    )
