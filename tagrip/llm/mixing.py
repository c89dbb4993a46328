"""Mix sources according to target weights, producing shards of fixed-length token blocks.

Tokens are words delimited by ASCII whitespace. Each source's documents are concatenated in a seeded
order and split into blocks, which a ``MixSchedule`` assigns to slots in the output shards. Blocks store
document spans, so planning needs only per-document metadata, and text is shuffled only once, on
demand. The result depends on the seed but not on the input partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.llm.documents import (
    deduplicate_documents,
    deduplicate_by_key,
    dedup_priority,
)
from tagrip.llm.mix_schedule import MixSchedule, capped_targets
from tagrip.llm.positions import slice_by_span, merge_spans, span
from tagrip.operators.running_totals import with_start_offsets
from tagrip.session import get_target_parallelism
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import materialise

BLOCK_LENGTH = 1024
SHARD_BLOCKS = 1024
MAX_EPOCHS = 3
# Sources are treated as configuration and held in memory on the driver and in every task.
MAX_SOURCES = 100_000

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents``: doc_id, source, size, source_size and target, all sizes in tokens.
    ``blocks``: shard, slot, source, epoch and the ``spans`` (doc_id, start, end) that fill the slot.
    """

    documents: DataFrame
    blocks: DataFrame


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle through ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_length: int = BLOCK_LENGTH,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_fraction`` times the corpus token count, allocated across sources by weight.

    Each source contributes its target rounded to the nearest token, and no token is sampled more than
    ``max_epochs`` times. Sources without a weight are not sampled. Null is treated as a separate source.

    Rows with a null doc_id are dropped, and rows are deduplicated by doc_id, keeping the longest
    text. Null and empty texts have no tokens. Other columns are ignored.
    """
    spark = docs.sparkSession
    token_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        token_count.alias("size"),
        dedup_priority(docs).alias("rank"),
    )
    doc_sizes = materialise(
        deduplicate_by_key(doc_sizes, "doc_id", F.desc("rank")).drop("rank"),
        "document-sizes",
    )

    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("tokens"), F.count("*").alias("documents")
    )
    source_rows = sorted(
        source_totals.limit(MAX_SOURCES + 1).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    names = [row.source for row in source_rows]
    sizes = [row.tokens for row in source_rows]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        sizes, source_weights, budget_fraction * sum(sizes), max_epochs
    )
    records = [
        {
            "stream": stream,
            "source": row.source,
            "source_size": row.tokens,
            "target": float(target),
            "buckets": isqrt(row.documents),
        }
        for stream, (row, target) in enumerate(zip(source_rows, targets, strict=True))
    ]
    sources = records_to_df(
        spark,
        records,
        "stream long, source string, source_size long, target double, buckets long",
    )
    documents = doc_sizes.join(
        F.broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])

    target_tokens = np.array([round(target) for target in targets], np.int64)
    slots = _assign_slots(
        spark,
        MixSchedule(
            np.array(sizes, np.int64), target_tokens, block_length, shard_blocks, seed
        ),
    )
    # Without the hint, Spark would estimate the size of slots from the small range of shard ids and broadcast it.
    filled_slots = slots.hint("shuffle_hash").join(
        _pack_blocks(documents, block_length, seed), ["stream", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        filled_slots.select(
            "shard",
            "slot",
            "source",
            "epoch",
            _truncate_spans(F.col("length")).alias("spans"),
        ),
    )


def count_sampled_tokens(plan: MixPlan) -> DataFrame:
    """Return the plan's documents with ``taken``, the number of tokens sampled from each, including repeats."""
    token_counts = (
        plan.blocks.select(F.inline("spans"))
        .groupBy("doc_id")
        .agg(F.expr("sum(end - start) AS taken"))
    )
    return plan.documents.join(token_counts, "doc_id", "left").fillna({"taken": 0})


def block_tokens(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Build the training sequences, with columns shard, slot, source and ``tokens``."""
    block_spans = plan.blocks.select(
        "shard", "slot", "source", F.posexplode("spans").alias("place", "span")
    )
    spans_by_doc = block_spans.groupBy("span.doc_id").agg(
        F.collect_list(F.struct(*block_spans.columns)).alias("uses")
    )
    words = F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words")
    tokenised_docs = (
        deduplicate_documents(docs)
        .select("doc_id", "text")
        .join(spans_by_doc, "doc_id")
        .select(words, "uses")
    )
    slices = tokenised_docs.select("words", F.inline("uses")).withColumn(
        "piece", slice_by_span(F.col("words"), F.col("span"))
    )
    sorted_slices = F.sort_array(F.collect_list(F.struct("place", "piece")))
    return slices.groupBy("shard", "slot", "source").agg(
        F.flatten(sorted_slices["piece"]).alias("tokens")
    )


def mixed_documents(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Return the mix as rows of ``docs``, one per contiguous document span sampled in each epoch.

    Fully sampled documents keep their text unchanged; otherwise ``text`` is the sampled span with its
    original whitespace. Documents that are not sampled or have no tokens produce no rows.
    """
    spans = plan.blocks.select("epoch", F.inline("spans"))
    merged_spans = merge_spans(F.collect_list(span(F.col("start"), F.col("end"))))
    spans_by_epoch = spans.groupBy("doc_id", "epoch").agg(
        merged_spans.alias("stretches")
    )
    sampled_spans = spans_by_epoch.join(plan.documents, "doc_id").select(
        "doc_id", "size", F.explode("stretches").alias("stretch")
    )
    joined = (
        deduplicate_documents(docs)
        .alias("doc")
        .join(sampled_spans.alias("mix"), F.expr("doc.doc_id = mix.doc_id"))
    )

    token_span = F.col("mix.stretch")
    words = F.regexp_extract_all(
        "doc.text", F.lit(f"[{_SPACE}]*+{_WORD}|[{_SPACE}]+"), 0
    )
    excerpt = F.regexp_replace(
        F.array_join(slice_by_span(words, token_span), ""), f"^[{_SPACE}]+", ""
    )
    text = F.when(
        token_span["end"] - token_span["start"] == F.col("mix.size"), F.col("doc.text")
    ).otherwise(excerpt)
    return joined.select(
        *(
            text.alias(name) if name == "text" else f"doc.{quoted(name)}"
            for name in docs.columns
        )
    )


def _pack_blocks(documents: DataFrame, block_length: int, seed: int) -> DataFrame:
    """Pack each stream into blocks, whose ``pieces`` are document spans with their offsets in the block."""
    shuffled = documents.where("size > 0").withColumn(
        "turn", F.xxhash64("doc_id", F.lit(seed))
    )
    bucketed = shuffled.select(
        "stream",
        "source",
        "doc_id",
        "size",
        "turn",
        F.pmod("turn", "buckets").alias("bucket"),
    )
    with_offsets = with_start_offsets(
        bucketed, "size", ["stream"], "bucket", ["turn", "doc_id"]
    )
    block_ids = F.expr(
        f"explode(sequence(start div {block_length:d}, (start + size - 1) div {block_length:d}))"
    )
    block_start_in_doc = F.col("block") * block_length - F.col("start")
    doc_span = F.struct(
        F.greatest(-block_start_in_doc, F.lit(0)).alias("offset"),
        "doc_id",
        F.greatest(block_start_in_doc, F.lit(0)).alias("start"),
        F.least(block_start_in_doc + block_length, "size").alias("end"),
    )
    grouped = with_offsets.withColumn("block", block_ids).groupBy("stream", "block")
    return grouped.agg(
        F.first("source").alias("source"),
        F.sort_array(F.collect_list(doc_span)).alias("pieces"),
    )


def _assign_slots(spark: SparkSession, schedule: MixSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(schedule.slots(shard))
                for shard in batch["id"].to_pylist()
            )

    shards = spark.range(
        schedule.shards,
        numPartitions=max(1, min(schedule.shards, get_target_parallelism(spark))),
    )
    return shards.mapInArrow(
        generate_slots,
        "shard long, slot long, stream long, epoch long, block long, length long",
    )


def _truncate_spans(length: Column) -> Column:
    """Return the spans that cover the first ``length`` tokens of a block."""

    def truncate(doc_span: Column) -> Column:
        end = F.least(doc_span["end"], doc_span["start"] + length - doc_span["offset"])
        return F.struct(
            doc_span["doc_id"].alias("doc_id"),
            doc_span["start"].alias("start"),
            end.alias("end"),
        )

    return F.transform(
        F.filter("pieces", lambda doc_span: doc_span["offset"] < length), truncate
    )
