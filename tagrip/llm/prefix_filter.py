"""Exact candidate generation by prefix filtering, for documents in oversized LSH buckets (Xiao et al. 2008).

With all sets in one global order, rarest shingles first, the overlap of two sets is bounded by the length
of each suffix from their first common shingle. Each prefix shingle therefore has a ``reach``: the largest
partner size that could still meet the threshold if that shingle were their first match. Shared boilerplate
sorts last and never generates a candidate pair, and near duplicates are all paired with a centre document.

The Hamming distance between two sets' parity bitmaps is also a lower bound on their symmetric difference
(Sandes et al. 2020), which prunes most false positives before any pair is materialised.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.llm.ragged import Ragged, split_ranges_by_size
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise

# Number of hash slots for shingle frequencies. Collisions degrade the ordering but never cause false negatives.
FREQUENCY_SLOTS = 1 << 22
BITMAP_WORDS = 4
GROUPS_PER_TILE = 500
_SHINGLE_BATCH_SIZE = 1 << 19
_PARTNER_COLUMNS = "doc_id, size, reach, bitmap"


def build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index (doc_id, shingles) rows by each prefix shingle that could match, with its reach, set size and bitmap."""
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    slot_counts = (
        shingle_sets.mapInArrow(_count_slots, "slot long, count long")
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
    )
    shared_counts = slot_counts.where("count > 1").toArrow()
    emit_entries = partial(
        _emit_prefix_entries,
        shared_counts["slot"].to_numpy(),
        shared_counts["count"].to_numpy(),
        percent,
    )
    return shingle_sets.mapInArrow(
        emit_entries,
        "doc_id long, size long, shingle long, reach long, bitmap array<long>",
    )


def pairs_with_centres(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Pair each document with the centre of each of its prefix shingles: the document maximising ``reach - size``."""
    centres = prefix_index.groupBy("shingle").agg(
        F.expr(f"min(struct(size - reach, {_PARTNER_COLUMNS})) AS partner")
    )
    pairs = lookup_join(prefix_index, centres, ["shingle"]).where(
        "doc_id != partner.doc_id"
    )
    return _filter_candidate_pairs(pairs, percent)


def pairs_across_components(
    prefix_index: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return all candidate pairs that could connect two different components.

    The smaller set in such a pair has ``reach >= size``. Those entries are aggregated by shingle and
    component, so a document can prune a whole component in one comparison. Shingles shared by many
    components are salted into tiles to spread the comparisons across tasks.
    """
    entries = lookup_join(
        prefix_index, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    entries = entries.withColumn("component", F.coalesce("component", "doc_id"))
    smaller_side = entries.where("reach >= size").withColumnRenamed(
        "component", "theirs"
    )
    group_stats = smaller_side.groupBy("shingle", "theirs").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("furthest"),
        F.expr(f"array({_bitmap_expr('bit_and(bitmap[#])', ', ')}) AS set_in_all"),
        F.expr(f"array({_bitmap_expr('bit_or(bitmap[#])', ', ')}) AS set_in_any"),
    )
    group_stats = materialise(group_stats, "prefix-groups")
    tile_counts = group_stats.groupBy("shingle").agg(
        F.ceil(F.count("*") / GROUPS_PER_TILE).alias("tiles")
    )
    salted_groups = lookup_join(group_stats, tile_counts, ["shingle"]).withColumn(
        "tile", F.pmod(F.xxhash64("theirs"), "tiles")
    )
    replicated_entries = lookup_join(entries, tile_counts, ["shingle"]).withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )

    hamming_lower_bound = _bitmap_expr(
        "bit_count(bitmap[#] & ~set_in_any[#] | ~bitmap[#] & set_in_all[#])", " + "
    )
    probes = (
        lookup_join(
            replicated_entries.drop("tiles"), salted_groups, ["shingle", "tile"]
        )
        .where(
            "component != theirs AND smallest <= least(size, reach) AND size <= furthest"
        )
        .where(_jaccard_bound_expr(hamming_lower_bound, "size + largest", percent))
        .select(*prefix_index.columns, "theirs")
    )
    partners = smaller_side.selectExpr(
        "shingle", "theirs", f"struct({_PARTNER_COLUMNS}) AS partner"
    )
    pairs = lookup_join(probes, partners, ["shingle", "theirs"])
    return _filter_candidate_pairs(
        pairs.where("(partner.size, partner.doc_id) < (size, doc_id)"), percent
    )


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    hamming_distance = _bitmap_expr("bit_count(bitmap[#] ^ partner.bitmap[#])", " + ")
    size_filtered = pairs.where("size <= partner.reach AND partner.size <= reach")
    candidates = size_filtered.where(
        _jaccard_bound_expr(hamming_distance, "size + partner.size", percent)
    )
    return candidates.selectExpr("doc_id AS one", "partner.doc_id AS other")


def _bitmap_expr(template: str, separator: str) -> str:
    return separator.join(
        template.replace("#", str(word)) for word in range(BITMAP_WORDS)
    )


def _jaccard_bound_expr(distance_expr: str, total_size_expr: str, percent: int) -> str:
    return (
        f"{100 + percent} * ({distance_expr}) <= {100 - percent} * ({total_size_expr})"
    )


def _iter_set_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for batch in batches:
        for start, end in split_ranges_by_size(
            batch["shingles"].value_lengths().to_numpy(), _SHINGLE_BATCH_SIZE
        ):
            yield batch["doc_id"][start:end].to_numpy(), Ragged.from_arrow(
                batch["shingles"][start:end]
            )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for _, shingle_sets in _iter_set_chunks(batches):
        np.add.at(counts, shingle_sets.values % FREQUENCY_SLOTS, 1)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})


def _emit_prefix_entries(
    shared_slots: np.ndarray,
    counts: np.ndarray,
    percent: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slot_frequencies = np.zeros(FREQUENCY_SLOTS, np.int64)
    slot_frequencies[shared_slots] = counts
    for doc_ids, shingle_sets in _iter_set_chunks(batches):
        row_ids = shingle_sets.owners()
        frequencies = slot_frequencies[shingle_sets.values % FREQUENCY_SLOTS]
        order = np.lexsort((shingle_sets.values, frequencies, row_ids))
        size = shingle_sets.lengths[row_ids]
        suffix_length = shingle_sets.offsets[row_ids + 1] - np.arange(len(row_ids))
        keep_mask = (100 * suffix_length >= percent * size) & (frequencies[order] > 0)
        max_partner_size = suffix_length * (100 + percent) // percent - size
        entries = {
            "doc_id": doc_ids[row_ids],
            "size": size,
            "shingle": shingle_sets.values[order],
            "reach": max_partner_size,
        }
        bitmaps = {"bitmap": _parity_bitmaps(shingle_sets).take(row_ids[keep_mask])}
        yield pa.record_batch(
            {name: column[keep_mask] for name, column in entries.items()} | bitmaps
        )


def _parity_bitmaps(shingle_sets: Ragged) -> pa.ListArray:
    """Build a parity bitmap for each set by toggling one bit per shingle."""
    words, bits = np.divmod(shingle_sets.values % (64 * BITMAP_WORDS), 64)
    bitmaps = np.zeros(len(shingle_sets) * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(bitmaps, shingle_sets.owners() * BITMAP_WORDS + words, 1 << bits)
    return Ragged.from_lengths(bitmaps, [BITMAP_WORDS] * len(shingle_sets)).to_arrow()
