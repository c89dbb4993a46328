"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

1. Compute each document's half keys in one pass. Documents with identical shingle sets share one *representative*.
2. Drop half keys unique to one representative, and combine the rest pairwise into LSH bucket keys.
3. In small buckets, every pair is a candidate. Documents in oversized buckets go through an exact
   prefix filter instead, which first pairs them with centre documents and then finds pairs that could
   still connect two components. Documents already in the same component are never compared.
4. Verify candidate pairs against their full shingle sets, which are computed only for candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.llm.components import connected_components
from tagrip.llm.documents import (
    broadcast_if_small,
    deduplicate_documents,
    filter_by_doc_ids,
    deduplicate_by_key,
    has_duplicate_keys,
    content_version,
)
from tagrip.llm.prefix_filter import (
    pairs_across_components,
    pairs_with_centres,
    build_prefix_index,
)
from tagrip.llm.shingles import SIGNATURE_SCHEMA, ShingleSimilarity
from tagrip.llm.texts import apply_text_kernel, small_batches
from tagrip.operators.expand import repartition_by_keys
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise

SMALL_BUCKET_SIZE = 8
# Each MinHash function scans all of a chunk's shingles, so they should fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (the smallest doc_id in its component) and ``kept``.

    Null, empty and blank texts have no shingles and never match any document, including each other.
    Rows with a null doc_id are dropped, and rows are deduplicated by doc_id, keeping the longest
    text. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", content_version("text").alias("version")
    )
    signature = apply_text_kernel(
        "text", lambda: similarity.signatures, SIGNATURE_SCHEMA, _HASH_CHUNK_BYTES
    )
    signatures = texts.where("doc_id IS NOT NULL").select(
        "doc_id", "version", signature.alias("signature")
    )
    with small_batches(docs.sparkSession):
        signatures = materialise(
            signatures.select("doc_id", "version", "signature.*"), "signatures"
        )
        if has_duplicate_keys(signatures, "doc_id"):
            signatures = materialise(
                deduplicate_by_key(signatures, "doc_id", F.desc("version")),
                "distinct-signatures",
            )
        representatives = materialise(
            deduplicate_by_key(
                signatures.where("size > 0"), "fingerprint", F.col("doc_id")
            ),
            "leaders",
        )
        components = _find_components(
            texts, representatives, similarity, small_bucket_size
        ).withColumnRenamed("node", "doc_id")

    component_lookup = representatives.join(components, "doc_id", "left")
    component_lookup = component_lookup.select(
        "fingerprint", F.coalesce("component", "doc_id").alias("first")
    )
    component_id = F.coalesce("first", "doc_id")
    return lookup_join(
        signatures, component_lookup, ["fingerprint"], "left", narrow=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps from each near-duplicate cluster, with all its columns."""
    duplicate_ids = materialise(
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id"),
        "duplicates",
    )
    return deduplicate_documents(
        docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    ).to(docs.schema)


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: ShingleSimilarity,
    small_bucket_size: int,
) -> DataFrame:
    bucket_members = materialise(
        _filter_shared_keys(_lsh_bucket_keys(representatives), "key"), "bucket-members"
    )
    in_oversized_bucket = (F.max("sharers") > small_bucket_size).alias("crowded")
    candidates = materialise(
        bucket_members.groupBy("doc_id").agg(in_oversized_bucket), "candidate-documents"
    )
    shingles = apply_text_kernel(
        "text",
        lambda: lambda chunk: similarity.shingle_sets(chunk).to_arrow(),
        "array<long>",
    )
    shingle_sets = deduplicate_by_key(
        filter_by_doc_ids(texts, candidates), "doc_id", F.desc("version")
    ).join(candidates, "doc_id")
    shingle_sets = materialise(
        shingle_sets.select("doc_id", "crowded", shingles.alias("shingles")),
        "shingle-sets",
    )

    small_buckets = (
        bucket_members.where(F.col("sharers") <= small_bucket_size)
        .groupBy("key")
        .agg(F.collect_list("doc_id").alias("items"))
    )
    prefix_index = materialise(
        build_prefix_index(shingle_sets.where("crowded"), similarity.percent),
        "prefix-entries",
    )
    pairs = (
        _explode_item_pairs(small_buckets)
        .select("one", "other")
        .union(pairs_with_centres(prefix_index, similarity.percent))
    )
    components = connected_components(
        _verify_pairs(pairs, shingle_sets, similarity.percent)
    )
    if prefix_index.isEmpty():
        return components

    pairs = pairs_across_components(prefix_index, components, similarity.percent)
    cross_edges = _verify_pairs(
        pairs, shingle_sets.where("crowded"), similarity.percent
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _lsh_bucket_keys(representatives: DataFrame) -> DataFrame:
    half_keys = _filter_shared_keys(
        representatives.select("doc_id", F.explode("halves").alias("half")), "half"
    )
    pairs = _explode_item_pairs(
        half_keys.groupBy("doc_id").agg(F.collect_list("half").alias("items"))
    )
    return pairs.select("doc_id", F.xxhash64("one", "other").alias("key"))


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's row count as ``sharers``."""
    shared_keys = (
        df.groupBy(key).agg(F.count("*").alias("sharers")).where("sharers > 1")
    )
    return lookup_join(df, shared_keys, [key], narrow=True)


def _explode_item_pairs(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per pair, with ``one`` < ``other``. Intended for small arrays."""
    return (
        df.withColumn("one", F.explode("items"))
        .withColumn("other", F.explode("items"))
        .where("one < other")
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the ``percent`` threshold."""
    pairs = repartition_by_keys(
        pairs.selectExpr("least(one, other) AS one", "greatest(one, other) AS other"),
        "one",
        "other",
    )
    pairs = lookup_join(
        pairs.distinct(),
        shingle_sets.selectExpr("doc_id AS one", "shingles AS these"),
        ["one"],
    )
    pairs = lookup_join(
        pairs,
        shingle_sets.selectExpr("doc_id AS other", "shingles AS those"),
        ["other"],
    )
    # Rearranged from 100 * |A & B| >= percent * (|A| + |B| - |A & B|) so the intersection is computed once.
    meets_threshold = f"{100 + percent}L * size(array_intersect(these, those)) >= {percent}L * (size(these) + size(those))"
    return materialise(pairs.where(meets_threshold).select("one", "other"), "links")
