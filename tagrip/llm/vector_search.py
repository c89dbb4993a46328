"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Each vector is assigned to its most probable partition according to a ``Router``. A query probes several
of its most probable partitions, whose vectors are then ranked exactly. To handle skew, large partitions are
split into cells and their queries into batches, so a task holds only one cell and one batch at a time.
"""

from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagrip.llm.documents import deduplicate_by_key
from tagrip.llm.learned_partitions import Router, fit_router
from tagrip.llm.ragged import Ragged
from tagrip.operators.expand import repartition_by_keys
from tagrip.operators.ranking import top_n_per_group
from tagrip.sources.scratch import materialise

NEIGHBOURS = 10
TARGET_RECALL = 0.97
SAMPLE_SIZE = 16_384
CALIBRATION_QUERIES = 256
SAMPLES_PER_PARTITION = 32
CELL_ROWS = 4096
BATCH_QUERIES = 1024

_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index.

    ``rows`` has vec_id, embedding and partition. ``recall`` is measured on calibration queries at ``probes``.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    vectors_df: DataFrame,
    partitions: int | None = None,
    sample_size: int = SAMPLE_SIZE,
    target_recall: float = TARGET_RECALL,
    k: int = NEIGHBOURS,
    seed: int = 0,
) -> VectorIndex:
    """Index ``vectors_df`` (vec_id, embedding), fitting the router on at most ``sample_size`` vectors.

    A held-out sample is searched by brute force to calibrate the probe count. The index probes the
    fewest partitions that achieve ``target_recall`` on that sample's true ``k`` nearest neighbours.

    A vector is dropped if it is null or zero, contains a null or non-finite value, has a null id, or does
    not have the most common dimension. Duplicate ids keep the lexicographically smallest vector. Other
    columns are ignored. The index may be empty.
    """
    valid_df = materialise(_filter_valid_vectors(vectors_df), "vectors")
    dimension_counts_df = valid_df.groupBy(
        F.size("embedding").alias("dimensions")
    ).count()
    dimensions, count = dimension_counts_df.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("embedding") == dimensions)

    # Pre-filter by hash so the top-k below does not collect a full sample from every task.
    n_samples = sample_size + CALIBRATION_QUERIES
    fraction = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    sample = (
        valid_df.where(fraction * count < 2 * n_samples)
        .orderBy(fraction, "vec_id")
        .limit(n_samples)
        .toArrow()
    )
    holdout = sample[: min(CALIBRATION_QUERIES, len(sample) // 4)]
    training_set = (
        _to_matrix(sample[len(holdout) :][:sample_size]["embedding"], dimensions)
        if count
        else np.zeros((1, 1))
    )
    partitions = partitions or max(
        1, min(isqrt(count), len(training_set) // SAMPLES_PER_PARTITION)
    )
    router = fit_router(training_set, partitions, seed)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_matrix(embeddings, dimensions)).argmax(axis=1), pa.int32()
        )

    index_df = materialise(
        valid_df.withColumn(
            "partition", F.arrow_udf(assign_partition, "int")("embedding")
        ),
        "vector-index",
    )
    index = VectorIndex(
        router, index_df, _partition_counts(index_df, partitions), partitions, 1.0
    )
    return (
        _calibrate_probes(index, holdout, k, target_recall)
        if len(holdout) and partitions > 1
        else index
    )


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = NEIGHBOURS,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (vec_id, embedding).

    Returns query_id, rank, vec_id, score and partition. The score is the distance in double precision,
    with ties broken by the smaller vec_id. A query never matches its own id, and probes additional
    partitions if the initial ones contain fewer than ``k`` other vectors. Probing all partitions is a
    brute-force search. Queries are validated as in ``build_index``.
    """
    dimensions = len(index.router.centre)
    partitions = len(index.sizes)
    route = _route(index.router, index.sizes, probes or index.probes, k + 1)
    routed_df = (
        _filter_valid_vectors(queries_df)
        .where(F.size("embedding") == dimensions)
        .withColumn("route", route)
    )
    probes_df = materialise(routed_df, "routed-queries").select(
        "vec_id", "embedding", F.explode("route").alias("partition")
    )

    cell_rows = min(CELL_ROWS, 2 * int(index.sizes.mean()) + 1)
    n_cells = _lookup_by_partition(-(-index.sizes // cell_rows))
    n_batches = _lookup_by_partition(
        -(-_partition_counts(probes_df, partitions) // BATCH_QUERIES)
    )

    def group_by_tile(
        rows: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> GroupedData:
        rows = rows.where((n_salts > 0) & (n_replicas > 0)).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), n_salts)
        )
        rows = rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return repartition_by_keys(rows, "partition", "cell", "batch").groupBy(
            "partition", "cell", "batch"
        )

    def search_tile(query_batch: pa.Table, cell: pa.Table) -> pa.Table:
        return _nearest_in_cell(query_batch, cell, dimensions, k)

    tiles = group_by_tile(probes_df, "batch", n_batches, "cell", n_cells).cogroup(
        group_by_tile(index.rows, "cell", n_cells, "batch", n_batches)
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double, partition int"
    )
    ranked_df = top_n_per_group(candidates_df, ["query_id"], ["score", "vec_id"], k)
    return ranked_df.select(
        "query_id", F.col("pos").alias("rank"), "vec_id", "score", "partition"
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = vectors_df.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(
        valid_df.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        F.col("embedding"),
    )


def _route(router: Router, sizes: np.ndarray, probes: int, min_rows: int) -> Column:
    """Select each embedding's ``probes`` most probable partitions, or more if needed to cover ``min_rows`` rows."""

    def route(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(embeddings, len(router.centre)))
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        is_probed = (np.arange(len(sizes)) < probes) | (rows_before < min_rows)
        return Ragged.from_lengths(
            ranking[is_probed].astype(np.int32), is_probed.sum(axis=1)
        ).to_arrow()

    return F.arrow_udf(route, "array<int>")("embedding")


def _calibrate_probes(
    index: VectorIndex, holdout: pa.Table, k: int, target_recall: float
) -> VectorIndex:
    queries_df = index.rows.where(F.col("vec_id").isin(holdout["vec_id"].to_pylist()))
    ground_truth = (
        search(index, queries_df, k, probes=len(index.sizes))
        .select("query_id", "partition")
        .collect()
    )
    ranks = np.argsort(
        index.router.ranking(
            _to_matrix(holdout["embedding"], len(index.router.centre))
        ),
        axis=1,
    )
    ranks_by_query = dict(zip(holdout["vec_id"].to_pylist(), ranks))
    required_probes = np.array(
        [
            ranks_by_query[query_id][partition] + 1
            for query_id, partition in ground_truth
        ]
    )
    probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
    return replace(
        index, probes=probes, recall=float((required_probes <= probes).mean())
    )


def _partition_counts(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _lookup_by_partition(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[partition]")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return list_array.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _nearest_in_cell(
    query_batch: pa.Table, cell: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within a cell.

    A matrix product prunes candidates, allowing for its rounding error. The rest are ranked by exact distance.
    """
    queries = _to_matrix(query_batch["embedding"], dimensions)
    vectors = _to_matrix(cell["embedding"], dimensions)
    query_ids = query_batch["vec_id"].to_numpy()
    vec_ids = cell["vec_id"].to_numpy()
    is_candidate = query_ids[:, None] != vec_ids
    if len(vectors) > k + 1:
        sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        sq_dists = sq_norms - 2 * queries @ vectors.T
        error_bound = sq_norms * (8 * dimensions * np.finfo(float).eps)
        is_candidate &= ~(
            sq_dists - error_bound
            > np.partition(sq_dists + error_bound, k, axis=1)[:, k : k + 1]
        )
    query_indices, vec_indices = np.nonzero(is_candidate)
    scores = np.empty(len(vec_indices))
    chunk_size = _MAX_BATCH_ELEMENTS // dimensions + 1
    for start in range(0, len(vec_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.sqrt(
            ((queries[query_indices[chunk]] - vectors[vec_indices[chunk]]) ** 2).sum(
                axis=1
            )
        )
    ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    top_k = np.lexsort((vec_ids[vec_indices], scores, query_indices))[ranks < k]
    return pa.table(
        {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": vec_ids[vec_indices[top_k]],
            "score": scores[top_k],
            "partition": cell["partition"].take(vec_indices[top_k]),
        }
    )
