"""A Euclidean k-nearest-neighbour join that avoids an all-pairs comparison within each group.

1. Points at the same position are reduced to the k + 1 lowest ids, the only ones that can be
   selected as neighbours. The remaining duplicates get the k lowest ids as their neighbours.
2. The space is partitioned into cells with a bounded number of distinct positions.
3. Each point is matched against the other points in its own cell.
4. Points whose search radius crosses a cell boundary are replicated to the cells it overlaps, in
   blocks of bounded size. The results are merged to keep the k nearest.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.arms.cell_search import CellSearch
from tagrip.operators.arms.cells import MAX_CELL_SIZE, build_cell_partitioning
from tagrip.operators.batches import (
    find_group_starts,
    rebatch_by_group,
    replace_columns,
)
from tagrip.operators.expand import repartition_by_keys
from tagrip.operators.joins import lookup_join
from tagrip.operators.ranking import top_n_per_group
from tagrip.sources.scratch import materialise

# Keys for the data a task holds in memory at once: one cell's points and one block of queries from other cells.
BLOCK_KEYS = ["_cell", "_block"]


class NeighbourSearch:
    """Nearest-neighbour search within ``by`` groups, for points with a unique bigint ``id_column`` and finite ``axes``.

    The constructor builds the cell partitioning, which can be reused for the same points or any subset of them.
    """

    def __init__(
        self,
        points: DataFrame,
        id_column: str,
        axes: Sequence[str],
        by: Sequence[str],
        cell_size: int = MAX_CELL_SIZE,
    ):
        self.id_column = id_column
        self.axes = list(axes)
        self.by = list(by)
        self.cell_size = cell_size
        self._cells = build_cell_partitioning(points, self.axes, self.by, cell_size)

    def nearest(self, points: DataFrame, k: int, slack: float = 1.0) -> DataFrame:
        """Return each point's ``k`` nearest neighbours as neighbour_no, neighbour_id and distance, breaking ties by id.

        A ``slack`` above 1 gives a faster, approximate search, with distances up to ``slack`` times the exact ones.
        """
        id_column = self.id_column
        position_keys = [*self.by, *self.axes]
        ranks = range(1, k + 2)
        duplicate_positions = (
            self._leading_copies(points, k + 1)
            .groupBy(*position_keys)
            .agg(
                *(
                    F.expr(
                        f"max({id_column}) FILTER (WHERE pos = {rank}) AS _copy{rank}"
                    )
                    for rank in ranks
                )
            )
            .where(f"_copy{k + 1} IS NOT NULL")
        )
        neighbour_structs = ", ".join(
            f"({rank}, _copy{rank} AS id, 0D)" for rank in ranks[:-1]
        )
        excess_duplicates = lookup_join(
            points, duplicate_positions, position_keys
        ).where(f"{id_column} > _copy{k + 1}")
        neighbours = self._search(self.place(points, k + 1), k, slack).drop(*self.by)
        return neighbours.union(
            excess_duplicates.selectExpr(
                id_column, f"inline(array({neighbour_structs}))"
            )
        )

    def place(self, points: DataFrame, copies: int = 2) -> DataFrame:
        """Keep the lowest ``copies`` ids per position, and add their cell and an infinite search radius (``reach``)."""
        return self._cells.home(
            self._leading_copies(points, copies)
            .drop("pos")
            .withColumn("reach", F.lit(math.inf))
        )

    def mutual_pairs(self, assigned_points: DataFrame) -> DataFrame:
        """Return the mutual nearest neighbours in the output of ``place``, as id_a < id_b with their group and distance.

        Reduce a group's ``reach`` to exclude pairs that are farther apart than that.
        """
        pair_columns = f"{self.id_column}, neighbour_id"
        return (
            self._search(assigned_points, 1, 1.0)
            .groupBy(
                F.expr(f"least({pair_columns}) AS id_a"),
                F.expr(f"greatest({pair_columns}) AS id_b"),
                *self.by,
            )
            .agg(F.expr("max(distance) AS distance"), F.expr("count(*) AS namings"))
            .where("namings = 2")
            .drop("namings")
        )

    def _leading_copies(self, points: DataFrame, limit: int) -> DataFrame:
        position_keys = [*self.by, *self.axes]
        return top_n_per_group(
            points.select(self.id_column, *position_keys),
            position_keys,
            [self.id_column],
            limit,
        )

    def _search(self, assigned_points: DataFrame, k: int, slack: float) -> DataFrame:
        id_column = self.id_column
        local_matches = self._answered(
            self._in_role(assigned_points, hosting=True, asking=True), k, slack
        )
        explode_exprs = [id_column, *self.by, "posexplode(_found) AS (pos, found)"]
        if self._cells.levels:
            local_matches = materialise(local_matches, "home-neighbours")
            all_matches = local_matches.unionByName(
                self._answered(
                    self._visits(local_matches.drop("_found"), slack), k, slack
                )
            )
            top_k = top_n_per_group(
                all_matches.selectExpr(*explode_exprs), [id_column], ["found"], k
            )
        else:
            top_k = local_matches.selectExpr(*explode_exprs).withColumn(
                "pos", F.col("pos") + 1
            )
        return top_k.selectExpr(
            id_column,
            *self.by,
            "pos AS neighbour_no",
            "found.neighbour_id",
            "found.distance",
        )

    def _visits(self, points: DataFrame, slack: float) -> DataFrame:
        """Salt cross-cell queries into blocks of about ``cell_size`` rows, replicating each cell's points to all its blocks."""
        replicated = self._cells.within(
            points.withColumnRenamed("_cell", "_home"), F.col("reach") / slack
        )
        cross_cell_queries = materialise(
            replicated.where("_cell != _home").drop("_home"), "visitors"
        )
        block_counts = cross_cell_queries.groupBy("_cell").agg(
            F.ceil(F.count("*") / self.cell_size).alias("_blocks")
        )
        queries = lookup_join(
            self._in_role(cross_cell_queries, hosting=False, asking=True),
            block_counts,
            ["_cell"],
        )
        candidates = lookup_join(
            self._in_role(points, hosting=True, asking=False), block_counts, ["_cell"]
        )
        queries = queries.withColumn(
            "_block", F.pmod(F.xxhash64(self.id_column), "_blocks")
        )
        return queries.union(
            candidates.withColumn("_block", F.expr("explode(sequence(0, _blocks - 1))"))
        ).drop("_blocks")

    @staticmethod
    def _in_role(points: DataFrame, hosting: bool, asking: bool) -> DataFrame:
        return points.withColumns(
            {
                "_hosts": F.lit(hosting),
                "_asks": F.lit(asking),
                "_block": F.lit(0).cast("long"),
            }
        )

    def _answered(self, points: DataFrame, k: int, slack: float) -> DataFrame:
        """Return the query points with their nearest candidates in the same block (``_found``) and a tightened ``reach``."""
        id_column, axes = self.id_column, self.axes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, BLOCK_KEYS):
                group_ids = (
                    np.searchsorted(
                        find_group_starts(batch, BLOCK_KEYS),
                        np.arange(len(batch)),
                        "right",
                    )
                    - 1
                )
                ids, is_candidate, is_query, radius = (
                    np.asarray(batch[name])
                    for name in (id_column, "_hosts", "_asks", "reach")
                )
                search = CellSearch(
                    np.array([batch[axis] for axis in axes], float),
                    group_ids,
                    is_candidate,
                    radius,
                    k,
                )
                matches = search.nearest(np.flatnonzero(is_query), slack)
                matches = matches.at(np.argsort(matches.query, kind="stable"))
                pairs = pa.StructArray.from_arrays(
                    [matches.distance, ids[matches.host]], ["distance", "neighbour_id"]
                )
                neighbour_lists = pa.ListArray.from_arrays(
                    np.searchsorted(matches.query, np.arange(len(batch) + 1)), pairs
                )
                yield replace_columns(batch, reach=search.radius).append_column(
                    "_found", neighbour_lists
                ).filter(is_query)

        output_template = points.withColumn(
            "_found",
            F.lit(None).cast("array<struct<distance: double, neighbour_id: long>>"),
        )
        sorted_points = repartition_by_keys(points, *BLOCK_KEYS).sortWithinPartitions(
            *BLOCK_KEYS, id_column
        )
        return sorted_points.mapInArrow(
            search_partition, output_template.schema.toNullable()
        )
