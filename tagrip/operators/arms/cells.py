"""Spatial partitioning of each group into cells with a bounded number of distinct positions.

Each group starts as a single cell. Oversized cells are recursively split along their widest axis, at
quantiles of their positions. Each level of splits is a DataFrame with one row per split cell. Points
are assigned to cells by joining against these levels, so the full tree is never held on one node.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise

MAX_CELL_SIZE = 100_000

# Split points must exceed the first quantile, so heavily repeated values cannot leave a bucket nearly empty.
_QUANTILES = [1 / 16, *(eighths / 8 for eighths in range(1, 8))]
_QUANTILE_ACCURACY = 200


@dataclass(frozen=True)
class CellPartitioning:
    """A spatial partition tree. Each level lists the ``_cell`` to split, its ``_axis`` index and split points ``_cuts``."""

    axes: Sequence[str]
    by: Sequence[str]
    levels: tuple[DataFrame, ...] = ()

    def home(self, points: DataFrame) -> DataFrame:
        """Add a ``_cell`` column identifying the cell that contains each point."""
        return self._descend(points, self._slab(F.lit(0.0)))

    def within(self, points: DataFrame, radius: Column) -> DataFrame:
        """Replicate each point to every ``_cell`` that could contain a neighbour within ``radius``, including its own."""
        margin = radius * (1 + 1e-12) + 1e-150
        return self._descend(
            points, F.explode_outer(F.sequence(self._slab(-margin), self._slab(margin)))
        )

    def _slab(self, offset: Column) -> Column:
        value = F.array(*self.axes)[F.col("_axis")] + offset
        return F.array_size(F.filter("_cuts", lambda split_point: split_point <= value))

    def _descend(self, points: DataFrame, bucket: Column) -> DataFrame:
        points = points.withColumn(
            "_cell", F.xxhash64(*self.by, *map(F.isnull, self.by))
        )
        for level in self.levels:
            bucketed = lookup_join(points, level, ["_cell"], "left").withColumn(
                "_slab", bucket
            )
            cell = F.expr("if(_slab IS NULL, _cell, xxhash64(_cell, _slab))")
            points = bucketed.withColumn("_cell", cell).select(points.columns)
        return points


def build_cell_partitioning(
    points: DataFrame, axes: Sequence[str], by: Sequence[str], cell_size: int
) -> CellPartitioning:
    """Build a partitioning with at most ``cell_size`` distinct positions per cell."""
    partitioning = CellPartitioning(axes, by)
    if points.groupBy(*by).count().where(F.col("count") > cell_size).isEmpty():
        return partitioning
    positions = materialise(points.select(*by, *axes).distinct(), "positions")
    while True:
        per_cell = partitioning.home(positions).groupBy("_cell")
        axis_stats = F.array(
            *(
                _axis_split_stats(axis, axis_index)
                for axis_index, axis in enumerate(axes)
            )
        )
        cell_stats = per_cell.agg(
            F.array_max(axis_stats).alias("widest"), F.count("*").alias("size")
        )
        level = cell_stats.where(F.col("size") > cell_size).select(
            "_cell", "widest._axis", "widest._cuts"
        )
        if (level := materialise(level, "cell-cuts")).isEmpty():
            return partitioning
        partitioning = replace(partitioning, levels=(*partitioning.levels, level))


def _axis_split_stats(axis: str, axis_index: int) -> Column:
    """Return an aggregate expression for a cell's spread and split points along one axis."""
    quantiles = F.percentile_approx(axis, _QUANTILES, _QUANTILE_ACCURACY)
    low = F.min(axis)
    high = F.max(axis)
    splits = F.array_remove(F.array_distinct(quantiles), quantiles[0])
    midpoint = low / 2 + high / 2
    fallback_splits = F.array(F.when(midpoint > low, midpoint).otherwise(high))
    return F.struct(
        (F.array_max(quantiles) - quantiles[0]).alias("spread"),
        (high - low).alias("extent"),
        F.lit(axis_index).alias("_axis"),
        F.when(F.size(splits) > 0, splits).otherwise(fallback_splits).alias("_cuts"),
    )
