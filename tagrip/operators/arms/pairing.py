"""Mutual nearest-neighbour pairing of poses by tip position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.operators.arms.neighbours import NeighbourSearch
from tagrip.operators.arms.poses import POSITION_COLUMNS, filter_tracked_poses
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise, materialise_summary

MAX_PAIRING_ROUNDS = 5
BOUND_FACTOR = 2.0


def mutual_pairs(poses: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the mutual nearest neighbours (id_a < id_b) in each group of tracked poses, with their distance."""
    tracked_df = filter_tracked_poses(poses)
    search = NeighbourSearch(tracked_df, "pose_id", POSITION_COLUMNS, group_cols)
    return search.mutual_pairs(search.place(tracked_df))


def compute_distance_statistics(
    pairs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the pair count and the mean, minimum and maximum distance."""
    return pairs.groupBy(*group_cols).agg(
        F.expr("count(distance) AS pair_count"),
        F.expr("avg(distance) AS mean_distance"),
        F.expr("min(distance) AS min_distance"),
        F.expr("max(distance) AS max_distance"),
    )


def compute_group_pair_statistics(
    poses: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's tracked pose count and the distance statistics of its mutual pairs."""
    counts_df = (
        filter_tracked_poses(poses)
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS pose_count"))
    )
    return counts_df.join(
        compute_distance_statistics(mutual_pairs(poses, group_cols), group_cols),
        list(group_cols),
        "left",
    ).fillna({"pair_count": 0})


def pair_iteratively(
    poses: DataFrame,
    group_cols: Sequence[str],
    max_rounds: int = MAX_PAIRING_ROUNDS,
    bound_factor: float = BOUND_FACTOR,
) -> DataFrame:
    """Repeatedly pair mutual nearest neighbours among the unpaired poses, recording the round in ``round_no``.

    The first round has no distance limit. Later rounds limit the distance to ``bound_factor`` times
    the group's mean pair distance in the previous round. A group stops after a round with no pairs.
    """
    tracked_df = filter_tracked_poses(poses)
    search = NeighbourSearch(tracked_df, "pose_id", POSITION_COLUMNS, group_cols)
    # Duplicate positions are paired two per round in id order, so only the first 2 * max_rounds can be matched.
    indexed_df = materialise(
        search.place(tracked_df, copies=2 * max_rounds), "placed-poses"
    )

    def run_round(candidates_df: DataFrame, round_no: int) -> DataFrame:
        return materialise(
            search.mutual_pairs(candidates_df).withColumn("round_no", F.lit(round_no)),
            "pairs",
        )

    round_pairs_df = pairs_df = run_round(indexed_df, 1)
    for round_no in range(2, max_rounds + 1):
        bounds_df = materialise_summary(
            round_pairs_df.groupBy(*group_cols).agg(
                (bound_factor * F.avg("distance")).alias("reach")
            ),
            "bounds",
        )
        if bounds_df.isEmpty():
            break
        unpaired_df = indexed_df.join(
            pairs_df.selectExpr("explode(array(id_a, id_b)) AS pose_id"),
            "pose_id",
            "left_anti",
        )
        round_pairs_df = run_round(
            lookup_join(unpaired_df.drop("reach"), bounds_df, group_cols), round_no
        )
        pairs_df = pairs_df.union(round_pairs_df)
    return pairs_df.selectExpr(
        "id_a AS pose_a", "id_b AS pose_b", *group_cols, "round_no", "distance"
    )
