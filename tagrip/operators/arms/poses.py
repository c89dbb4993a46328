"""Pose filtering, generation, augmentation, normalisation and aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.angles import encode_angles
from tagrip.functions.numbers import is_finite, all_elements_finite, uniform
from tagrip.operators.expand import replicate_rows
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise_summary

POSITION_COLUMNS = ("x", "y", "z")


def filter_tracked_poses(poses: DataFrame) -> DataFrame:
    """Return the poses whose tip was tracked, meaning that x, y and z are all finite."""
    return poses.where(is_finite(*POSITION_COLUMNS))


def filter_valid_angles(poses: DataFrame, num_joints: int | None = None) -> DataFrame:
    """Return the poses with one finite angle per joint, optionally only for the arm with ``num_joints`` joints."""
    valid_df = poses.where("array_size(angles) = joints").where(
        all_elements_finite("angles")
    )
    return (
        valid_df if num_joints is None else valid_df.where(f"joints = {num_joints:d}")
    )


def encoded(poses: DataFrame, num_joints: int) -> DataFrame:
    """Return one arm's valid poses with a ``codes`` column holding the sine and cosine of each angle."""
    return filter_valid_angles(poses, num_joints).withColumn(
        "codes", encode_angles("angles", num_joints)
    )


def generate_vectors(poses: DataFrame, seed: int, step: float = 0.5) -> DataFrame:
    """Generate as many random joint vectors per arm as it has valid poses, numbered from 1.

    Angles are sampled uniformly from the multiples of ``step`` that span the joint's recorded range.
    """
    joint_ranges_df = (
        filter_valid_angles(poses)
        .selectExpr("joints", "posexplode_outer(angles) AS (joint, angle)")
        .groupBy("joints", "joint")
        .agg(
            F.expr("count(*) AS poses"),
            _floor_as_double(F.min("angle") / step).alias("lowest"),
            (-_floor_as_double(-F.max("angle") / step)).alias("highest"),
        )
    )
    arms_df = joint_ranges_df.groupBy("joints").agg(
        F.expr("max(poses) AS poses"),
        F.expr(
            "sort_array(collect_list(struct(joint, lowest, highest)) FILTER (WHERE joint IS NOT NULL)) AS limits"
        ),
    )

    def sample_angle(limits: Column) -> Column:
        num_values = limits["highest"] - limits["lowest"] + 1
        return (
            limits["lowest"]
            + F.rint(
                uniform(seed, "joints", "place", limits["joint"]) * num_values - 0.5
            )
        ) * step

    return replicate_rows(arms_df, "poses", "place").select(
        "joints",
        F.expr("place + 1 AS vector_no"),
        F.transform("limits", sample_angle).alias("angles"),
    )


def perturb(
    poses: DataFrame,
    seed: int,
    scaling: float = 0.05,
    shift: float = 2.0,
    limit: float = 180.0,
) -> DataFrame:
    """Randomly scale each valid pose by 1 +- ``scaling`` and offset each angle by +- ``shift``, clipped to +- ``limit``."""

    def sample_signed_uniform(sample_index: Column) -> Column:
        return 2 * uniform(seed, "pose_id", sample_index) - 1

    noise_df = filter_valid_angles(poses).select(
        "pose_id",
        (1 + scaling * sample_signed_uniform(F.lit(-1))).alias("factor"),
        F.transform(
            "angles", lambda _, joint: shift * sample_signed_uniform(joint)
        ).alias("offsets"),
        "angles",
    )
    perturbed_sql = f"zip_with(angles, offsets, (angle, shift) -> least(greatest(angle * factor + shift, -{limit}D), {limit}D))"
    return noise_df.withColumn("angles", F.expr(perturbed_sql))


def normalise_positions(poses: DataFrame) -> DataFrame:
    """Scale each tracked position to ``zscores`` and ``minmax`` values using its arm's training statistics.

    A coordinate that is constant in the training set maps to 0. Arms without training poses are dropped.
    """
    tracked_df = filter_tracked_poses(poses)
    agg_exprs = (
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in POSITION_COLUMNS
        for agg_func in ("avg", "stddev_pop", "min", "max")
    )
    stats_df = materialise_summary(
        tracked_df.where("NOT is_test").groupBy("joints").agg(*agg_exprs),
        "training-statistics",
    )

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(f'if(min_{axis} = max_{axis}, 0D, {template.format(axis)})' for axis in POSITION_COLUMNS)})"

    return lookup_join(tracked_df, stats_df, ["joints"]).selectExpr(
        "pose_id",
        f"{build_array_sql('try_divide({0} - avg_{0}, stddev_pop_{0})')} AS zscores",
        f"{build_array_sql('try_divide({0} - min_{0}, max_{0} - min_{0})')} AS minmax",
    )


def summarise_groups(poses: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's tracked pose count, centroid, and mean and maximum distance from the centroid."""
    tracked_df = filter_tracked_poses(poses).select(*group_cols, *POSITION_COLUMNS)
    # Clamp the mean to [min, max] so that it is exact when all positions are equal.
    centroids_df = tracked_df.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"least(greatest(avg({axis}), min({axis})), max({axis})) AS centre_{axis}"
            )
            for axis in POSITION_COLUMNS
        )
    )
    distance_sql = "hypot(hypot(x - centre_x, y - centre_y), z - centre_z)"
    return (
        lookup_join(tracked_df, centroids_df, group_cols)
        .withColumn("distance", F.expr(distance_sql))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS pose_count"),
            *(
                F.expr(f"max(centre_{axis}) AS centre_{axis}")
                for axis in POSITION_COLUMNS
            ),
            F.expr("avg(distance) AS mean_distance"),
            F.expr("max(distance) AS radius"),
        )
    )


def _floor_as_double(value: Column) -> Column:
    """Return the floor as a double to avoid integer overflow."""
    return F.rint(value) - (F.rint(value) > value).cast("double")
