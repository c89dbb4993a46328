"""Arm dataset preparation: tip position clustering, nearest-neighbour pairing and angle encoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.numbers import fast_round
from tagrip.operators.arms.clustering import fit_centres, nearest_centre
from tagrip.operators.arms.linear import fit_pca
from tagrip.operators.arms.pairing import (
    compute_distance_statistics,
    mutual_pairs,
    pair_iteratively,
)
from tagrip.operators.arms.poses import POSITION_COLUMNS, encoded, filter_tracked_poses
from tagrip.sources.model_files import save_model
from tagrip.sources.records import records_to_df
from tagrip.sources.scratch import write_and_read

NUM_JOINTS = 7
NUM_CLUSTERS = 8
NUM_COMPONENTS = 3


def build_dataset(
    poses: DataFrame,
    output_dir: str,
    seed: int,
    joints: int = NUM_JOINTS,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Write ``vectors``, ``pairs`` and ``pair_statistics`` to a new directory; deterministic for a given seed.

    Returns one row per complete pose with cluster_no, codes, and partner_id and distance (null if unpaired).
    """
    rounded_codes = F.transform("codes", lambda x: fast_round(x, 12)).alias("codes")
    vectors_df = cluster_positions(poses, seed, joints, clusters).select(
        "pose_id", "cluster_no", *POSITION_COLUMNS, rounded_codes
    )
    vectors_df = write_and_read(vectors_df, f"{output_dir}/vectors")
    pairs_df = write_and_read(
        mutual_pairs(vectors_df, ["cluster_no"]), f"{output_dir}/pairs"
    )
    compute_distance_statistics(pairs_df).write.parquet(f"{output_dir}/pair_statistics")

    partners_df = pairs_df.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (pose_id, partner_id)", "distance"
    )
    return vectors_df.join(partners_df, "pose_id", "left").select(
        "pose_id", "cluster_no", "partner_id", "distance", "codes"
    )


def export_pairs(poses: DataFrame, output_dir: str) -> DataFrame:
    """Iteratively pair each arm's poses, and write ``pairs`` and per-round ``pair_statistics`` to a new directory."""
    pairs_df = write_and_read(
        pair_iteratively(poses, ["joints"]), f"{output_dir}/pairs"
    )
    compute_distance_statistics(pairs_df, ["joints", "round_no"]).write.parquet(
        f"{output_dir}/pair_statistics"
    )
    return pairs_df


def cluster_positions(
    poses: DataFrame, seed: int, joints: int = NUM_JOINTS, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster complete, tracked poses by tip position, adding ``codes`` and ``cluster_no``."""
    encoded_df = encoded(filter_tracked_poses(poses), joints)
    centroids = fit_centres(encoded_df, "pose_id", POSITION_COLUMNS, clusters, seed)
    return encoded_df.withColumn(
        "cluster_no", nearest_centre(POSITION_COLUMNS, centroids)["cluster_no"]
    )


def cluster_configurations(
    poses: DataFrame, seed: int, joints: int = NUM_JOINTS, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster complete poses by encoded angles, returning each pose's cluster_no, centroid and distance to it."""
    encoded_df = encoded(poses, joints)
    feature_cols = [F.expr(f"codes[{i}]") for i in range(2 * joints)]
    centroids = fit_centres(encoded_df, "pose_id", feature_cols, clusters, seed)
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    return encoded_df.select(
        "pose_id", nearest_centre(feature_cols, centroids).alias("nearest")
    ).selectExpr(
        "pose_id",
        "nearest.cluster_no",
        f"CAST(array({centroids_sql}) AS array<array<double>>)[nearest.cluster_no] AS centre",
        "nearest.distance",
    )


def project_configurations(
    poses: DataFrame,
    output_dir: str,
    joints: int = NUM_JOINTS,
    num_components: int = NUM_COMPONENTS,
) -> DataFrame:
    """Project the encoded angles of complete poses onto their principal components pc1, pc2, ...

    Writes ``projection`` and ``variance_shares`` to a new directory. Returns no rows if there are too few poses.
    """
    spark = poses.sparkSession
    encoded_df = encoded(poses, joints)
    component_cols = [f"pc{i}" for i in range(1, num_components + 1)]
    pca_result = fit_pca(encoded_df, "codes", 2 * joints, num_components)
    if pca_result is None:
        return encoded_df.limit(0).selectExpr(
            "pose_id", *(f"double(NULL) AS {name}" for name in component_cols)
        )
    projection, variance_ratios = pca_result
    save_model(spark, projection, f"{output_dir}/projection")
    records = [
        {"component": name, "share": float(ratio)}
        for name, ratio in zip(component_cols, variance_ratios)
    ]
    records_to_df(spark, records, "component string, share double").write.parquet(
        f"{output_dir}/variance_shares"
    )
    return encoded_df.withColumns(projection.columns("codes", component_cols)).select(
        "pose_id", *component_cols
    )
