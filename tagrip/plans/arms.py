"""Queries over recorded robot arm poses and the predictions of arm control models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.functions.numbers import fast_round
from tagrip.jobs import arm_dataset, arm_models
from tagrip.operators.arms import pairing, poses, scoring
from tagrip.operators.arms.neighbours import NeighbourSearch
from tagrip.sources.scratch import new_scratch_path
from tagrip.sources.tables import read_table

POSES = "arm_poses"
PREDICTIONS = "arm_predictions"
SEED = 7


def pose_generate(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate random joint vectors on a half-degree grid within each arm's recorded limits."""
    return poses.generate_vectors(read_table(spark, data_dir, POSES), seed)


def pose_perturb(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a slightly scaled and shifted variant of every complete pose."""
    return poses.perturb(read_table(spark, data_dir, POSES), seed)


def pose_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise tip positions using each arm's training set statistics."""
    return poses.normalise_positions(read_table(spark, data_dir, POSES))


def pose_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pose count, centroid and radius of each recording run."""
    return poses.summarise_groups(
        read_table(spark, data_dir, POSES), ["run_id", "joints"]
    )


def nearest_poses(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each tracked pose's exact nearest neighbours by tip position, within the same arm."""
    tracked_df = poses.filter_tracked_poses(read_table(spark, data_dir, POSES))
    return NeighbourSearch(
        tracked_df, "pose_id", poses.POSITION_COLUMNS, ["joints"]
    ).nearest(tracked_df, count)


def nearest_poses_approx(
    spark: SparkSession, data_dir: str, joints: int = 7, slack: float = 1.05
) -> DataFrame:
    """Find each complete pose's approximate nearest neighbour in joint space, with approximation factor ``slack``."""
    angle_columns = {
        f"angle{joint}": F.expr(f"angles[{joint}]") for joint in range(joints)
    }
    points_df = poses.filter_valid_angles(
        read_table(spark, data_dir, POSES), joints
    ).withColumns(angle_columns)
    return (
        NeighbourSearch(points_df, "pose_id", list(angle_columns), ["joints"])
        .nearest(points_df, 1, slack)
        .drop("neighbour_no")
    )


def pair_poses_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair nearby poses iteratively, with a distance threshold based on the previous round's mean pair distance."""
    return arm_dataset.export_pairs(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "pose-pairs")
    )


def pair_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair counts and distance statistics per arm and pairing round."""
    pairs_df = pairing.pair_iteratively(read_table(spark, data_dir, POSES), ["joints"])
    return pairing.compute_distance_statistics(pairs_df, ["joints", "round_no"])


def pair_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance statistics for the mutual nearest neighbours in each recording run."""
    return pairing.compute_group_pair_statistics(
        read_table(spark, data_dir, POSES), ["run_id", "joints"]
    )


def pose_kmeans(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Group the seven-joint poses into eight k-means clusters by joint configuration."""
    return arm_dataset.cluster_configurations(read_table(spark, data_dir, POSES), seed)


def pose_cluster_summary(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute the size, centroid and radius of each cluster in the seven-joint arm's dataset."""
    return poses.summarise_groups(
        arm_dataset.cluster_positions(read_table(spark, data_dir, POSES), seed),
        ["cluster_no"],
    )


def pose_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the seven-joint poses onto three principal components."""
    return arm_dataset.project_configurations(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "components")
    )


def arm_dataset_build(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build and export the seven-joint arm's dataset, with each pose's cluster, paired pose and encodings."""
    return arm_dataset.build_dataset(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "arm-dataset"), seed
    )


def arm_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on recorded poses to predict the two-joint arm's angles, and return test predictions."""
    return arm_models.train_supervised(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "arm-model")
    )


def arm_self_supervised_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network to reach target positions without angle labels, and return test predictions."""
    return arm_models.train_self_supervised(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "arm-model")
    )


def arm_training_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supervised and self-supervised training, each with and without refinement."""
    return arm_models.compare_training(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "arm-models")
    )


def seven_joint_inverse_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and refine the seven-joint arm's angles for each test position, and report the position errors."""
    return arm_models.train_spatial(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "spatial-model")
    )


def arm_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of the seven-joint arm's tip position, and return test predictions."""
    return arm_models.train_linear_baseline(
        read_table(spark, data_dir, POSES), new_scratch_path(spark, "arm-baseline")
    )


def arm_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each prediction into joint angles, the resulting tip position and its distance from the target."""
    decoded_df = scoring.decode_predictions(read_table(spark, data_dir, PREDICTIONS))
    tip_columns = (
        fast_round(F.col(name), 9).alias(name) for name in ("reached_x", "reached_y")
    )
    return decoded_df.select("prediction_id", "angle1", "angle2", *tip_columns, "miss")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, R2 and adjusted R2 per model and axis."""
    complete_df = read_table(spark, data_dir, PREDICTIONS).where(scoring.is_complete())
    return scoring.compute_tip_metrics(
        scoring.decode_predictions(complete_df), ["model_name"]
    )


def path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and test path."""
    return scoring.compute_path_errors(read_table(spark, data_dir, PREDICTIONS))


def distance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean and maximum distance from its targets."""
    return scoring.compute_distance_losses(read_table(spark, data_dir, PREDICTIONS))


def refine_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the predicted angles with decreasing step sizes, and report the position error before and after."""
    refined_df = scoring.refined(read_table(spark, data_dir, PREDICTIONS))
    return refined_df.selectExpr(
        "prediction_id", "angle1", "angle2", "miss_before", "miss AS miss_after"
    )


def refinement_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error before and after refinement per model and path."""
    return scoring.compute_refinement_gains(read_table(spark, data_dir, PREDICTIONS))
