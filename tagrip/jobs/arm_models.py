"""Train, save and reload arm models, and evaluate them on held-out poses.

Each training job writes ``model``, ``predictions`` and ``metrics`` to a new directory, and returns the
reloaded model's predictions for the test set.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.numbers import is_finite
from tagrip.operators.arms.linear import LinearMap, fit_least_squares
from tagrip.operators.arms.network import Network, train_on_angles, train_on_reach
from tagrip.operators.arms.poses import (
    POSITION_COLUMNS,
    encoded,
    filter_valid_angles,
    filter_tracked_poses,
)
from tagrip.operators.arms.scoring import (
    decode_predictions,
    refined,
    compute_regression_metrics,
    compute_tip_metrics,
)
from tagrip.operators.arms.spatial import (
    JOINT_LIMITS,
    LINK_LENGTHS,
    SpatialModel,
    train_spatial_model,
)
from tagrip.sources.model_files import load_model, save_model
from tagrip.sources.scratch import write_and_read


def train_supervised(poses: DataFrame, folder: str) -> DataFrame:
    """Train a two-joint inverse kinematics model on recorded angles; return pose_id, angle1, angle2 and miss."""
    valid_df = filter_valid_angles(poses, 2).where(is_finite("x", "y"))
    save_model(
        poses.sparkSession,
        train_on_angles(valid_df.where("NOT is_test")),
        f"{folder}/model",
    )
    predictions = write_and_read(
        predict_angles(valid_df.where("is_test"), f"{folder}/model"),
        f"{folder}/predictions",
    )
    mean_error = predictions.agg(F.avg("miss")).scalar()
    compute_tip_metrics(predictions).withColumn("mean_miss", mean_error).write.parquet(
        f"{folder}/metrics"
    )
    return predictions.select("pose_id", "angle1", "angle2", "miss")


def train_self_supervised(poses: DataFrame, folder: str) -> DataFrame:
    """Train a two-joint inverse kinematics model on tip positions only; return pose_id, angle1, angle2 and miss."""
    valid_df = poses.where("joints = 2").where(is_finite("x", "y"))
    save_model(
        poses.sparkSession,
        train_on_reach(valid_df.where("NOT is_test")),
        f"{folder}/model",
    )
    predictions = write_and_read(
        predict_angles(valid_df, f"{folder}/model"), f"{folder}/predictions"
    )
    metrics_df = predictions.groupBy("is_test").agg(
        F.expr("count(*) AS n"), F.expr("avg(miss) AS mean_miss")
    )
    metrics_df.write.parquet(f"{folder}/metrics")
    return predictions.where("is_test").select("pose_id", "angle1", "angle2", "miss")


def compare_training(poses: DataFrame, folder: str) -> DataFrame:
    """Compare supervised and self-supervised mean position error on one test set, before and after refinement."""
    valid_df = filter_valid_angles(poses, 2).where(is_finite("x", "y"))
    prediction_dfs = []
    for method, train_fn in (
        ("supervised", train_on_angles),
        ("self_supervised", train_on_reach),
    ):
        save_model(
            poses.sparkSession,
            train_fn(valid_df.where("NOT is_test")),
            f"{folder}/{method}",
        )
        prediction_dfs.append(
            predict_angles(valid_df.where("is_test"), f"{folder}/{method}").withColumn(
                "method", F.lit(method)
            )
        )
    return (
        refined(reduce(DataFrame.union, prediction_dfs))
        .groupBy("method")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(miss_before) AS miss_before"),
            F.expr("avg(miss) AS miss_after"),
        )
    )


def predict_angles(poses: DataFrame, model_dir: str) -> DataFrame:
    """Predict joint angles for each pose's x and y with a saved network, and compute the resulting tip position."""
    network = load_model(poses.sparkSession, Network, model_dir)
    outputs_df = poses.withColumn("codes", network.codes("x", "y"))
    return decode_predictions(
        outputs_df.selectExpr(
            "pose_id", "is_test", "x AS target_x", "y AS target_y", "codes.*"
        )
    )


def train_spatial(
    poses: DataFrame,
    folder: str,
    links: tuple[float, ...] = LINK_LENGTHS,
    limits: tuple[float, ...] = JOINT_LIMITS,
) -> DataFrame:
    """Train a multi-joint inverse kinematics model on tip positions only, refining angles within the joint limits.

    Returns pose_id, the ``predicted`` and ``refined`` angles, miss_before and miss_after.
    """
    spark = poses.sparkSession
    valid_df = filter_tracked_poses(poses).where(F.col("joints") == len(links))
    save_model(
        spark,
        train_spatial_model(valid_df.where("NOT is_test"), links, limits),
        f"{folder}/model",
    )
    prediction_col = (
        load_model(spark, SpatialModel, f"{folder}/model").steered().alias("steered")
    )
    error_exprs = (
        f"hypot(hypot({tip}[0] - x, {tip}[1] - y), {tip}[2] - z) AS miss_{tip}"
        for tip in ("before", "after")
    )
    predictions = (
        valid_df.where("is_test")
        .select("pose_id", *POSITION_COLUMNS, prediction_col)
        .select("pose_id", *POSITION_COLUMNS, "steered.*")
    )
    predictions = write_and_read(
        predictions.selectExpr("*", *error_exprs), f"{folder}/predictions"
    )

    unpivot_expr = "stack(2, 'before', before, miss_before, 'after', after, miss_after) AS (stage, tip, miss)"
    stages_df = predictions.selectExpr(*POSITION_COLUMNS, unpivot_expr)
    axes = {axis: (axis, f"tip[{i}]") for i, axis in enumerate(POSITION_COLUMNS)}
    mean_errors_df = stages_df.groupBy("stage").agg(F.expr("avg(miss) AS mean_miss"))
    compute_regression_metrics(stages_df, axes, len(axes), ["stage"]).join(
        mean_errors_df, "stage"
    ).write.parquet(f"{folder}/metrics")
    return predictions.drop(*POSITION_COLUMNS, "before", "after")


def train_linear_baseline(poses: DataFrame, folder: str, joints: int = 7) -> DataFrame:
    """Fit a linear regression of tip position on encoded angles; return pose_id, predicted_x, _y, _z and miss.

    If the training set is empty, writes nothing and returns an empty DataFrame.
    """
    spark = poses.sparkSession
    encoded_df = encoded(filter_tracked_poses(poses), joints)
    prediction_cols = [f"predicted_{axis}" for axis in POSITION_COLUMNS]
    model = fit_least_squares(
        encoded_df.where("NOT is_test"), "codes", 2 * joints, POSITION_COLUMNS
    )
    if model is None:
        return encoded_df.limit(0).selectExpr(
            "pose_id",
            *(f"double(NULL) AS {name}" for name in (*prediction_cols, "miss")),
        )

    save_model(spark, model, f"{folder}/model")
    reloaded_model = load_model(spark, LinearMap, f"{folder}/model")
    scored_df = encoded_df.where("is_test").withColumns(
        reloaded_model.columns("codes", prediction_cols)
    )
    error_expr = (
        "hypot(hypot(predicted_x - x, predicted_y - y), predicted_z - z) AS miss"
    )
    predictions = write_and_read(
        scored_df.selectExpr(
            "pose_id", *POSITION_COLUMNS, *prediction_cols, error_expr
        ),
        f"{folder}/predictions",
    )
    axes = {axis: (axis, name) for axis, name in zip(POSITION_COLUMNS, prediction_cols)}
    compute_regression_metrics(predictions, axes, predictors=2 * joints).write.parquet(
        f"{folder}/metrics"
    )
    return predictions.drop(*POSITION_COLUMNS)
