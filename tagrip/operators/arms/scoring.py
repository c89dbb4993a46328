"""Forward kinematics, error metrics and refinement for the two-joint arm's predicted angles."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.angles import TWO_JOINT_ARM, PlanarArm, decode_angle
from tagrip.functions.numbers import is_finite

REFINEMENT_STEPS = (8.0, 4.0, 2.0, 1.0, 0.5)

# Relative tolerance for treating miss distances as tied, so that rounding errors do not decide the best move.
_MISS_TOLERANCE = 1e-13

_PREDICTION_COLUMNS = ("target_x", "target_y", "sin1", "cos1", "sin2", "cos2")
_MISS_SQL = "hypot(reached_x - target_x, reached_y - target_y)"
_AXIS_ERROR_SQL = "(abs(reached_x - target_x) + abs(reached_y - target_y)) / 2"


def is_complete() -> Column:
    """Return a predicate that is true when a prediction's target and four outputs are all finite."""
    return is_finite(*_PREDICTION_COLUMNS)


def decode_predictions(
    predictions: DataFrame, arm: PlanarArm = TWO_JOINT_ARM
) -> DataFrame:
    """Add angle1, angle2, reached_x, reached_y and miss; each is null unless its inputs are finite."""
    angle_cols = {
        f"angle{n}": F.when(
            is_finite(f"sin{n}", f"cos{n}"), decode_angle(f"sin{n}", f"cos{n}")
        )
        for n in (1, 2)
    }
    return with_forward_kinematics(predictions.withColumns(angle_cols), arm)


def with_forward_kinematics(
    predictions: DataFrame, arm: PlanarArm = TWO_JOINT_ARM
) -> DataFrame:
    """Compute reached_x, reached_y and miss (the distance to the target) from angle1 and angle2."""
    x, y = arm.tip("angle1", "angle2")
    tips_df = predictions.withColumns({"reached_x": x, "reached_y": y})
    return tips_df.withColumn(
        "miss", F.when(is_finite("target_x", "target_y"), F.expr(_MISS_SQL))
    )


def compute_regression_metrics(
    df: DataFrame,
    axes: Mapping[str, tuple[str, str]],
    predictors: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute n, MAE, MSE, RMSE, R2 and adjusted R2 for each axis, given as (target, predicted) columns.

    R2 is null when the target is constant. Adjusted R2 is also null when n is too small.
    """
    stack_args = ", ".join(
        f"'{axis}', {target}, {predicted} - {target}"
        for axis, (target, predicted) in axes.items()
    )
    return (
        df.selectExpr(
            *group_cols, f"stack({len(axes)}, {stack_args}) AS (axis, wanted, error)"
        )
        .groupBy(*group_cols, "axis")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("avg(error * error) AS mse"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr(
                "if(min(wanted) < max(wanted), 1 - try_divide(avg(error * error), var_pop(wanted)), NULL) AS r2"
            ),
        )
        .selectExpr(
            "*",
            f"1 - try_divide((1 - r2) * (n - 1), greatest(n - {predictors:d} - 1, 0)) AS adjusted_r2",
        )
    )


def compute_tip_metrics(
    tips_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics of reached against target positions, for models with two predictors (x and y)."""
    return compute_regression_metrics(
        tips_df,
        {axis: (f"target_{axis}", f"reached_{axis}") for axis in "xy"},
        2,
        group_cols,
    )


def compute_path_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the per-axis error, and R2 over both axes, per model and path."""
    has_variance = "min(target_x) < max(target_x) OR min(target_y) < max(target_y)"
    return (
        decode_predictions(predictions.where(is_complete()))
        .withColumn("error", F.expr(_AXIS_ERROR_SQL))
        .groupBy("model_name", "path_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(error) AS mae"),
            F.expr("stddev_pop(error) AS error_std"),
            F.expr(
                f"if({has_variance}, 1 - try_divide(avg(miss * miss), var_pop(target_x) + var_pop(target_y)), NULL) AS r2"
            ),
        )
    )


def compute_distance_losses(predictions: DataFrame) -> DataFrame:
    """Compute each model's scored and skipped prediction counts, and its mean and maximum miss distance."""
    return (
        decode_predictions(predictions)
        .groupBy("model_name")
        .agg(
            F.expr("count(miss) AS n"),
            F.expr("count(*) - count(miss) AS skipped"),
            F.expr("avg(miss) AS loss"),
            F.expr("max(miss) AS worst_miss"),
        )
    )


def refined(
    predictions: DataFrame,
    step_sizes: Sequence[float] = REFINEMENT_STEPS,
    arm: PlanarArm = TWO_JOINT_ARM,
) -> DataFrame:
    """Refine the complete predictions with one greedy local search step per step size, without a shuffle.

    A move must end within the elbow's limits. Ties favour the current angles, then the lower angles.
    The result has the columns of ``decode_predictions``, plus ``miss_before`` and ``error_before``.
    """
    refined_df = decode_predictions(predictions.where(is_complete()), arm).selectExpr(
        "*", "miss AS miss_before", f"{_AXIS_ERROR_SQL} AS error_before"
    )
    for step_size in step_sizes:
        refined_df = _apply_best_move(refined_df, float(step_size), arm)
    return with_forward_kinematics(refined_df, arm)


def compute_refinement_gains(predictions: DataFrame) -> DataFrame:
    """Compute the per-axis error's mean and standard deviation before and after refinement, per model and path."""
    agg_exprs = (
        F.expr(f"{agg_func}(error_{stage}) AS {metric}_{stage}")
        for stage in ("before", "after")
        for metric, agg_func in (("mae", "avg"), ("std", "stddev_pop"))
    )
    errors_df = refined(predictions).withColumn("error_after", F.expr(_AXIS_ERROR_SQL))
    return errors_df.groupBy("model_name", "path_id").agg(
        F.expr("count(*) AS n"), *agg_exprs
    )


def _apply_best_move(df: DataFrame, step_size: float, arm: PlanarArm) -> DataFrame:
    """Apply whichever of the nine candidate moves minimises the miss distance.

    In the upper link's frame, a shoulder move only rotates the target and an elbow move only rotates
    the tip. All nine distances therefore follow from three targets and three tips, and the rotations
    need no further per-row trigonometry.
    """
    moves = [
        (0.0, 0.0),
        *(
            (a, b)
            for a in (-step_size, 0.0, step_size)
            for b in (-step_size, 0.0, step_size)
            if a or b
        ),
    ]
    elbow_min, elbow_max = arm.elbow_limits
    local_coords = {
        "_along": "target_x * cos(radians(angle1)) + target_y * sin(radians(angle1))",
        "_across": "target_y * cos(radians(angle1)) - target_x * sin(radians(angle1))",
        "_lower_along": f"{arm.lower_link}D * cos(radians(angle2))",
        "_lower_across": f"{arm.lower_link}D * sin(radians(angle2))",
    }

    def rotate(x: str, y: str, degrees: float) -> tuple[str, str]:
        cos = math.cos(math.radians(degrees))
        sin = math.sin(math.radians(degrees))
        return (
            (f"({x} * {cos}D - {y} * {sin}D)", f"({x} * {sin}D + {y} * {cos}D)")
            if degrees
            else (x, y)
        )

    def build_miss_sql(shoulder_move: float, elbow_move: float) -> str:
        target_x, target_y = rotate("_along", "_across", -shoulder_move)
        lower_x, lower_y = rotate("_lower_along", "_lower_across", elbow_move)
        distance = f"sqrt(pow({arm.upper_link}D + {lower_x} - {target_x}, 2) + pow({lower_y} - {target_y}, 2))"
        within_limits = f"angle2 + {elbow_move}D >= {elbow_min}D AND angle2 + {elbow_move}D <= {elbow_max}D"
        return (
            f"if({within_limits}, {distance}, double('inf'))"
            if shoulder_move or elbow_move
            else distance
        )

    def update_angle(joint: int) -> Column:
        return F.expr(
            f"angle{joint} + array({', '.join(f'{move[joint - 1]}D' for move in moves)})[_choice]"
        )

    # The SQL lambda also breaks whole-stage codegen here; one method for all steps would be too large to JIT-compile.
    best_index_sql = "int(array_position(transform(_misses, miss -> miss <= _good_enough), true)) - 1"
    return (
        df.withColumns({name: F.expr(sql) for name, sql in local_coords.items()})
        .selectExpr(
            "*",
            f"array({', '.join(build_miss_sql(*move) for move in moves)}) AS _misses",
        )
        .selectExpr(
            "*",
            f"array_min(_misses) * {1 + _MISS_TOLERANCE}D + {arm.reach * _MISS_TOLERANCE} AS _good_enough",
        )
        .selectExpr("*", f"if(isnan(_good_enough), 0, {best_index_sql}) AS _choice")
        .withColumns({"angle1": update_angle(1), "angle2": update_angle(2)})
        .select(*df.columns)
    )
