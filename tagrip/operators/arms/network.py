"""A small radial basis function (RBF) network that maps a tip position to the sine and cosine of both joint angles."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.angles import TWO_JOINT_ARM, PlanarArm
from tagrip.operators.arms.training import Objective, fit_weights
from tagrip.sources.scratch import cached

ANGLE_ENCODING_COLUMNS = ("sin1", "cos1", "sin2", "cos2")

# Centres of the RBF hidden units, in standard deviations of the tip's distance from the base.
UNIT_CENTRES = np.linspace(-2.0, 2.0, 7)


@dataclass(frozen=True)
class Network:
    """Preprocessing parameters and weights. Distances are clipped at ``limit`` and standardised with training statistics."""

    limit: float
    mean: float
    deviation: float
    weights: np.ndarray

    def codes(self, x: str, y: str) -> Column:
        """Predict the sine and cosine of both joint angles for a position, as a struct column."""

        @F.pandas_udf(", ".join(f"{name} double" for name in ANGLE_ENCODING_COLUMNS))
        def predict(positions: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                self.features(positions.to_numpy(float)) @ self.weights,
                columns=ANGLE_ENCODING_COLUMNS,
            )

        return predict(F.struct(x, y))

    def features(self, positions: np.ndarray) -> np.ndarray:
        """Build the feature matrix.

        It holds a bias term, the standardised distance and the RBF activations, followed by their
        products with the sine and cosine of the bearing.
        """
        x, y = positions[:, :1], positions[:, 1:2]
        distance = (np.minimum(np.hypot(x, y), self.limit) - self.mean) / self.deviation
        bearing = np.arctan2(y, x)
        basis = np.hstack(
            [
                np.ones_like(distance),
                distance,
                np.exp(-((distance - UNIT_CENTRES) ** 2)),
            ]
        )
        return np.hstack([basis, basis * np.sin(bearing), basis * np.cos(bearing)])


def train_on_angles(poses: DataFrame, arm: PlanarArm = TWO_JOINT_ARM) -> Network:
    """Train a supervised model on the sines and cosines of the recorded ``angles`` at each x, y.

    Elbow-up and elbow-down configurations reach the same point, but their average does not. Poses
    with the less common configuration are therefore mirrored across the line from base to tip.
    """
    angles_df = poses.selectExpr(
        "x", "y", "radians(angles[0]) AS a", "radians(angles[1]) AS b"
    )
    majority_sign = angles_df.selectExpr("if(sum(sign(sin(b))) < 0, -1, 1)").first()[0]
    needs_mirror = f"{majority_sign} * sin(b) < 0"
    angles_df = angles_df.selectExpr(
        "x",
        "y",
        f"if({needs_mirror}, 2 * atan2(y, x) - a, a) AS a",
        f"if({needs_mirror}, -b, b) AS b",
    )
    training_df = angles_df.selectExpr(
        "x", "y", "sin(a) AS sin1", "cos(a) AS cos1", "sin(b) AS sin2", "cos(b) AS cos2"
    )
    return _train(training_df, _compute_encoding_residuals, arm, damping=1e-3)


def train_on_reach(poses: DataFrame, arm: PlanarArm = TWO_JOINT_ARM) -> Network:
    """Train a self-supervised model that minimises the tip's distance to each x, y. Recorded angles are not used."""
    return _train(
        poses.select("x", "y"),
        partial(_compute_tip_residuals, arm=arm),
        arm,
        damping=1.0,
    )


def _compute_encoding_residuals(
    outputs: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return outputs - rows[:, 2:], np.broadcast_to(np.eye(4), (len(rows), 4, 4))


def _compute_tip_residuals(
    outputs: np.ndarray, rows: np.ndarray, arm: PlanarArm
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tip residuals and their Jacobians.

    The residuals are the x and y errors as fractions of the arm's reach, and the deviation of each
    sine/cosine pair from unit length.
    """
    upper_link = arm.upper_link / arm.reach
    lower_link = arm.lower_link / arm.reach
    shoulder = outputs[:, 1] + 1j * outputs[:, 0]
    elbow = outputs[:, 3] + 1j * outputs[:, 2]
    target = np.clip(rows[:, :2] / arm.reach, -2, 2) @ [1, 1j]
    local_tip = upper_link + lower_link * elbow
    error = shoulder * local_tip - target
    residuals = np.column_stack(
        [
            error.real,
            error.imag,
            (abs(shoulder) ** 2 - 1) / 4,
            (abs(elbow) ** 2 - 1) / 4,
        ]
    )
    error_jacobian = np.column_stack(
        [1j * local_tip, local_tip, 1j * lower_link * shoulder, lower_link * shoulder]
    )
    jacobian_rows = [
        error_jacobian.real,
        error_jacobian.imag,
        outputs * [0.5, 0.5, 0, 0],
        outputs * [0, 0, 0.5, 0.5],
    ]
    return residuals, np.stack(jacobian_rows, axis=1)


def _train(
    rows: DataFrame, objective: Objective, arm: PlanarArm, damping: float
) -> Network:
    with cached(rows):
        network = _init_network(rows, arm)
        return replace(
            network,
            weights=fit_weights(
                rows, network.features, objective, network.weights, damping
            ),
        )


def _init_network(rows: DataFrame, arm: PlanarArm) -> Network:
    """Compute the training statistics and initialise the weights to a 90-degree elbow and zero shoulder outputs."""
    max_distance = 2 * arm.reach
    distances_df = rows.selectExpr(f"least(hypot(x, y), {max_distance}) AS distance")
    mean, stddev = distances_df.selectExpr(
        "coalesce(avg(distance), 0)", "greatest(stddev_pop(distance), 1)"
    ).first()
    weights = np.zeros((3 * (2 + len(UNIT_CENTRES)), len(ANGLE_ENCODING_COLUMNS)))
    weights[0, ANGLE_ENCODING_COLUMNS.index("sin2")] = 1.0
    return Network(max_distance, mean, stddev, weights)
