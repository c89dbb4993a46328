"""Inverse kinematics for a redundant arm, which has more joints than a position has coordinates.

Many joint configurations reach the same point, so recorded angles are unsuitable as labels. The model
is trained on the tip position error of its own predictions, which are then refined individually.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.operators.arms.poses import POSITION_COLUMNS
from tagrip.operators.arms.training import fit_weights
from tagrip.sources.scratch import cached

# The seven-joint arm from base to tip: link lengths in millimetres, and symmetric joint limits in degrees.
LINK_LENGTHS = (150.0, 190.0, 190.0, 170.0, 170.0, 80.0, 60.0)
JOINT_LIMITS = (150.0, 95.0, 70.0, 110.0, 55.0, 45.0, 35.0)

POLYNOMIAL_DEGREE = 3
NUM_REFINEMENT_STEPS = 25


def compute_tips_and_jacobians(
    link_lengths: np.ndarray, angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tip position for each row of angles, and its Jacobian per degree, shaped (pose, coordinate, joint).

    Each link extends along its joint's z axis. Starting at the base, joints rotate alternately about z and y.
    """
    frame = np.tile(np.eye(3), (len(angles), 1, 1))
    tips = np.zeros((len(angles), 3))
    pivots = []
    axes = []
    for joint, (link_length, angle) in enumerate(
        zip(link_lengths, np.radians(angles.T)[:, :, None], strict=True)
    ):
        u_axis, v_axis, rotation_axis = (2, 0, 1) if joint % 2 else (0, 1, 2)
        rotated = (frame[:, u_axis] + 1j * frame[:, v_axis]) * np.exp(-1j * angle)
        frame[:, u_axis], frame[:, v_axis] = rotated.real, rotated.imag
        pivots.append(tips)
        axes.append(frame[:, rotation_axis].copy())
        tips = tips + link_length * frame[:, 2]
    return tips, np.radians(np.cross(axes, tips - np.array(pivots))).transpose(1, 2, 0)


@dataclass(frozen=True)
class SpatialModel:
    """Arm geometry, training statistics for radius and height, and the weights that map features to joints."""

    links: np.ndarray
    limits: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray

    def steered(self) -> Column:
        """Solve the inverse kinematics for each pose's x, y and z.

        Returns a struct of the ``predicted`` and ``refined`` angles, and the tip position ``before``
        and ``after`` refinement.
        """

        @F.pandas_udf(
            "predicted array<double>, refined array<double>, before array<double>, after array<double>"
        )
        def predict_and_refine(positions: pd.DataFrame) -> pd.DataFrame:
            targets = positions.to_numpy(float)
            predicted = self.limits * np.tanh(self.features(targets) @ self.weights)
            refined = self._refined(predicted, targets)
            tips_before, tips_after = (
                compute_tips_and_jacobians(self.links, angles)[0]
                for angles in (predicted, refined)
            )
            arrays = {
                "predicted": predicted,
                "refined": refined,
                "before": tips_before,
                "after": tips_after,
            }
            return pd.DataFrame({name: list(values) for name, values in arrays.items()})

        return predict_and_refine(F.struct(*POSITION_COLUMNS))

    def features(self, positions: np.ndarray) -> np.ndarray:
        """Build polynomial features of the bearing, and of radius and height with and without the ``side`` sign.

        The base cannot rotate a full circle, so a point behind it is treated as lying ahead with the
        arm leaning backwards, encoded as ``side`` = -1.
        """
        x, y, z = self._within_range(positions).T
        side = np.where(x < 0, -1.0, 1.0)
        bearing = np.arctan2(side * y, abs(x)) / (np.pi / 2)
        radius, height = (
            np.column_stack([np.hypot(x, y), z]) - self.means
        ).T / self.deviations[:, None]
        monomials = np.array(
            [
                radius**a * height**b
                for a in range(POLYNOMIAL_DEGREE + 1)
                for b in range(POLYNOMIAL_DEGREE + 1 - a)
            ]
        )
        return np.vstack([bearing, bearing**3, side * monomials, monomials]).T

    def errors(
        self, outputs: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tip residuals as fractions of the arm's length, and their Jacobians with respect to the outputs."""
        activations = np.tanh(outputs)
        arm_length = self.links.sum()
        tips, jacobians = compute_tips_and_jacobians(
            self.links, self.limits * activations
        )
        output_jacobians = jacobians * (self.limits * (1 - activations**2))[:, None, :]
        return (
            tips - self._within_range(positions)
        ) / arm_length, output_jacobians / arm_length

    def _within_range(self, positions: np.ndarray) -> np.ndarray:
        """Clip outlier positions so that they neither overflow nor dominate the fit."""
        return np.clip(positions, -2 * self.links.sum(), 2 * self.links.sum())

    def _refined(self, angles: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Refine angles by damped least squares within the joint limits, accepting only steps that reduce a pose's error."""
        angles, damping = angles.copy(), np.ones(len(angles))
        tips, jacobians = compute_tips_and_jacobians(self.links, angles)
        for _ in range(NUM_REFINEMENT_STEPS):
            residuals = (self._within_range(targets) - tips)[:, :, None]
            is_saturated = (abs(angles) >= self.limits) & (
                angles * (jacobians.mT @ residuals)[:, :, 0] >= 0
            )
            free_jacobians = jacobians * ~is_saturated[:, None, :]
            step = free_jacobians.mT @ np.linalg.solve(
                free_jacobians @ free_jacobians.mT + damping[:, None, None] * np.eye(3),
                residuals,
            )
            trial_angles = np.clip(angles + step[:, :, 0], -self.limits, self.limits)
            trial_tips, trial_jacobians = compute_tips_and_jacobians(
                self.links, trial_angles
            )
            # Require a margin: a gain within rounding error could become a regression when the distance is recomputed.
            improved = (
                _compute_distances(trial_tips, targets)
                < _compute_distances(tips, targets) * (1 - 1e-9) - 1e-9
            )
            angles[improved], tips[improved], jacobians[improved] = (
                trial_angles[improved],
                trial_tips[improved],
                trial_jacobians[improved],
            )
            damping = np.where(improved, np.maximum(damping / 3, 1e-3), damping * 8)
        return angles


def train_spatial_model(
    poses: DataFrame,
    link_lengths: tuple[float, ...] = LINK_LENGTHS,
    joint_limits: tuple[float, ...] = JOINT_LIMITS,
) -> SpatialModel:
    """Train a model that minimises the tip's distance to each pose's x, y and z, which must be finite."""
    if (
        len(link_lengths) != len(joint_limits)
        or min(joint_limits) < 0
        or sum(link_lengths) <= 0
    ):
        raise ValueError(
            "expected a link length and a limit of 0 or more for each joint"
        )
    with cached(poses.select(*POSITION_COLUMNS)) as positions_df:
        x, y, z = (
            f"least(greatest({axis}, {-2 * sum(link_lengths)}D), {2 * sum(link_lengths)}D)"
            for axis in POSITION_COLUMNS
        )
        input_exprs = (f"hypot({x}, {y})", z)
        means, deviations = positions_df.select(
            F.array(*(F.expr(f"coalesce(avg({expr}), 0)") for expr in input_exprs)),
            F.array(
                *(
                    F.expr(f"2 * greatest(stddev_pop({expr}), 1)")
                    for expr in input_exprs
                )
            ),
        ).first()
        # A straight arm is singular, with no preferred bend direction, so start facing the target with every hinge bent.
        initial_weights = np.zeros(
            (2 + (POLYNOMIAL_DEGREE + 1) * (POLYNOMIAL_DEGREE + 2), len(link_lengths))
        )
        initial_weights[0, 0], initial_weights[2, 1::2] = (
            90 / max(joint_limits[0], 90),
            0.4,
        )
        model = SpatialModel(
            *map(np.array, (link_lengths, joint_limits, means, deviations)),
            initial_weights,
        )
        return replace(
            model,
            weights=fit_weights(
                positions_df, model.features, model.errors, initial_weights, damping=0.1
            ),
        )


def _compute_distances(tips: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(tips - targets, axis=1)
