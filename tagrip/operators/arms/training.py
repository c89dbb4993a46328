"""Damped Gauss-Newton (Levenberg-Marquardt) fitting for models whose outputs are linear in their weights.

For each step Spark sums the loss, gradient and approximate Hessian over all training poses, so the step
is independent of partitioning, and a few passes replace many epochs of gradient descent.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tagrip.operators.batches import reduce_matrix

log = logging.getLogger(__name__)

WEIGHT_DECAY = 0.03
MAX_PASSES = 200

# Training stops once even a nearly undamped step is predicted to reduce the loss by less than this fraction.
CONVERGENCE_TOLERANCE = 0.02

# The per-pose loss is the residual norm, smoothed below this scale to keep it differentiable at zero.
_SMOOTHING = 0.02
_POSE_BATCH_SIZE = 512

Features = Callable[[np.ndarray], np.ndarray]

# Maps outputs (pose, output) and training rows to residuals and their Jacobians (pose, residual, output).
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


def fit_weights(
    df: DataFrame,
    feature_fn: Features,
    objective: Objective,
    weights: np.ndarray,
    damping: float,
) -> np.ndarray:
    """Minimise the loss, decreasing the damping after an accepted step and increasing it after a rejected one.

    Returns the initial weights if the DataFrame is empty.
    """
    loss_terms = _aggregate_loss_terms(df, feature_fn, objective, weights)
    if loss_terms is None:
        return weights
    for _ in range(MAX_PASSES):
        gradient = loss_terms[:-1, -1]
        loss = loss_terms[-1, -1]
        if (
            -gradient @ _solve_damped_step(loss_terms, 1e-4) / 2
            < CONVERGENCE_TOLERANCE * loss
        ):
            return weights
        trial_weights = weights + _solve_damped_step(loss_terms, damping).reshape(
            weights.shape
        )
        trial_terms = _aggregate_loss_terms(df, feature_fn, objective, trial_weights)
        log.info("a step takes the loss from %.6g to %.6g", loss, trial_terms[-1, -1])
        if trial_terms[-1, -1] < loss:
            weights = trial_weights
            loss_terms = trial_terms
            damping = damping / 5
        else:
            damping *= 8
    raise ConvergenceError(f"the loss was still falling after {MAX_PASSES} passes")


def _aggregate_loss_terms(
    df: DataFrame, feature_fn: Features, objective: Objective, weights: np.ndarray
) -> np.ndarray | None:
    """Compute the block matrix ``[[hessian, gradient], [gradient.T, loss]]`` in one pass, or None if there are no rows."""

    def compute_chunk_terms(poses: np.ndarray) -> np.ndarray:
        features = feature_fn(poses)
        residuals, jacobians = objective(features @ weights, poses)
        losses = np.sqrt((residuals**2).sum(axis=1) + _SMOOTHING**2)
        # Outputs are linear in the weights, so both derivatives are those with respect to the outputs, times the features.
        weighted_jacobians = jacobians.mT / losses[:, None, None]
        gradient = (
            features.T @ (weighted_jacobians @ residuals[:, :, None])[:, :, 0]
        ).reshape(-1, 1)
        hessian_factors = (weighted_jacobians @ jacobians).reshape(
            len(poses), -1, 1
        ) * features[:, None, :]
        hessian = (
            np.tensordot(features, hessian_factors, (0, 0))
            .reshape(len(gradient), weights.shape[1], -1)
            .mT
        )
        return np.block(
            [[hessian.reshape(len(gradient), -1), gradient], [gradient.T, losses.sum()]]
        )

    def compute_batch_terms(batch: np.ndarray) -> np.ndarray:
        return sum(
            map(
                compute_chunk_terms,
                np.array_split(batch, len(batch) // _POSE_BATCH_SIZE + 1),
            )
        )

    loss_terms = reduce_matrix(df, compute_batch_terms)
    flat_weights = weights.reshape(-1, 1)
    decay_terms = np.block(
        [
            [np.eye(len(flat_weights)), flat_weights],
            [flat_weights.T, flat_weights.T @ flat_weights / 2],
        ]
    )
    return None if loss_terms is None else loss_terms + WEIGHT_DECAY * decay_terms


def _solve_damped_step(loss_terms: np.ndarray, damping: float) -> np.ndarray:
    hessian = loss_terms[:-1, :-1]
    gradient = loss_terms[:-1, -1]
    return -np.linalg.solve(
        hessian + damping * hessian.diagonal().mean() * np.eye(len(gradient)), gradient
    )
