"""Ridge logistic regression on sparse features and probabilistic labels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalties: np.ndarray,
    sample_weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Return the weights that minimise cross-entropy plus ``penalties * weights ** 2 / 2``, using damped Newton steps.

    ``sample_weights`` is the number of identical samples that each row represents.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            sample_weights * (np.logaddexp(0, logits) - targets * logits)
        ).sum() + penalties @ weights**2 / 2

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (probs - targets))
            + penalties * weights
        )
        curvature = sample_weights * probs * (1 - probs)
        return _conjugate_gradient(
            lambda vector: features.transposed_times(curvature * features.times(vector))
            + penalties * vector,
            gradient,
        )

    weights = np.zeros(features.shape[1])
    while True:
        step = newton_step(weights)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - new_loss > TOLERANCE * prev_loss:
            return weights


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by the conjugate gradient method, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_sq_norm := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return solution
