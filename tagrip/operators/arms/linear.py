"""Single-pass PCA and least-squares regression.

Uses tall-and-skinny QR (TSQR): each task reduces its rows to a small triangular R factor, and the
factors are merged the same way. This is as accurate as factorising the full matrix, handles
collinear columns, and fits multiple targets at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.operators.batches import reduce_matrix

# Singular values below this fraction of the largest are rounding noise and are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearMap:
    """An affine transform that computes ``intercepts + vector @ weights``."""

    weights: np.ndarray
    intercepts: np.ndarray

    def columns(
        self, features_column: str, output_names: Sequence[str]
    ) -> dict[str, Column]:
        """Return SQL arithmetic expressions that apply the transform to an array column, keyed by output name."""
        return {
            name: F.expr(
                " + ".join(
                    [
                        f"{intercept}D",
                        *(
                            f"{w}D * {quoted(features_column)}[{i}]"
                            for i, w in enumerate(weights)
                        ),
                    ]
                )
            )
            for name, intercept, weights in zip(
                output_names, self.intercepts, self.weights.T, strict=True
            )
        }


def fit_least_squares(
    df: DataFrame, features_column: str, num_features: int, targets: Sequence[str]
) -> LinearMap | None:
    """Regress each target on an array column of features, with an intercept. Return None for empty input."""
    r_factor = _compute_r_factor(df, features_column, num_features, targets)
    if r_factor is None:
        return None
    solution = np.linalg.lstsq(
        r_factor[:, : num_features + 1],
        r_factor[:, num_features + 1 :],
        rcond=_RANK_TOLERANCE,
    )[0]
    return LinearMap(solution[1:], solution[0])


def fit_pca(
    df: DataFrame, features_column: str, num_features: int, num_components: int
) -> tuple[LinearMap, np.ndarray] | None:
    """Return the projection onto the top principal components and their explained variance ratios.

    Each component's largest-magnitude entry is positive. Returns None unless there are more rows than components.
    """
    r_factor = _compute_r_factor(df, features_column, num_features)
    if r_factor is None or len(r_factor) <= num_components:
        return None
    means = r_factor[0, 1:] / r_factor[0, 0]
    _, singular_values, vt = np.linalg.svd(r_factor[1:, 1:])
    components = vt[:num_components].T
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(num_components)]
    )
    return LinearMap(components, -means @ components), singular_values[
        :num_components
    ] ** 2 / ((singular_values**2).sum() or 1.0)


def _compute_r_factor(
    df: DataFrame,
    features_column: str,
    num_features: int,
    extra_columns: Sequence[str] = (),
) -> np.ndarray | None:
    """Return R from the QR factorisation of the matrix [ones, features, ``extra_columns``]."""
    matrix = df.selectExpr(
        "1D AS one",
        *(f"{quoted(features_column)}[{i}] AS entry{i}" for i in range(num_features)),
        *extra_columns,
    )
    return reduce_matrix(
        matrix,
        lambda block: np.linalg.qr(block, mode="r"),
        lambda left, right: np.linalg.qr(np.vstack([left, right]), mode="r"),
    )
