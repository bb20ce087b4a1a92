"""A support vector classifier with a Gaussian (RBF) kernel.

The exact kernel matrix requires every pair of training rows. The Nyström approximation (Williams and Seeger, 2001)
instead represents each row by its similarity to a fixed number of landmarks. A linear SVM is then trained on all rows.

Quasi-Newton methods converge slowly on the non-smooth hinge loss. Newton's method is applied to a smoothed loss
instead, reducing the smoothing until the duality gap shows that the true objective is within tolerance of its minimum.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column, feature_array, quote_all
from featureworks.functions.draws import uniform_by_key
from featureworks.models.newton import NewtonOptimiser
from featureworks.models.training import (
    WEIGHT_COLUMN,
    training_rows,
    deduplicate_with_weights,
)
from featureworks.operators.batches import lists_to_matrix, sum_over_batches
from featureworks.operators.scoring import make_row_udf

EIGENVALUE_FLOOR = 1e-4
SMOOTHING_REDUCTION_FACTOR = 4
MAX_PASSES = 500


@dataclass(frozen=True)
class KernelClassifier:
    """A classifier whose decision function is a weighted sum of RBF kernels centred on the landmarks."""

    features: tuple[str, ...]
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    def margin(self) -> Column:
        """Return the signed decision value. Positive values predict class 1."""

        def compute_margin(points: np.ndarray) -> np.ndarray:
            return (_kernel(points, self.landmarks, self.gamma) * self.weights).sum(
                axis=1
            ) + self.intercept

        return make_row_udf(compute_margin)(*quote_all(self.features))


def fit_kernel_svm(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    *,
    cost: float = 1.0,
    landmark_count: int = 128,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> KernelClassifier:
    """Fit a kernel SVM to a 0/1 label, with gamma = 1 / (number of features * variance of all feature values).

    The objective is half the squared norm plus ``cost`` times the summed hinge loss. Raises ``ArithmeticError`` if it
    cannot be shown to be within the relative ``tolerance`` of its minimum.
    """
    points = df.withColumns(
        {"_point": feature_array(features), "_label": column(label).cast("double")}
    )
    with training_rows(
        deduplicate_with_weights(points, ["_point", "_label"], weight),
        ["_point", "_label"],
    ) as patterns:
        variance, min_label, max_label = _compute_training_stats(patterns)
        gamma = 1 / (len(features) * variance) if variance > 0 else 1.0
        landmarks = _choose_landmarks(patterns, landmark_count, seed)
        if min_label == max_label:
            return KernelClassifier(
                tuple(features),
                gamma,
                landmarks,
                np.zeros(len(landmarks)),
                2 * min_label - 1,
            )

        eigenvalues, eigenvectors = np.linalg.eigh(_kernel(landmarks, landmarks, gamma))
        component_mask = eigenvalues > EIGENVALUE_FLOOR * eigenvalues.max()
        whitening = eigenvectors[:, component_mask] / np.sqrt(
            eigenvalues[component_mask]
        )

        def embed(points: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.ones(len(points)), _kernel(points, landmarks, gamma) @ whitening]
            )

        solution = _minimise_hinge(
            patterns, embed, 1 + whitening.shape[1], 1 / cost, tolerance
        )
    return KernelClassifier(
        tuple(features), gamma, landmarks, whitening @ solution[1:], float(solution[0])
    )


def _minimise_hinge(
    patterns: DataFrame,
    embed: Callable[[np.ndarray], np.ndarray],
    param_count: int,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Return the intercept and weights that minimise the regularised hinge loss.

    At a minimum of the smoothed objective, the loss slopes are dual variables and are used to compute the duality gap.
    """
    smoothing = 1.0
    solver = NewtonOptimiser(np.zeros(param_count), penalty, tolerance / 100)
    for _ in range(MAX_PASSES):
        sums = sum_over_batches(
            patterns, partial(_hinge_sums, embed, solver.point, smoothing)
        )
        solver.advance(sums[2:])
        if solver.converged:
            (hinge_loss, duality_gap), weights = sums[:2], solver.best_point[1:]
            if duality_gap <= tolerance * (
                hinge_loss + penalty * weights @ weights / 2
            ):
                return solver.best_point
            smoothing = smoothing / SMOOTHING_REDUCTION_FACTOR
            solver = NewtonOptimiser(solver.point, penalty, tolerance / 100)
    raise ArithmeticError(
        f"the support vector fit has not converged after {MAX_PASSES} passes"
    )


def _hinge_sums(
    embed: Callable[[np.ndarray], np.ndarray],
    point: np.ndarray,
    smoothing: float,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return a flat array of a batch's hinge loss and duality gap, then its smoothed loss, gradient and Hessian."""
    signed_inputs = (
        embed(lists_to_matrix(batch["_point"]))
        * (2 * batch["_label"].to_numpy() - 1)[:, None]
    )
    weights = batch[WEIGHT_COLUMN].to_numpy()
    slack = 1 - signed_inputs @ point
    softplus = np.logaddexp(0, slack / smoothing)
    softplus_neg = np.logaddexp(0, -slack / smoothing)
    hinge = np.maximum(slack, 0)
    slopes = np.exp(-softplus_neg)
    curvature = np.exp(-softplus - softplus_neg) / smoothing
    losses = [
        weights @ hinge,
        weights @ (hinge - slopes * slack),
        smoothing * weights @ softplus,
    ]
    hessian = signed_inputs.T @ (signed_inputs * (weights * curvature)[:, None])
    return np.concatenate(
        [losses, -signed_inputs.T @ (weights * slopes), hessian.ravel()]
    )


def _compute_training_stats(patterns: DataFrame) -> tuple[float, float, float]:
    """Return the weighted variance of all feature values, and the minimum and maximum label."""
    values_df = patterns.selectExpr(
        f"double({WEIGHT_COLUMN}) AS w", "_label", "explode(_point) AS x"
    )
    variance_expr = "sum(w * x * x) / sum(w) - pow(sum(w * x) / sum(w), 2)"
    return values_df.selectExpr(variance_expr, "min(_label)", "max(_label)").first()


def _choose_landmarks(patterns: DataFrame, count: int, seed: int) -> np.ndarray:
    """Select distinct training points by weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""
    priority = -F.log1p(-uniform_by_key(["_point"], seed, "landmarks")) / F.col(
        WEIGHT_COLUMN
    )
    sampled_df = (
        deduplicate_with_weights(patterns, ["_point"], WEIGHT_COLUMN)
        .orderBy(priority)
        .limit(count)
    )
    return lists_to_matrix(sampled_df.toArrow()["_point"])


def _kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel between each point and each landmark.

    Distances are summed per feature, not by matrix product, so results do not depend on a row's position in its batch.
    """
    squared_distances = sum(
        (points[:, [axis]] - landmarks[:, axis]) ** 2 for axis in range(points.shape[1])
    )
    return np.exp(-gamma * squared_distances)
