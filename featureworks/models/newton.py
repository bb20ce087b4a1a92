"""Newton's method for L2-regularised linear models, using a loss, gradient and Hessian aggregated over the data."""

import math

import numpy as np

LOSS_TOLERANCE = 1e-12


class NewtonOptimiser:
    """An optimiser for penalised weights and an unpenalised intercept. Steps that increase the loss are halved.

    ``best_point`` is the last evaluated and accepted iterate, and ``point`` is the next one to evaluate.
    """

    def __init__(
        self, start: np.ndarray, penalty: float, tolerance: float = LOSS_TOLERANCE
    ):
        self.point = self.best_point = start
        self.converged = False
        self._penalties = np.append(0.0, np.full(len(start) - 1, penalty))
        self._best_loss = math.inf
        self._tolerance = tolerance

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, given the unregularised loss, gradient and Hessian at ``point`` as a flat array."""
        size = len(self.point)
        loss = sums[0] + self._penalties @ self.point**2 / 2
        if loss > self._best_loss * (1 + LOSS_TOLERANCE):
            self.point = (self.point + self.best_point) / 2
            return
        gradient = sums[1 : size + 1] + self._penalties * self.point
        step = np.linalg.solve(
            sums[size + 1 :].reshape(size, size) + np.diag(self._penalties), gradient
        )
        self.best_point, self._best_loss = self.point, loss
        self.point = self.point - step
        self.converged = gradient @ step <= self._tolerance * loss
