"""Elastic-net solver that works on cross-product sums aggregated by Spark.

The objective matches Spark ML's. With b an input's weight times its standard deviation and s the
label's standard deviation, it is
MSE/2 + reg_param * sum(elastic_net * |b| + (1 - elastic_net) * b^2 / (2s)).

This module runs on executors, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

# Variable IDs. These and the ``numeric_ids`` are negative; category indicator IDs are non-negative.
ONE, LABEL = -1, -2
MAX_STEPS = 20_000
_TOLERANCE = 1e-8
# A variance this small relative to the mean square is rounding error in a constant column.
_CONSTANT_BELOW = 1e-12


class Solution(NamedTuple):
    """Each input's weight and non-null mean. The mean is also a numeric feature's fill value."""

    intercept: float
    inputs: list[int]
    weights: np.ndarray
    means: np.ndarray
    unexplained_share: float


def numeric_ids(position: int) -> tuple[int, int]:
    """Return the IDs of a numeric feature's value (0 if missing) and its presence indicator."""
    return -3 - 2 * position, -4 - 2 * position


class Regression:
    """A least-squares problem defined by its sufficient statistics.

    ``moments`` has the columns left, right and total: the sum over rows of the product of two
    variables, with each unordered pair listed once. ``numeric`` is the number of numeric features.
    Their value and presence variables are enough to impute each with its mean over the summed rows.
    """

    def __init__(self, moments: pd.DataFrame, numeric: int) -> None:
        pairs = moments.sort_values(["left", "right"])
        value_ids, presence_ids = zip(*map(numeric_ids, range(numeric)))
        self._inputs = [
            *value_ids,
            *np.unique(pairs["right"][pairs["right"] >= 0]).tolist(),
        ]
        columns = [*self._inputs, LABEL]
        column_presence_ids = [*presence_ids, *[ONE] * (len(columns) - numeric)]
        variable_ids = pd.Index([*columns, ONE, *presence_ids])

        left, right = (
            variable_ids.get_indexer(pairs[side]) for side in ("left", "right")
        )
        total = pairs["total"].to_numpy()
        off_diagonal = left != right
        self._left = np.concatenate([left, right[off_diagonal]])
        self._right = np.concatenate([right, left[off_diagonal]])
        self._total = np.concatenate([total, total[off_diagonal]])
        self._size = len(variable_ids)
        self._presence = variable_ids.get_indexer(column_presence_ids)

        sums = self._products(np.asarray(variable_ids == ONE, dtype=float))
        sum_squares = np.bincount(
            left[~off_diagonal], total[~off_diagonal], self._size
        )[: len(columns)]
        self.rows = sums[len(columns)]
        self._mean = sums[: len(columns)] / np.maximum(sums[self._presence], 1)
        centred_sum_squares = sum_squares - self._mean**2 * sums[self._presence]
        has_variance = centred_sum_squares > _CONSTANT_BELOW * sum_squares
        self._stddev = np.sqrt(
            np.where(has_variance, centred_sum_squares, 0) / self.rows
        )
        self._scale = np.divide(
            1, self._stddev, out=np.zeros(len(columns)), where=has_variance
        )
        self.label_mean = self._mean[-1]

    def solve(
        self, reg_param: float, elastic_net: float, max_iter: int = MAX_STEPS
    ) -> Solution:
        """Solve for the weights on the original feature scale. Constant inputs get weight 0."""
        num_inputs = len(self._inputs)
        label_stddev = self._stddev[-1]
        target = self._correlate(np.append(np.zeros(num_inputs), 1.0))[:-1]
        scaled_reg_param = reg_param * self._scale[-1]
        l1 = scaled_reg_param * elastic_net
        l2 = scaled_reg_param * (1 - elastic_net)
        if l1:
            standardised = _solve_elastic_net(
                self._correlate_inputs, target, l1, l2, max_iter
            )
        else:
            standardised = _solve_ridge(self._correlate_inputs, target, l2, max_iter)
        weights = standardised * self._scale[:-1] * label_stddev
        r_squared = standardised @ (2 * target - self._correlate_inputs(standardised))
        intercept = float(self.label_mean - weights @ self._mean[:-1])
        unexplained = float(np.clip(1 - r_squared, 0, 1))
        return Solution(intercept, self._inputs, weights, self._mean[:-1], unexplained)

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._left, self._total * vector[self._right], self._size)

    def _correlate(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by the correlation matrix of the inputs and label without materialising it."""
        weights = vector * self._scale
        coefficients = -np.bincount(self._presence, weights * self._mean, self._size)
        coefficients[: len(weights)] += weights
        products = self._products(coefficients)
        centred = products[: len(weights)] - self._mean * products[self._presence]
        return centred * self._scale / self.rows

    def _correlate_inputs(self, vector: np.ndarray) -> np.ndarray:
        return self._correlate(np.append(vector, 0.0))[:-1]


def _solve_ridge(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    l2: float,
    max_iter: int,
) -> np.ndarray:
    """Solve (A + l2 * I)x = target by conjugate gradients, where ``matvec`` multiplies by A."""
    solution = np.zeros(len(target))
    residual = target
    direction = target
    for _ in range(max_iter):
        if np.abs(residual).max() < _TOLERANCE:
            break
        product = matvec(direction) + l2 * direction
        squared_norm = residual @ residual
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual) / squared_norm
    return solution


def _solve_elastic_net(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    l1: float,
    l2: float,
    max_iter: int,
) -> np.ndarray:
    """Minimise x'Ax/2 - target'x + l1 * |x| + l2 * x'x/2, where ``matvec`` multiplies by A.

    Uses accelerated proximal gradient (FISTA; Beck and Teboulle, 2009) with adaptive restart
    (O'Donoghue and Candes, 2015). Soft thresholding sets dropped weights to exactly 0.
    """
    lipschitz = _largest_eigenvalue(matvec, len(target))
    current = extrapolated = np.zeros(len(target))
    steps_since_restart = 0
    for _ in range(max_iter):
        scaled_update = lipschitz * extrapolated - (matvec(extrapolated) - target)
        updated = (scaled_update - np.clip(scaled_update, -l1, l1)) / (lipschitz + l2)
        prox_step = updated - extrapolated
        delta = updated - current
        if np.abs(prox_step).max() < _TOLERANCE:
            return updated
        steps_since_restart = steps_since_restart + 1 if prox_step @ delta > 0 else 0
        current = updated
        extrapolated = updated + delta * steps_since_restart / (steps_since_restart + 3)
    return current


def _largest_eigenvalue(matvec: Callable[[np.ndarray], np.ndarray], size: int) -> float:
    """Estimate A's largest eigenvalue by power iteration, using A + I for a safe overestimate."""
    vector = np.random.default_rng(0).normal(size=size)
    for _ in range(30):
        vector /= np.linalg.norm(vector)
        vector += matvec(vector)
    return float(np.linalg.norm(vector))
