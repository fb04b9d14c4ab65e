"""Elastic net regression from precomputed moments, with the label as the first variable.

The objective matches MLlib's `LinearRegression` with standardisation: half the mean squared
error plus

    penalty * (mix * sum(|w * s|) + (1 - mix) / (2 * t) * sum((w * s) ** 2))

where s and t are the population standard deviations of each feature and of the label. The
intercept is not penalised.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from airlag.operators.moments import Moments

# Values of `mix` for pure L2 and pure L1 regularisation.
RIDGE, LASSO = 0.0, 1.0

# A fit converges when no gradient component of the standardised objective exceeds this magnitude.
_CONVERGENCE_TOLERANCE = 1e-13
# Added to the Gram matrix diagonal to keep it invertible when features are perfectly collinear.
_JITTER = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one weight per feature slot, on the original feature scale."""

    intercept: float
    weights: np.ndarray

    def named(self, features: Sequence[str]) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs for the intercept followed by each feature slot."""
        return [
            ("intercept", self.intercept),
            *zip(features, self.weights.tolist(), strict=True),
        ]

    def bias(self, rows: Moments) -> float | None:
        """Compute the mean error (prediction minus label) from the given moments."""
        if not rows.count:
            return None
        return float(self.intercept + self.weights @ rows.mean[1:] - rows.mean[0])

    def rmse(self, rows: Moments) -> float | None:
        """Compute the root mean squared error from the given moments."""
        if not rows.count:
            return None
        variance = rows.variance_of(np.append(-1.0, self.weights))
        return math.hypot(math.sqrt(variance), self.bias(rows))


def fit_mean(rows: Moments) -> LinearFit:
    """Fit an intercept-only model that predicts the mean label."""
    return LinearFit(float(rows.mean[0]), np.zeros(len(rows.mean) - 1))


def fit_elastic_net(
    rows: Moments,
    penalty: float,
    mix: float,
    slots: Iterable[int] | None = None,
    max_iterations: int = 100,
) -> LinearFit:
    """Fit on the features in `slots` (all by default). Constant features get zero weight."""
    if not rows.count:
        raise ValueError("there are no training rows")
    selected_slots = range(len(rows.mean) - 1) if slots is None else sorted(slots)
    indices = np.array(
        [slot + 1 for slot in selected_slots if rows.stddev[slot + 1] > 0]
    )
    if not len(indices) or rows.stddev[0] == 0:
        return fit_mean(rows)

    scaled_weights = _Objective(rows, indices, penalty, mix).minimise(max_iterations)
    weights = np.zeros(len(rows.mean) - 1)
    weights[indices - 1] = scaled_weights * rows.stddev[0] / rows.stddev[indices]
    return LinearFit(float(rows.mean[0] - weights @ rows.mean[1:]), weights)


class _Objective:
    """The standardised objective over a few dense `weights` and any number of category `effects`.

    The last column's one-hot indicators are left uncentred, with an extra unpenalised weight to
    compensate. This makes them orthogonal, so each effect has a closed-form solution given the
    weights, and the cost of an iteration is linear in the number of categories.
    """

    def __init__(
        self, rows: Moments, indices: np.ndarray, penalty: float, mix: float
    ) -> None:
        n_dense = int(np.searchsorted(indices, len(rows.scatter)))
        dense = [0, *indices[:n_dense]]
        indicators = indices[n_dense:]
        scale = rows.stddev
        corr = rows.covariance[np.ix_(dense, indices)] / np.outer(
            scale[dense], scale[indices]
        )
        l2_penalty, self._threshold = np.array([1 - mix, mix]) * penalty / scale[0]
        mean = rows.mean[indicators] / scale[indicators]

        self._gram = np.pad(corr[1:, :n_dense], (0, 1)) + np.diag(
            [l2_penalty] * n_dense + [1.0]
        )
        self._pull = np.append(corr[0, :n_dense], 0.0)
        self._thresholds = np.array([self._threshold] * n_dense + [0.0])
        self._cross = np.vstack([corr[1:, n_dense:], mean])
        self._effect_gram = 1 + mean**2 + l2_penalty
        self._effect_pull = corr[0, n_dense:]

    def minimise(self, max_iterations: int) -> np.ndarray:
        """Minimise the objective with Newton steps, each assuming that no effect changes sign."""
        weights = np.zeros(len(self._pull))
        for _ in range(max_iterations):
            effects = self._effects(weights @ self._cross)
            neg_grad = self._pull - self._gram @ weights - self._cross @ effects
            residual = neg_grad - self._thresholds * np.sign(weights)
            max_grad = np.abs(
                np.where(weights, residual, _soft_threshold(neg_grad, self._thresholds))
            ).max()
            active = (effects != 0) | (self._threshold == 0)
            gram = (
                self._gram
                - (self._cross * (active / self._effect_gram)) @ self._cross.T
            )
            gram += _JITTER * np.eye(len(weights))
            step = _lasso_step(weights, gram, neg_grad, self._thresholds) - weights
            next_effects = self._effects((weights + step) @ self._cross)
            if self._threshold and (np.sign(next_effects) != np.sign(effects)).any():
                step *= self._best_share(weights, step)
            weights += step
            if max_grad <= _CONVERGENCE_TOLERANCE:
                break
        return np.append(weights[:-1], self._effects(weights @ self._cross))

    def _effects(self, cross_term: np.ndarray) -> np.ndarray:
        return (
            _soft_threshold(self._effect_pull - cross_term, self._threshold)
            / self._effect_gram
        )

    def _best_share(self, weights: np.ndarray, step: np.ndarray) -> float:
        """Line search: find the best step size in [0, 1] by bisection on the derivative."""
        cross_term = weights @ self._cross
        cross_step = step @ self._cross
        low, high = 0.0, 1.0
        while high - low > 1e-14 * high > 1e-40:
            step_size = (low + high) / 2
            trial = weights + step_size * step
            slope = step @ (
                self._gram @ trial - self._pull + self._thresholds * np.sign(trial)
            )
            slope += cross_step @ self._effects(cross_term + step_size * cross_step)
            low, high = (low, step_size) if slope > 0 else (step_size, high)
        return high


def _soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    return values - np.clip(values, -threshold, threshold)


def _lasso_step(
    start: np.ndarray, gram: np.ndarray, neg_grad: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return updated lasso weights, given the smooth term's negative gradient at `start`.

    One sweep of coordinate descent (Friedman, Hastie and Tibshirani, 2010) finds the active set.
    Coordinate descent converges slowly on the nearly collinear scheduled times, so the active
    weights are then solved for directly. Penalised weights that would change sign are set to zero.
    """
    weights = start.copy()
    for slot, row in enumerate(gram):
        unpenalised = (
            neg_grad[slot] - row @ (weights - start) + row[slot] * weights[slot]
        )
        weights[slot] = _soft_threshold(unpenalised, thresholds[slot]) / row[slot]
    while True:
        active = np.flatnonzero((weights != 0) | (thresholds == 0))
        residual = neg_grad - gram @ (weights - start) - thresholds * np.sign(weights)
        step = np.linalg.solve(gram[np.ix_(active, active)], residual[active])
        overshoot = -step / np.where(thresholds, weights, np.inf)[active]
        weights[active] += step / max(overshoot.max(), 1)
        if not overshoot.max() > 1:
            return weights
        weights[active[overshoot.argmax()]] = 0
