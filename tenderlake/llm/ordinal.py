"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector produces a score, which ordered thresholds divide into levels. The probability of a level above
the k-th is the logistic function of the score minus the k-th threshold.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_NUM_FITS = 3


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format. Duplicate entries are summed."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        terms = weights[self.columns]
        is_nonempty = np.diff(self.offsets) > 0
        terms *= self.values
        products = np.zeros(len(is_nonempty))
        products[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return products

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Compute the weighted sum of the rows, ``X.T @ row_weights``."""
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, width)


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def _thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Build ordered thresholds from an unconstrained first value and positive softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def penalised_loss(
    parameters: np.ndarray, features: SparseRows, levels: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood plus an L2 penalty on the weights, and its gradient.

    ``parameters`` holds the raw thresholds followed by the weights.
    """
    n_thresholds = levels.max()
    raw_thresholds = parameters[:n_thresholds]
    weights = parameters[n_thresholds:]
    edges = np.concatenate([[-np.inf], _thresholds(raw_thresholds), [np.inf]])
    scores = features.times(weights)
    # Express the probability of a level as the product of three factors to avoid catastrophic cancellation.
    log_above = _log_sigmoid(scores - edges[levels])
    log_below = _log_sigmoid(edges[levels + 1] - scores)
    interval_factor = np.maximum(-np.expm1(edges[levels] - edges[levels + 1]), 1e-100)
    loss = ridge * (weights @ weights) / 2 - np.sum(
        log_above + log_below + np.log(interval_factor)
    )

    grad_lower = 1 / interval_factor - np.exp(log_above)
    grad_upper = np.exp(log_below) - 1 / interval_factor
    grad_thresholds = (
        np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
    )
    grad_raw = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1], np.exp(_log_sigmoid(raw_thresholds[1:]))]
    )
    grad_weights = ridge * weights - features.transposed_times(
        grad_lower + grad_upper, len(weights)
    )
    return loss, np.concatenate([grad_raw, grad_weights])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective`` from ``x`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad, curvature in reversed(history):
            alphas.append(delta_x @ direction / curvature)
            direction -= alphas[-1] * delta_grad
        direction *= (
            history[-1][2] / np.square(history[-1][1]).sum()
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for delta_x, delta_grad, curvature in history:
            direction += (alphas.pop() - delta_grad @ direction / curvature) * delta_x

        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        delta_grad = trial[1] - gradient
        x, (loss, gradient) = x + direction, trial
        if improvement <= 1e-7 * loss:
            break
        if (curvature := direction @ delta_grad) > 0:
            history.append((direction, delta_grad, curvature))
    return x


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, width: int, ridge: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return ``width`` weights and ascending thresholds. Levels must be contiguous and start at 0.

    Each refit reduces the penalty on weights that were large in the previous fit (adaptive ridge). This separates the
    few words that predict a grade from the many that merely co-occur with them.
    """
    n_thresholds = levels.max(initial=0)
    weights = np.zeros(width)
    if not n_thresholds:
        return weights, np.zeros(0)
    is_active = np.bincount(features.columns, minlength=width) > 0
    columns = (np.cumsum(is_active) - 1)[features.columns]
    scales = np.ones(is_active.sum())
    for _ in range(_NUM_FITS):
        scaled_features = SparseRows(
            features.offsets,
            columns,
            features.values * scales.astype(np.float32)[columns],
        )
        objective = partial(
            penalised_loss, features=scaled_features, levels=levels, ridge=ridge
        )
        parameters = _minimise_lbfgs(
            objective, np.zeros(n_thresholds + len(scales)), steps
        )
        weights[is_active] = parameters[n_thresholds:] * scales
        scales = np.sqrt(np.abs(weights[is_active]) / (np.abs(weights).max() or 1))
    return weights, _thresholds(parameters[:n_thresholds])
