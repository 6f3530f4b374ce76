"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector produces a score, and increasing thresholds divide the score range into
grades: P(grade > grades[i]) = logistic(score - thresholds[i]).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cardlake.llm.batches import counts_to_offsets

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_CONVERGENCE_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """CSR-style matrix. Row i holds the next `counts[i]` (at least one) `columns` and `values`."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.astype(np.float32).take(self.columns) * self.values
        return np.add.reduceat(
            products, counts_to_offsets(self.counts)[:-1], dtype=np.float64
        )

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        products = np.repeat(vector, self.counts)
        products *= self.values
        return np.bincount(self.columns, products, width)


@dataclass(frozen=True)
class OrdinalRegression:
    """Fitted model: sorted `grades`, thresholds between adjacent grades, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, ratings: np.ndarray, width: int, penalty: float
    ) -> "OrdinalRegression":
        """Maximise the log-likelihood minus the L2 term `penalty` / 2 * ||weights||^2."""
        grades, grade_idx = np.unique(ratings, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(width))

        def decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
            """Build thresholds from the first threshold and log gaps, so they always increase."""
            return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:width]
            threshold_params = params[width:]
            scores = features.times(weights)
            bounds = np.array([-np.inf, *decode_thresholds(threshold_params), np.inf])
            low = bounds[grade_idx] - scores
            high = bounds[grade_idx + 1] - scores
            # The probability of a grade is logistic(high) * logistic(-low) * gap_factor.
            gap_factor = -np.expm1(low - high)
            loss = np.sum(
                np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
            )
            grad_low = _logistic(low) + 1 / gap_factor - 1
            grad_high = _logistic(high) - 1 / gap_factor
            grad_thresholds = (
                np.bincount(grade_idx, grad_low)[1:]
                + np.bincount(grade_idx, grad_high)[:-1]
            )
            grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * [
                1,
                *np.exp(threshold_params[1:]),
            ]
            grad_weights = penalty * weights - features.transposed_times(
                grad_low + grad_high, width
            )
            return loss + penalty / 2 * weights @ weights, np.concatenate(
                [grad_weights, grad_threshold_params]
            )

        empirical_cdf = np.cumsum(np.bincount(grade_idx))[:-1] / len(grade_idx)
        initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
        params = np.concatenate(
            [
                np.zeros(width),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        )
        params = _minimise_lbfgs(loss_and_gradient, params)
        return cls(grades, decode_thresholds(params[width:]), params[:width])

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        cumulative_probs = _logistic(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, prepend=0, append=1)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must return (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step *= scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * gradient @ step:
            step /= 2
            new_loss, new_gradient = objective(params + step)
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
            scale = step @ grad_delta / (grad_delta @ grad_delta)
        relative_improvement = (loss - new_loss) / loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if relative_improvement < _CONVERGENCE_TOLERANCE:
            break
    return params
