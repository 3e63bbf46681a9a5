"""Cumulative-link regression: P(grade > k) = sigmoid(weights . features - thresholds[k]), with ordered thresholds."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Step limit for the pilot fit, and the fraction of its largest weight that a feature must exceed to be selected.
_PILOT_STEPS, _MIN_RELIANCE = 25, 0.02

_LBFGS_HISTORY_SIZE = 10
_BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class Examples:
    """A sparse matrix in COO format (rows, features, values), with each row's zero-based grade rank in `levels`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    levels: np.ndarray

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the matrix entries in blocks to keep intermediate arrays small."""
        for start in range(0, len(self.rows), _BLOCK_CELLS):
            yield tuple(
                array[start : start + _BLOCK_CELLS]
                for array in (self.rows, self.features, self.values)
            )

    def only(self, feature_mask: np.ndarray) -> "Examples":
        """Return the examples restricted to the features in `feature_mask`, with those features reindexed."""
        entry_mask = feature_mask[self.features]
        new_indices = np.cumsum(feature_mask, dtype=np.int32) - 1
        return Examples(
            self.rows[entry_mask],
            new_indices[self.features[entry_mask]],
            self.values[entry_mask],
            self.levels,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_with_feature_selection(
    examples: Examples, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select features with a pilot fit, refit on them, and return (feature mask, weights, thresholds).

    Features with smaller pilot weights are penalized more heavily; see Zou, "The Adaptive Lasso" (2006).
    """
    importance = np.abs(fit(examples, scales, penalty, _PILOT_STEPS)[0]) / scales
    importance /= importance.max(initial=1e-12)
    feature_mask = importance > _MIN_RELIANCE
    return feature_mask, *fit(
        examples.only(feature_mask),
        (scales * np.sqrt(importance))[feature_mask],
        penalty,
    )


def fit(
    examples: Examples, scales: np.ndarray, penalty: float, max_steps: int = 150
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (weights, thresholds) by maximum likelihood, with a ridge penalty on each weight divided by its scale.

    `scales` is indexed by feature. Requires at least two levels, each with at least one example.
    """
    levels = examples.levels
    n_rows = len(examples.levels)
    n_thresholds = examples.levels.max()

    def matvec(weights: np.ndarray) -> np.ndarray:
        scaled_weights = weights * scales
        sums = (
            np.bincount(rows, values * scaled_weights[columns], n_rows)
            for rows, columns, values in examples.blocks()
        )
        return sum(sums, np.zeros(n_rows))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        sums = (
            np.bincount(columns, values * vector[rows], len(scales))
            for rows, columns, values in examples.blocks()
        )
        return sum(sums, np.zeros(len(scales))) * scales

    feature_means = rmatvec(np.ones(n_rows)) / n_rows

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[0], np.logaddexp(0, params[1:n_thresholds])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        scores = matvec(weights) - feature_means @ weights
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        p_at_least = sigmoid(scores - cutpoints[levels])
        p_above = sigmoid(scores - cutpoints[levels + 1])
        # Factor each level's likelihood as p_at_least * (1 - p_above) * width to avoid catastrophic cancellation.
        widths = np.maximum(-np.expm1(-np.diff(cutpoints)), 1e-12)[levels]
        nll = (
            np.logaddexp(0, cutpoints[levels] - scores)
            + np.logaddexp(0, scores - cutpoints[levels + 1])
            - np.log(widths)
        )
        score_grad = p_at_least - 1 + p_above
        width_grad = 1 / widths - 1
        cutpoint_grad = (
            np.bincount(levels, 1 - p_at_least + width_grad)[1:]
            - np.bincount(levels, p_above + width_grad)[:-1]
        )
        threshold_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, sigmoid(params[1:n_thresholds])
        )
        weight_grad = rmatvec(score_grad) - feature_means * score_grad.sum()
        return nll.sum() + penalty * weights @ weights / 2, np.append(
            threshold_grad, weight_grad + penalty * weights
        )

    best_params = minimize_lbfgs(
        loss_and_gradient, np.zeros(n_thresholds + len(scales)), max_steps
    )
    return (
        best_params[n_thresholds:] * scales,
        compute_thresholds(best_params) + feature_means @ best_params[n_thresholds:],
    )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize `objective`, which returns its value and gradient, using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.array([1 + np.linalg.norm(gradient)]))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        if -(gradient @ direction) <= 1e-6 * max(loss, 1):
            break
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
