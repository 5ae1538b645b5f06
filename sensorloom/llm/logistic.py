"""Sparse logistic regression training and calibration for samples that fit in a single task."""

from __future__ import annotations

import numpy as np

from sensorloom.llm.ragged import Ragged

_FEATURES_PER_PASS = 256
_MAX_PASSES = 12
_DESCENT_STEPS = 150


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_elastic_net(
    features: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression on sparse rows and return its weights and intercept.

    Both classes must be present. Penalties are applied as if the features were standardized.

    Most weights end up zero, so this uses an active-set method. Each pass solves a dense
    subproblem over the features with nonzero weights and those whose gradient most exceeds the L1
    penalty, until no inactive feature exceeds it.
    """
    row_indices = features.owners
    col_indices = features.values
    n_rows = len(features)

    def column_means(entries: np.ndarray) -> np.ndarray:
        return np.bincount(col_indices, entries, n_features) / n_rows

    means = column_means(values)
    stds = np.sqrt(np.maximum(column_means(values**2) - means**2, 0))
    stds[stds <= 1e-3 * means] = np.inf
    weights = np.zeros(n_features)
    intercept = np.log(labels.sum() / (~labels).sum())
    errors = labels.mean() - labels
    for _ in range(_MAX_PASSES):
        abs_grad = (
            np.abs(column_means(values * errors[row_indices]) - means * errors.mean())
            / stds
        )
        candidates = np.flatnonzero((abs_grad > 1.01 * l1) & (weights == 0))
        if not len(candidates):
            break
        top_candidates = candidates[
            np.argsort(-abs_grad[candidates])[:_FEATURES_PER_PASS]
        ]
        active = np.union1d(np.flatnonzero(weights), top_candidates)
        dense = np.zeros((n_rows, len(active)))
        mask = np.isin(col_indices, active)
        dense[row_indices[mask], np.searchsorted(active, col_indices[mask])] = values[
            mask
        ]
        design = np.column_stack(
            [(dense - means[active]) / stds[active], np.ones(n_rows)]
        )
        solution = _proximal_gradient_descent(
            design, labels, np.append(weights[active], intercept), l1, l2
        )
        weights[active], intercept = solution[:-1], solution[-1]
        errors = sigmoid(design @ solution) - labels
    return weights / stds, float(intercept - means @ (weights / stds))


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and offset that map scores to calibrated log-odds (Platt, 1999).

    Targets are smoothed away from 0 and 1 so the slope stays finite for separable classes.
    """
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, design @ params) - targets * (design @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ params)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - predicted))
        params = min(
            (params + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _proximal_gradient_descent(
    design: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Run accelerated proximal gradient descent. The last weight is the unpenalized intercept."""
    is_penalized = np.arange(len(initial_weights)) < len(initial_weights) - 1
    step_size = 1 / (np.linalg.eigvalsh(design.T @ design)[-1] / (4 * len(design)) + l2)
    current = previous = initial_weights
    for step in range(_DESCENT_STEPS):
        lookahead = current + step / (step + 3) * (current - previous)
        gradient = design.T @ (sigmoid(design @ lookahead) - labels) / len(design)
        updated = lookahead - step_size * (gradient + l2 * is_penalized * lookahead)
        shrunk = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * is_penalized, 0
        )
        previous, current = current, shrunk
    return current
