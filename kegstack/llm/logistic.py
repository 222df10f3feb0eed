"""Sparse logistic regression on a bounded sample, using cyclic coordinate descent.

See Genkin, Lewis and Madigan, "Large-scale Bayesian logistic regression for text categorization",
Technometrics 2007.
"""

import math
from collections.abc import Sequence

import numpy as np

_NUM_SWEEPS = 40
_FULL_SWEEP_INTERVAL = 8
_SPARSE_RIDGE = 0.001
_DENSE_RIDGE = 0.1
_INTERCEPT_RIDGE = 0.001
_MAX_STEP = 1.0
_ZERO_PROBABILITY_LOGIT = -30.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    columns: Sequence[np.ndarray],
    dense: np.ndarray,
    targets: np.ndarray,
    sparsity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the sparse and dense feature weights.

    Each entry of ``columns`` is a binary feature, given as the indices of its non-zero rows. The
    first column of ``dense`` is the intercept. Rows with a NaN target are excluded. ``sparsity``
    is the L1 penalty on the binary features, which are updated in the order given.
    """
    sparse_weights = np.zeros(len(columns))
    dense_weights = np.zeros(dense.shape[1])
    is_labelled = ~np.isnan(targets)
    if not (n_positives := np.sum(targets == 1)):
        dense_weights[0] = _ZERO_PROBABILITY_LOGIT
        return sparse_weights, dense_weights

    row_index_map = np.cumsum(is_labelled) - 1
    columns = [row_index_map[rows[is_labelled[rows]]] for rows in columns]
    dense = dense[is_labelled]
    targets = targets[is_labelled]
    l2_penalties = np.array([_INTERCEPT_RIDGE, *[_DENSE_RIDGE] * (dense.shape[1] - 1)])
    dense_weights[0] = math.log(n_positives / (len(targets) - n_positives + 1))
    logits = dense @ dense_weights
    for sweep in range(_NUM_SWEEPS):
        active_set = (
            np.flatnonzero(sparse_weights)
            if sweep % _FULL_SWEEP_INTERVAL
            else range(len(columns))
        )
        for column in active_set:
            rows = columns[column]
            step = _sparse_step(
                sparse_weights[column], sigmoid(logits[rows]), targets[rows], sparsity
            )
            sparse_weights[column] += step
            logits[rows] += step

        probs = sigmoid(logits)
        gradient = dense.T @ (targets - probs) - l2_penalties * dense_weights
        hessian = (dense.T * (probs * (1 - probs))) @ dense + np.diag(l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        step /= max(np.abs(dense @ step).max() / _MAX_STEP, 1)
        dense_weights += step
        logits += dense @ step
    return sparse_weights, dense_weights


def _sparse_step(
    weight: float, probs: np.ndarray, targets: np.ndarray, sparsity: float
) -> float:
    """Compute a soft-thresholded Newton step for one weight, clipped to the trust region."""
    hessian = probs @ (1 - probs)
    linear_term = weight * hessian + (targets - probs).sum()
    new_weight = math.copysign(max(abs(linear_term) - sparsity, 0), linear_term) / (
        hessian + _SPARSE_RIDGE
    )
    return min(max(new_weight - weight, -_MAX_STEP), _MAX_STEP)
