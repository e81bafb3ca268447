"""Logistic regression with an elastic-net penalty, for samples with far more features than rows."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from tillroll.llm.logistic import sigmoid

_GRADIENT_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format. Entries may be in any order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def select(self, column_mask: np.ndarray) -> "SparseMatrix":
        """Return the columns selected by ``column_mask``, reindexed from zero."""
        entry_mask = column_mask[self.columns]
        new_idx = np.cumsum(column_mask) - 1
        shape = (self.shape[0], int(column_mask.sum()))
        return SparseMatrix(
            self.rows[entry_mask],
            new_idx[self.columns[entry_mask]],
            self.values[entry_mask],
            shape,
        )


def fit_sparse_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    prior: np.ndarray,
    l2: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Fit weights ``w`` with the per-feature penalty ``l1 * abs(w - prior) + l2 * (w - prior)**2 / 2``.

    Features join the active set in growing batches, largest optimality violation first, until no inactive weight
    would move from its prior. The result is therefore optimal over all features.
    """
    offsets = features @ prior
    deltas = np.zeros(len(prior))
    active = l1 == 0
    while True:
        active_features = features.select(active)
        deltas[active] = _minimise_owlqn(
            active_features, labels, offsets, deltas[active], l2[active], l1[active]
        )
        violations = (
            np.abs(
                features.transposed()
                @ (sigmoid(offsets + active_features @ deltas[active]) - labels)
            )
            - l1
        )
        candidates = np.flatnonzero(~active & (violations > _GRADIENT_TOLERANCE))
        if not len(candidates):
            return prior + deltas
        active[
            candidates[
                np.argsort(-violations[candidates], kind="stable")[
                    : 2 * active.sum() + 1
                ]
            ]
        ] = True


def _minimise_owlqn(
    features: SparseMatrix,
    labels: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    l2: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    """Run OWL-QN (Andrew and Gao 2007) until the pseudo-gradient is within tolerance or the line search fails."""

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = offsets + features @ weights
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2 @ weights**2 / 2
            + l1 @ np.abs(weights)
        )
        return loss, features.transposed() @ (sigmoid(logits) - labels) + l2 * weights

    (loss, smooth_grad), history = compute_loss_and_grad(weights), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    while True:
        pseudo_grad = smooth_grad + np.where(
            weights == 0, -np.clip(smooth_grad, -l1, l1), l1 * np.sign(weights)
        )
        if np.abs(pseudo_grad).max(initial=0) <= _GRADIENT_TOLERANCE:
            return weights
        orthant = np.sign(np.where(weights == 0, -pseudo_grad, weights))
        step = _quasi_newton_step(
            pseudo_grad, [(s * orthant**2, y * orthant**2) for s, y in history]
        )
        while True:
            trial_weights = weights - step
            trial_weights[(l1 > 0) & (trial_weights * orthant <= 0)] = 0
            trial_loss, trial_grad = compute_loss_and_grad(trial_weights)
            if trial_loss < loss:
                break
            if np.abs(step).max() < 1e-12:
                return weights
            step /= 2
        history.append((trial_weights - weights, trial_grad - smooth_grad))
        weights, loss, smooth_grad = trial_weights, trial_loss, trial_grad


def _quasi_newton_step(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over past weight deltas ``s`` and gradient deltas ``y``."""
    history = [(s, y, curvature) for s, y in history if (curvature := s @ y) > 0]
    step, alphas = grad.copy(), []
    for s, y, curvature in reversed(history):
        alphas.append(s @ step / curvature)
        step -= alphas[-1] * y
    step *= (
        history[-1][2] / np.sum(history[-1][1] ** 2)
        if history
        else 1 / np.linalg.norm(grad)
    )
    for s, y, curvature in history:
        step += (alphas.pop() - y @ step / curvature) * s
    return step
