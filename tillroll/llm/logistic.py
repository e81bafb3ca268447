"""Logistic regression on a bounded sample."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    penalty: np.ndarray | float,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with mean ``prior_mean`` and precision ``penalty``.

    Uses Newton's method with a backtracking line search. Returns the prior mean if there are no training rows.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum(penalty * (weights - prior_mean) ** 2) / 2
        )

    weights = prior_mean.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior_mean)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(
            len(weights)
        ) * penalty
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < 1e-6:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
