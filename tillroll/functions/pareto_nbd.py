"""Formulas for the Pareto/NBD repeat purchase model (Schmittlein, Morrison and Colombo, 1987).

``frequency`` is the number of repeat purchases, ``recency`` the days from the first purchase to the last, and
``age`` the days a customer has been observed. Computation is in log space to avoid overflow for daily buyers.
"""

import math
from typing import NamedTuple

import numpy as np

_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(48)


class ParetoNbdParams(NamedTuple):
    """Shape and rate parameters of the gamma distributions for the daily purchase and dropout rates."""

    purchase_shape: float
    purchase_rate: float
    dropout_shape: float
    dropout_rate: float


def _dropout_log_odds(
    model: ParetoNbdParams, frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Return the log odds that each customer has dropped out since their last purchase.

    The integral over dropout time uses quadrature in log time, scaled to the integrand's decay rate.
    Unlike the hypergeometric series, this is accurate for all parameter values.
    """
    shape = model.purchase_shape + frequency
    inactive_days = age - recency
    purchase_rate = model.purchase_rate + recency
    dropout_rate = model.dropout_rate + recency
    scale = 1 / ((shape + 1) / purchase_rate + (model.dropout_shape + 1) / dropout_rate)
    half_range = np.log1p(inactive_days / scale) / 2
    log_time = half_range * (_NODES[:, None] + 1)
    elapsed = scale * np.expm1(log_time)
    decay = shape * np.log1p(elapsed / purchase_rate) + (
        model.dropout_shape + 1
    ) * np.log1p(elapsed / dropout_rate)
    integral = (
        scale
        * half_range
        * (_NODE_WEIGHTS[:, None] * np.exp(log_time - decay)).sum(axis=0)
    )
    return (
        np.log(model.dropout_shape * integral / dropout_rate)
        + shape * np.log1p(inactive_days / purchase_rate)
        + model.dropout_shape * np.log1p(inactive_days / dropout_rate)
    )


def log_likelihood(
    model: ParetoNbdParams, frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each customer's purchase history."""
    unique_counts, inverse = np.unique(frequency, return_inverse=True)
    log_gamma = np.array(
        [math.lgamma(model.purchase_shape + count) for count in unique_counts]
    )[inverse]
    return (
        log_gamma
        - math.lgamma(model.purchase_shape)
        - frequency * np.log(model.purchase_rate + age)
        - model.purchase_shape * np.log1p(age / model.purchase_rate)
        - model.dropout_shape * np.log1p(age / model.dropout_rate)
        + np.logaddexp(0, _dropout_log_odds(model, frequency, recency, age))
    )


def p_alive(
    model: ParetoNbdParams, frequency: np.ndarray, recency: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Return the probability that each customer is still active."""
    return np.exp(-np.logaddexp(0, _dropout_log_odds(model, frequency, recency, age)))


def expected_purchases_if_alive(
    model: ParetoNbdParams, frequency: np.ndarray, age: np.ndarray, days: int
) -> np.ndarray:
    """Return the expected number of purchases over the next ``days``, given that the customer is still active."""
    log_ratio = np.log1p(days / (model.dropout_rate + age))
    exponent = model.dropout_shape - 1
    integral = -np.expm1(-exponent * log_ratio) / exponent if exponent else log_ratio
    return (
        (model.purchase_shape + frequency)
        / (model.purchase_rate + age)
        * (model.dropout_rate + age)
        * integral
    )
