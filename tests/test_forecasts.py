"""Tests for forecasts, using single-series reference implementations and holdout accuracy."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas, create_spark_df
from tillroll.operators import neural

FORECAST_COLUMNS = ["forecast", "lower_bound", "upper_bound"]


def lag_polynomial(nonseasonal_coef: float, seasonal_coef: float) -> np.ndarray:
    return np.convolve([1, nonseasonal_coef], [1, *[0] * 11, seasonal_coef])


def apply_lag_filter(values, numerator, denominator) -> np.ndarray:
    """Apply the lag filter numerator(B) / denominator(B), assuming pre-sample values are zero."""
    result = np.convolve(values, numerator)[: len(values)]
    for t in range(len(values)):
        result[t] -= sum(
            weight * result[t - lag]
            for lag, weight in enumerate(denominator)
            if 0 < lag <= t
        )
    return result


def one_step_errors(history, coefficients) -> np.ndarray:
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    differenced = np.convolve(history, lag_polynomial(-1, -1), "valid")
    return apply_lag_filter(
        differenced, lag_polynomial(-ar, -seasonal_ar), lag_polynomial(ma, seasonal_ma)
    )


def months(revenue, **keys) -> pd.DataFrame:
    month_starts = pd.date_range("2000-01-01", periods=len(revenue), freq="MS").date
    return pd.DataFrame(
        {**keys, "month_start": month_starts, "revenue": np.asarray(revenue, float)}
    )


def test_neural_model_is_independent_of_parallelism_and_has_no_holdout_leakage(
    spark, monkeypatch
):
    history = np.random.default_rng(2).gamma(2, 50, (20, 30))

    def fit_weights(revenue: np.ndarray, parallelism: int) -> pd.Series:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        series_df = create_spark_df(
            spark,
            pd.concat([months(row, code=code) for code, row in enumerate(revenue)]),
        )
        networks_df = neural.neural_forecast(
            series_df.repartition(parallelism), ["code"], epochs=2
        )[1]
        return to_sorted_pandas(networks_df).set_index("phase")["weights"]

    monkeypatch.setattr(neural, "_EXAMPLES_PER_SHARD", 150)
    serial_weights = fit_weights(history, 1)
    parallel_weights = fit_weights(history, 6)
    assert np.allclose(
        serial_weights["future"], parallel_weights["future"]
    ) and np.allclose(serial_weights["holdout"], parallel_weights["holdout"])
    spike_weights = fit_weights(history * np.where(np.arange(30) < 27, 1, 9), 1)
    assert np.allclose(
        serial_weights["holdout"], spike_weights["holdout"]
    ) and not np.allclose(serial_weights["future"], spike_weights["future"])
