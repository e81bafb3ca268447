"""Test robust STL against a pointwise reference implementation, and check the resulting anomaly flags."""

import numpy as np
import pandas as pd
import pytest

from tests.support import expected, to_sorted_pandas, create_spark_df
from tillroll.functions import stl
from tillroll.operators import anomalies
from tillroll.plans.anomalies import (
    country_stl_anomalies,
    revenue_anomalies,
    run_anomalies,
)
from tillroll.sources.outputs import OutputFolder


def loess(
    values: np.ndarray, robustness: np.ndarray, window: int, positions
) -> np.ndarray:
    """Fit a locally weighted linear regression at each position and return the fitted values."""
    values = values.tolist()
    robustness = robustness.tolist()
    fitted = []
    width = min(window, len(values))
    for position in positions:
        start = min(max(position - window // 2, 0), len(values) - width)
        bandwidth = (
            max(position - start, start + width - 1 - position) + (window - width) // 2
        )
        sum_w = sum_wx = sum_wxx = sum_wy = sum_wxy = 0.0
        for i in range(start, start + width):
            offset = i - position
            weight = (1 - (abs(offset) / bandwidth) ** 3) ** 3 * robustness[i]
            sum_w = sum_w + weight
            sum_wx = sum_wx + weight * offset
            sum_wxx = sum_wxx + weight * offset**2
            sum_wy = sum_wy + weight * values[i]
            sum_wxy = sum_wxy + weight * offset * values[i]
        determinant = sum_w * sum_wxx - sum_wx**2
        if determinant > 1e-12 * sum_w**2:
            fitted.append((sum_wxx * sum_wy - sum_wx * sum_wxy) / determinant)
        else:
            fitted.append(
                sum_wy / sum_w
                if sum_w
                else values[min(max(position, 0), len(values) - 1)]
            )
    return np.array(fitted)


def reference_stl(
    values: np.ndarray, reweightings: int
) -> tuple[np.ndarray, np.ndarray]:
    length = len(values)
    trend = np.zeros(length)
    robustness = np.ones(length)
    for _ in range(reweightings + 1):
        for _ in range(2):
            cycles = np.empty(length + 14)
            for day in range(7):
                subseries = (values - trend)[day::7]
                cycles[day::7] = loess(
                    subseries, robustness[day::7], 7, range(-1, len(subseries) + 1)
                )
            low_pass = (
                pd.Series(cycles)
                .rolling(7)
                .mean()
                .rolling(7)
                .mean()
                .rolling(3)
                .mean()
                .dropna()
                .to_numpy()
            )
            seasonal = cycles[7:-7] - loess(low_pass, np.ones(length), 9, range(length))
            trend = loess(values - seasonal, robustness, 15, range(length))
        abs_residual = np.abs(values - trend - seasonal)
        robustness = (
            np.clip(1 - (abs_residual / (6 * np.median(abs_residual))) ** 2, 0, None)
            ** 2
        )
    return trend, seasonal


def generate_revenue_series(length: int) -> np.ndarray:
    day = np.arange(length)
    return (
        100
        + 0.2 * day
        + 30 * (day % 7 == 5)
        + np.random.default_rng(8).uniform(-3, 3, length)
    )


def build_daily_revenue(revenue, **keys) -> pd.DataFrame:
    dates = pd.date_range("2024-01-01", periods=len(revenue)).date
    return pd.DataFrame({**keys, "sale_date": dates, "revenue": revenue})


def reference_anomaly_flags(residual: pd.Series, tolerance: float) -> list:
    q1, q3 = residual.quantile([0.25, 0.75])
    is_inlier = residual.between(
        q1 - 2.5 * (q3 - q1) - tolerance, q3 + 2.5 * (q3 - q1) + tolerance
    )
    return np.where(
        is_inlier, None, np.where(residual > 0, "High Spike", "Low Drop")
    ).tolist()


@pytest.mark.parametrize("length, reweightings", [(14, 0), (31, 0), (150, 0), (150, 3)])
def test_stl_matches_reference(length, reweightings):
    actual = stl.decompose(
        generate_revenue_series(length), stl.StlSettings(reweightings=reweightings)
    )
    assert np.array(actual) == pytest.approx(
        np.array(reference_stl(generate_revenue_series(length), reweightings)), abs=1e-3
    )


def test_stl_matches_reference_on_long_series_with_default_reweightings():
    actual = stl.decompose(generate_revenue_series(3000), stl.StlSettings())
    assert np.array(actual) == pytest.approx(
        np.array(reference_stl(generate_revenue_series(3000), 15)), abs=0.02
    )


def test_flags_spike_and_missing_day_without_distorting_trend(spark, tmp_path):
    daily_revenue = build_daily_revenue(
        generate_revenue_series(140) + 500 * (np.arange(140) == 60)
    )
    tables = run_anomalies(
        create_spark_df(spark, daily_revenue.drop(100)),
        OutputFolder(spark, str(tmp_path)),
    )
    actual = to_sorted_pandas(tables["revenue_anomalies"], "sale_date")
    assert actual["anomaly_type"][[60, 100]].tolist() == ["High Spike", "Low Drop"]
    assert actual["residual"][[60, 100]].tolist() == pytest.approx([500, -120], abs=8)
    assert actual["trend"].tolist() == pytest.approx(
        100 + 0.2 * np.arange(140) + 30 / 7, abs=4
    )
    assert (
        tables["anomaly_count"].first()[0]
        == tables["anomalous_days"].count()
        == actual["anomaly_type"].count()
    )


def test_total_revenue_anomalies_use_residual_iqr_bounds(spark, odd_dir):
    actual = to_sorted_pandas(revenue_anomalies(spark, odd_dir), "sale_date")
    assert actual["revenue"].sum() == pytest.approx(
        expected(odd_dir, "daily_revenue")["revenue"].sum()
    )
    assert actual["residual"].equals(
        actual["revenue"] - actual["trend"] - actual["seasonal"]
    )
    assert actual["anomaly_type"].tolist() == reference_anomaly_flags(
        actual["residual"], 0
    )


def test_decomposes_each_country_independently(spark, sample_dir):
    actual = to_sorted_pandas(
        country_stl_anomalies(spark, sample_dir), "country", "sale_date"
    )
    series = (
        expected(sample_dir, "country_daily_series")
        .groupby("country")
        .filter(lambda group: len(group) >= 14)
    )
    assert actual["revenue"].tolist() == pytest.approx(
        series.sort_values(["country", "sale_date"])["revenue"].tolist()
    )
    for _, group in actual.groupby("country"):
        components = np.column_stack(
            stl.decompose(group["revenue"].to_numpy(), stl.StlSettings())
        )
        assert np.allclose(group[["trend", "seasonal"]], components)
        assert group["anomaly_type"].tolist() == reference_anomaly_flags(
            group["residual"], 1e-6
        )


def test_skips_series_shorter_than_two_weeks(spark):
    series = pd.concat(
        [
            build_daily_revenue(generate_revenue_series(13), shop="new"),
            build_daily_revenue([5.0] * 14, shop="steady"),
        ]
    )
    actual = to_sorted_pandas(
        anomalies.stl_decomposition(create_spark_df(spark, series), ["shop"])
    )
    assert actual["shop"].tolist() == ["steady"] * 14
    assert actual["trend"].tolist() == pytest.approx([5] * 14)
