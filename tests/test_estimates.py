"""Tests that sketch-based jobs match exact results within their documented error bounds."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from tests.support import run_duckdb_query, expected, to_sorted_pandas
from tillroll.plans import cleaning, comparisons, customers, exploration, loading


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_count_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def is_within_rank_tolerance(
    estimate: float, values, level: float, tolerance: float
) -> bool:
    sorted_values = sorted(values)
    target_rank = level * len(values)
    min_rank = max(math.floor(target_rank - tolerance), 1)
    max_rank = min(math.ceil(target_rank + tolerance), len(values))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_monthly_quality(spark, data_dir):
    ledger = run_duckdb_query(data_dir, "SELECT * FROM invoice_lines").to_pandas(
        integer_object_nulls=True
    )
    lines_by_month = ledger.groupby(
        ledger["invoice_date"].dt.date.map(lambda day: day.replace(day=1))
    )
    report = to_sorted_pandas(loading.approx_quality_report(spark, data_dir))
    assert len(report) == lines_by_month.ngroups * 8
    for row in report.itertuples():
        values = lines_by_month.get_group(row.month_start)[row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert is_within_count_tolerance(row.distinct_estimate, values.nunique())


def test_price_fence(spark, data_dir):
    prices = expected(data_dir, "sale_lines")["unit_price"]
    row = cleaning.approx_price_fence(spark, data_dir).first()
    assert is_within_rank_tolerance(row.q1, prices, 0.25, 0.001 * len(prices) + 2)
    assert is_within_rank_tolerance(row.q3, prices, 0.75, 0.001 * len(prices) + 2)
    assert row.fence == round(row.q3 + 5 * (row.q3 - row.q1), 6)
    assert (row.line_count, row.lines_capped) == (
        len(prices),
        (prices > row.fence).sum(),
    )


def test_active_customers(spark, data_dir):
    sales = expected(data_dir, "clean_sales")
    customers_by_date = (
        sales.groupby(sales["invoice_date"].dt.date)["customer_id"].agg(list).to_dict()
    )
    report = to_sorted_pandas(
        exploration.approx_active_customers(spark, data_dir), "sale_date"
    )
    assert report["sale_date"].tolist() == list(
        pd.date_range(min(customers_by_date), max(customers_by_date)).date
    )
    for row in report.itertuples():
        window = [
            customers_by_date.get(row.sale_date - timedelta(days=lag), [])
            for lag in range(90)
        ]
        assert row.line_count == len(window[0])
        assert is_within_count_tolerance(row.active_day, len(set(window[0])))
        assert is_within_count_tolerance(row.active_90_days, len(set().union(*window)))


def test_basket_quantiles(spark, data_dir):
    baskets = expected(data_dir, "clean_sales").groupby(
        ["invoice_no", "country"], as_index=False
    )
    baskets = baskets.agg(
        value=("line_revenue", "sum"), opened=("invoice_date", "min")
    ).round({"value": 4})
    groups = baskets.groupby(
        ["country", baskets["opened"].dt.date.map(lambda day: day.replace(day=1))]
    )["value"]
    report = to_sorted_pandas(comparisons.approx_basket_quantiles(spark, data_dir))
    assert len(report) == groups.ngroups
    for row in report.itertuples():
        values = groups.get_group((row.country, row.month_start))
        assert row.baskets == len(values)
        for estimate, level in zip(
            (row.p25, row.p50, row.p75, row.p99), (0.25, 0.5, 0.75, 0.99)
        ):
            assert is_within_rank_tolerance(
                estimate, values, level, 0.005 * len(values) + 1
            )


def test_rfm_scores(spark, data_dir):
    exact_scores = expected(data_dir, "customer_features")
    approx_scores = to_sorted_pandas(customers.approx_rfm_scores(spark, data_dir))
    assert approx_scores.groupby("recency")["r_score"].nunique().max() == 1
    for metric, prefix, ascending in (
        ("recency", "r", False),
        ("frequency", "f", True),
        ("monetary", "m", True),
    ):
        sorted_scores = approx_scores.sort_values(
            [metric, "customer_id"], ascending=ascending
        )[f"{prefix}_score"]
        assert sorted_scores.is_monotonic_increasing
        for boundary in range(1, 6):
            rank_error = (sorted_scores <= boundary).sum() - (
                exact_scores[f"{prefix}_score"] <= boundary
            ).sum()
            assert abs(rank_error) <= 0.005 * len(exact_scores) + 1
