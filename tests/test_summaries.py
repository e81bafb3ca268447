"""Edge-case tests for sales summaries, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime

from pyspark.sql.functions import lit

from tests.support import Line, ledger
from tillroll.functions.numbers import round_money
from tillroll.operators import activity, baskets, cleaning, products, returns, revenue


def create_sales_df(spark, lines):
    return cleaning.cap_prices_and_add_revenue(ledger(spark, lines), fence=None)


def create_monthly_revenue_df(spark, revenue_by_month: dict):
    lines = [
        Line(invoice_date=datetime(*month, 9), unit_price=price)
        for month, price in revenue_by_month.items()
    ]
    return revenue.aggregate_by_month(create_sales_df(spark, lines))


def test_rolling_mean_skips_months_without_sales(spark):
    monthly_df = create_monthly_revenue_df(
        spark, {(2024, 1): 10.0, (2024, 2): 20.0, (2024, 5): 60.0}
    )
    assert [
        row.rolling_mean
        for row in sorted(revenue.with_rolling_mean(monthly_df).collect())
    ] == [10, 15, 30]


def test_peak_ties_resolve_to_earliest_month_and_growth_spans_missing_years(spark):
    kpis = revenue.revenue_kpis(
        create_monthly_revenue_df(
            spark, {(2020, 3): 40.0, (2023, 1): 40.0, (2023, 2): 10.0}
        )
    ).first()
    assert (kpis.peak_month, kpis.yoy_growth_pct, kpis.total_revenue) == (
        date(2020, 3, 1),
        25.0,
        90.0,
    )


def test_null_descriptions_count_toward_total_but_are_not_ranked(spark):
    prices = {"b": 40.0, "a": 40.0, "c": 6.0, "d": 4.0, None: 10.0}
    sales_df = create_sales_df(
        spark,
        [Line(description=name, unit_price=price) for name, price in prices.items()],
    )
    assert sorted(products.top_products(sales_df, count=2).collect()) == [
        (1, "a", 40, 40, 3),
        (2, "b", 40, 80, 3),
    ]
    in_core_by_product = {
        row.description: row.in_core
        for row in products.product_pareto(sales_df).collect()
    }
    assert in_core_by_product == {"a": True, "b": True, "c": True, "d": False}


def test_constant_metric_has_one_bin_and_max_value_falls_in_last_bin(spark):
    sales_df = create_sales_df(
        spark, [Line(str(i), unit_price=float(i)) for i in (1, 2, 3)]
    )
    histogram_df = baskets.basket_histogram(
        baskets.invoice_totals(sales_df), bins=2, clip=1.0
    )
    assert sorted(histogram_df.collect()) == [
        ("revenue", 1, 1.0, 2.0, 1),
        ("revenue", 2, 2.0, 3.0, 2),
        ("total_quantity", 1, 1.0, 1.0, 3),
        ("unique_skus", 1, 1.0, 1.0, 3),
    ]


def test_hours_without_sales_are_zero_and_days_without_sales_are_null(spark):
    timestamps = [
        datetime(2024, 1, 1, 9),
        datetime(2024, 1, 1, 9, 30),
        datetime(2024, 1, 7, 18),
    ]
    heatmap_df = activity.activity_heatmap(
        ledger(spark, [Line(invoice_date=ts) for ts in timestamps])
    )
    matrix_df = activity.activity_matrix(heatmap_df)
    counts_by_weekday = {
        row.weekday_name: (row.h09, row.h18) for row in matrix_df.collect()
    }
    assert (
        counts_by_weekday["Monday"],
        counts_by_weekday["Tuesday"],
        counts_by_weekday["Sunday"],
    ) == ((2, 0), (None, None), (0, 1))


def test_monthly_return_rate_requires_both_sales_and_returns(spark):
    credit_notes = [
        Line("C1", quantity=-3),
        Line("C2", invoice_date=datetime(2024, 2, 1)),
    ]
    sales_df = create_sales_df(spark, [Line(), Line(invoice_date=datetime(2024, 3, 1))])
    rates_df = returns.monthly_return_rate(
        revenue.aggregate_by_month(sales_df),
        cleaning.return_lines(ledger(spark, credit_notes)),
    )
    assert rates_df.collect() == [(date(2024, 1, 1), 2.0, 6.0, 300.0)]


def test_round_money_is_robust_to_floating_point_error(spark):
    midpoint = 258.27365
    amounts = [
        math.nextafter(midpoint, 0),
        midpoint,
        -math.nextafter(midpoint, 0),
        258.273649,
        0.1 + 0.2,
        123456789012.34,
    ]
    rounded = (
        spark.range(1).select(*[round_money(lit(amount)) for amount in amounts]).first()
    )
    assert rounded == (258.2737, 258.2737, -258.2737, 258.2736, 0.3, 123456789012.34)
