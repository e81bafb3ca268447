"""Jobs that aggregate sales by time, product, market and basket, and compare returns with sales."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import hour_start
from tillroll.operators import activity, baskets, products, returns, revenue
from tillroll.plans._inputs import (
    Source,
    read_daily_revenue,
    read_monthly_revenue,
    read_returns,
    read_sale_lines,
    read_sales,
    read_aggregated_sales,
)
from tillroll.session import run_concurrently
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import checkpoint_table
from tillroll.sources.tables import join_single_row_tables


def run_exploration(
    sales: DataFrame, return_lines: DataFrame, out: OutputFolder
) -> dict[str, DataFrame]:
    """Write the sales summary tables and ``sales_overview``, a single row of their headline metrics."""

    def write_basket_summaries() -> dict[str, DataFrame]:
        basket_totals = checkpoint_table(
            baskets.invoice_totals(sales).drop("invoice_no")
        )
        return out.write_all(
            basket_histogram=lambda: baskets.basket_histogram(basket_totals),
            basket_stats=lambda: baskets.basket_stats(basket_totals),
        )

    def write_sales_summaries() -> dict[str, DataFrame]:
        monthly_sales = checkpoint_table(revenue.aggregate_by_month(sales))
        return out.write_all(
            monthly_revenue=revenue.with_rolling_mean(monthly_sales),
            monthly_return_rate=returns.monthly_return_rate(
                monthly_sales, return_lines
            ),
            top_products=lambda: products.top_products(sales),
            top_countries=revenue.top_countries(sales),
            activity_heatmap=activity.activity_heatmap(sales),
        )

    tables = ChainMap(
        *run_concurrently(out.spark, write_basket_summaries, write_sales_summaries)
    )
    overview = join_single_row_tables(
        revenue.revenue_kpis(tables["monthly_revenue"]),
        tables["basket_stats"],
        returns.return_kpis(tables["monthly_return_rate"]),
    )
    return {**tables, "sales_overview": out.write("sales_overview", overview)}


def sales_overview(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the sales summaries and return the headline revenue, basket and return metrics."""
    sales = read_sales(
        spark, source, *baskets.BASKET_COLUMNS, "description", "invoice_date", "country"
    )
    tables = run_exploration(
        sales, read_returns(spark, source), OutputFolder(spark, out_dir)
    )
    return tables["sales_overview"]


def hourly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and line counts per trading hour, with calendar attributes for dashboard filtering."""
    return activity.hourly_sales(read_aggregated_sales(spark, source, hour_start()))


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue for each day with sales."""
    return read_daily_revenue(spark, source).drop("line_count")


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with a three-month rolling mean."""
    return revenue.with_rolling_mean(read_monthly_revenue(spark, source))


def yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return annual revenue, year-over-year growth and the Q4 revenue share."""
    return revenue.yearly_growth(read_monthly_revenue(spark, source))


def monthly_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, invoice and active customer counts, mean values and season flags per month."""
    return revenue.monthly_features(
        read_sales(spark, source, "invoice_date", "invoice_no", "customer_id")
    )


def top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 15 best-selling products with their cumulative share of total revenue."""
    return products.top_products(
        read_aggregated_sales(spark, source, "stock_code", "description")
    )


def product_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products by revenue and flag those that together account for 80% of it."""
    return products.product_pareto(
        read_aggregated_sales(spark, source, "stock_code", "description")
    )


def top_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten countries by revenue."""
    return revenue.top_countries(read_aggregated_sales(spark, source, "country"))


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value, units and distinct product count of each basket."""
    return baskets.invoice_totals(read_sales(spark, source, *baskets.BASKET_COLUMNS))


def basket_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return histograms of basket value, units and distinct product count, with outliers clipped."""
    return baskets.basket_histogram(
        checkpoint_table(invoice_totals(spark, source).drop("invoice_no"))
    )


def activity_heatmap(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write and return sales line counts by weekday and hour; also write them pivoted to one column per hour."""
    out = OutputFolder(spark, out_dir)
    sale_lines = read_sale_lines(spark, source, distinct=True)
    heatmap = out.write("activity_heatmap", activity.activity_heatmap(sale_lines))
    out.write("activity_matrix", activity.activity_matrix(heatmap))
    return heatmap


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate distinct customer counts for each day and its trailing 90-day window."""
    return activity.active_customers(read_sale_lines(spark, source, distinct=True))


def monthly_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly value of returns as a percentage of sales."""
    return returns.monthly_return_rate(
        read_monthly_revenue(spark, source), read_returns(spark, source)
    )


def product_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the return rate per stock code; a high rate suggests a product quality problem."""
    sales = read_aggregated_sales(spark, source, "stock_code")
    return returns.product_return_rate(sales, read_returns(spark, source))


def return_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the delay between purchase and return, and report returns with no matching purchase."""
    purchases = read_sale_lines(spark, source)
    return returns.return_delays(purchases, read_returns(spark, source))
