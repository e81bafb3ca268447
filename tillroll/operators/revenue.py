"""Revenue over time and by market.

Unpartitioned windows are intentional here: their input has only one row per month or year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    lag,
    max_by,
    quarter,
    struct,
    when,
    year,
)

from tillroll.functions.dates import month_start, sale_date, season_flags
from tillroll.functions.numbers import round_money, percent, sum_or_zero
from tillroll.operators.ordering import top_by_revenue

HOME_MARKET = "United Kingdom"


def total_revenue() -> Column:
    """Return the sum of ``line_revenue``, aliased as ``revenue``."""
    return F.sum("line_revenue").alias("revenue")


def aggregate_by_day(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``revenue`` and ``line_count`` by key and day; days without sales are omitted."""
    return sales.groupBy(*keys, sale_date()).agg(
        total_revenue(), F.count("*").alias("line_count")
    )


def aggregate_by_month(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``revenue`` by key and month; months without sales are omitted."""
    return sales.groupBy(*keys, month_start()).agg(total_revenue())


def with_rolling_mean(
    monthly: DataFrame, months: int = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the rolling mean revenue over the last ``months`` rows; missing months are skipped, not zero-filled."""
    trailing_window = (
        Window.partitionBy(*keys).orderBy("month_start").rowsBetween(1 - months, 0)
    )
    return monthly.withColumn("rolling_mean", avg("revenue").over(trailing_window))


def yearly_growth(monthly: DataFrame) -> DataFrame:
    """Compute yearly revenue, growth over the previous year with sales, and the Q4 revenue share."""
    revenue = col("revenue")
    yearly = monthly.groupBy(year("month_start").alias("sale_year")).agg(
        F.sum(revenue).alias("revenue"),
        F.count("*").cast("int").alias("selling_months"),
        sum_or_zero(when(quarter("month_start") == 4, revenue)).alias("q4_revenue"),
    )
    previous_revenue = lag(revenue).over(Window.orderBy("sale_year"))
    return yearly.select(
        "sale_year",
        "revenue",
        "selling_months",
        bround(percent(revenue - previous_revenue, previous_revenue), 1).alias(
            "growth_pct"
        ),
        percent(col("q4_revenue"), revenue).alias("q4_pct"),
    )


def revenue_kpis(monthly: DataFrame) -> DataFrame:
    """Return one row with total and mean monthly revenue, the peak month (earliest on ties) and latest YoY growth."""
    peak = F.min(
        struct((-round_money("revenue")).alias("shortfall"), "month_start", "revenue")
    )
    latest_growth = (
        yearly_growth(monthly).agg(max_by("growth_pct", "sale_year")).scalar()
    )
    return monthly.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        avg("revenue").alias("avg_monthly_revenue"),
        peak["month_start"].alias("peak_month"),
        peak["revenue"].alias("peak_revenue"),
    ).withColumn("yoy_growth_pct", latest_growth)


def monthly_features(sales: DataFrame) -> DataFrame:
    """Build monthly forecasting features: revenue, invoice and customer counts, averages and season flags."""
    purchases = sales.groupBy(month_start(), "invoice_no", "customer_id").agg(
        total_revenue(), F.count("*").alias("lines")
    )
    # Two distinct counts in one aggregate would triple its input rows, so deduplicate each key separately and union.
    combined = purchases.drop("invoice_no", "customer_id")
    for key in ("invoice_no", "customer_id"):
        combined = combined.unionByName(
            sales.select(month_start(), key).distinct(), allowMissingColumns=True
        )
    revenue = F.sum("revenue")
    invoice_count = F.count("invoice_no")
    monthly = combined.groupBy("month_start").agg(
        revenue.alias("revenue"),
        invoice_count.alias("invoices"),
        F.count("customer_id").alias("active_customers"),
        (revenue / F.sum("lines")).alias("avg_line_revenue"),
        (revenue / invoice_count).alias("avg_order_value"),
    )
    return monthly.select("*", *season_flags("month_start"))


def guest_share_by_month(aggregated_sales: DataFrame) -> DataFrame:
    """Compare guest and total line counts and revenue, given sales pre-aggregated by ``month_start``."""
    is_guest = col("is_guest") == 1
    guest_lines = F.sum(col("is_guest") * col("lines"))
    return aggregated_sales.groupBy("month_start").agg(
        F.sum("lines").alias("line_count"),
        guest_lines.alias("guest_lines"),
        percent(guest_lines, F.sum("lines")).alias("guest_pct"),
        total_revenue(),
        sum_or_zero(when(is_guest, col("line_revenue"))).alias("guest_revenue"),
    )


def top_countries(
    sales: DataFrame, count: int = 10, home_market: str = HOME_MARKET
) -> DataFrame:
    """Return the top countries by revenue, flagging the home market."""
    country_revenue = (
        sales.filter(col("country").isNotNull()).groupBy("country").agg(total_revenue())
    )
    return top_by_revenue(country_revenue, "country", count).withColumn(
        "is_home", col("country") == home_market
    )
