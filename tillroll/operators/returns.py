"""Return rates and delays. Returns are valued at their uncapped price and include guest returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, bround, col, datediff, lit, when

from tillroll.functions.dates import month_start, sale_date
from tillroll.functions.numbers import percent, sum_or_zero
from tillroll.operators.revenue import total_revenue


def _sum_return_value() -> Column:
    return sum_or_zero("return_value").alias("return_value")


def _with_return_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "return_rate_pct", percent(col("return_value"), col("revenue"))
    )


def monthly_return_rate(monthly: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute returned value as a percentage of revenue, for months with both sales and returns."""
    return _with_return_rate(
        monthly.join(
            returns.groupBy(month_start()).agg(_sum_return_value()), "month_start"
        )
    )


def return_kpis(monthly_rates: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean and the maximum of the monthly return rates."""
    return monthly_rates.agg(
        bround(avg("return_rate_pct"), 2).alias("avg_return_rate"),
        bround(F.max("return_rate_pct"), 2).alias("max_return_rate"),
    )


def product_return_rate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate units and value sold and returned per stock code; the return rate is null for codes with no sales."""
    sold = sales.groupBy("stock_code").agg(
        F.sum("quantity").alias("units_sold"), total_revenue()
    )
    returned = returns.groupBy("stock_code").agg(
        F.sum(F.abs("quantity")).alias("units_returned"), _sum_return_value()
    )
    return _with_return_rate(sold.join(returned, "stock_code", "full").fillna(0))


def return_delays(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Match daily returns per customer and product to the latest purchase on or before the return date.

    This is an as-of join: purchases and returns are unioned and aggregated to one row per customer, product
    and day. ``last_bought`` is null for returns with no matching purchase.
    """
    join_keys = ["customer_id", "stock_code"]
    purchase_events = sales.select(*join_keys, sale_date(), lit(True).alias("bought"))
    return_events = returns.dropna(subset=["customer_id"]).select(
        *join_keys, sale_date(), "quantity", "return_value"
    )
    daily_events = (
        purchase_events.unionByName(return_events, allowMissingColumns=True)
        .groupBy(*join_keys, "sale_date")
        .agg(
            bool_or("bought").alias("bought"),
            F.sum(F.abs("quantity")).alias("units_returned"),
            _sum_return_value(),
        )
    )
    as_of_window = Window.partitionBy(*join_keys).orderBy("sale_date")
    return (
        daily_events.withColumn(
            "last_bought",
            F.max(when(col("bought"), col("sale_date"))).over(as_of_window),
        )
        .filter(col("units_returned").isNotNull())
        .withColumn("days_since_purchase", datediff("sale_date", "last_bought"))
        .withColumnRenamed("sale_date", "return_date")
        .drop("bought")
    )
