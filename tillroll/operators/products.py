"""Product revenue rankings. Products are keyed by description, so stock codes that share one are merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.numbers import percent
from tillroll.operators.ordering import (
    revenue_sort_order,
    with_running_totals,
    top_by_revenue,
)
from tillroll.operators.revenue import total_revenue
from tillroll.sources.scratch import checkpoint_table

CORE_PCT = 80


def _aggregate_product_revenue(sales: DataFrame) -> tuple[DataFrame, Column]:
    """Return revenue per description and the grand total. Null descriptions count only towards the total."""
    products = checkpoint_table(sales.groupBy("description").agg(total_revenue()))
    return (
        products.filter(col("description").isNotNull()),
        products.agg(F.sum("revenue")).scalar(),
    )


def top_products(
    sales: DataFrame, count: int = 15, core_pct: float = CORE_PCT
) -> DataFrame:
    """Return the top products with their cumulative share of total revenue.

    ``pareto_cutoff`` is the rank at which that share first exceeds ``core_pct``, or the last rank + 1 if it never does.
    """
    products, grand_total = _aggregate_product_revenue(sales)
    running_revenue = F.sum("revenue").over(Window.orderBy("revenue_rank"))
    core_count = count_if(col("cum_pct") <= core_pct).over(Window.partitionBy())
    return (
        top_by_revenue(products, "description", count)
        .withColumn("cum_pct", percent(running_revenue, grand_total))
        .withColumn("pareto_cutoff", (core_count + 1).cast("int"))
    )


def product_pareto(sales: DataFrame, core_pct: float = CORE_PCT) -> DataFrame:
    """Rank all products by revenue; ``in_core`` is true through the first whose ``cum_pct`` exceeds ``core_pct``."""
    products, grand_total = _aggregate_product_revenue(sales)
    ranked = with_running_totals(
        products,
        revenue_sort_order("description"),
        {"products": lit(1), "revenue": col("revenue")},
    )
    previous_cum_pct = percent(col("revenue_so_far") - col("revenue"), grand_total)
    return ranked.select(
        "description",
        col("products_so_far").alias("revenue_rank"),
        "revenue",
        percent(col("revenue_so_far"), grand_total).alias("cum_pct"),
        (F.round(previous_cum_pct, 9) <= core_pct).alias("in_core"),
    )
