"""Customer purchase activity by weekday, hour and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    sequence,
    when,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.dates import calendar_parts, sale_date, weekday_name, weekday_no
from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.sketches import distinct_sketch
from tillroll.operators.revenue import total_revenue
from tillroll.sources.scratch import checkpoint_table


def activity_heatmap(sales: DataFrame) -> DataFrame:
    """Count line items per weekday and trading hour: 0 if the hour has no sales, null if the weekday has none."""
    weekday_aggs = [
        build_struct(weekday_no=day, lines=count_if(weekday_no("invoice_date") == day))
        for day in range(1, 8)
    ]
    hourly_counts = aggregate_to_rows(
        sales.groupBy(hour("invoice_date").alias("hour_of_day")), weekday_aggs
    )
    has_sales = F.sum("lines").over(Window.partitionBy("weekday_no")) > 0
    line_count = when(has_sales, col("lines")).alias("line_count")
    return hourly_counts.select(
        "weekday_no", weekday_name(col("weekday_no")), "hour_of_day", line_count
    )


def activity_matrix(heatmap: DataFrame) -> DataFrame:
    """Pivot a stored heatmap to one row per weekday and one column per trading hour, such as ``h09``."""
    return (
        heatmap.withColumn("hour", format_string("h%02d", "hour_of_day"))
        .groupBy("weekday_no", "weekday_name")
        .pivot("hour")
        .sum("line_count")
        .orderBy("weekday_no")
    )


def hourly_sales(aggregated_sales: DataFrame) -> DataFrame:
    """Return revenue, line count and calendar attributes per date and hour from sales aggregated by ``hour_start``."""
    sales_by_hour = aggregated_sales.groupBy(
        sale_date("hour_start"), hour("hour_start").alias("hour_of_day")
    )
    return sales_by_hour.agg(
        total_revenue(), F.sum("lines").alias("line_count")
    ).select("*", *calendar_parts("sale_date"))


def active_customers(sales: DataFrame, window_days: int = 90) -> DataFrame:
    """Return each day's line count and approximate distinct customers for that day and its trailing window.

    Sales are aggregated into one HyperLogLog sketch per day, which is merged into every window containing that day.
    """
    daily_sketches = checkpoint_table(
        sales.groupBy(sale_date()).agg(
            count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers")
        )
    )
    date_range = daily_sketches.agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    date_spine = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("step")
    ).select(date_add("first", "step").alias("sale_date"))
    is_current_day = col("age") == 0
    rolling_metrics = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("sale_date", "age").alias("sale_date"))
        .agg(
            sum_or_zero(when(is_current_day, col("lines"))).alias("line_count"),
            sum_or_zero(when(is_current_day, hll_sketch_estimate("buyers"))).alias(
                "active_day"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(
                f"active_{window_days}_days"
            ),
        )
    )
    return date_spine.join(rolling_metrics, "sale_date", "left").fillna(0)
