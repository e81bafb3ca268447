"""Segment reporting operators. Each takes customers with their RFM measures and a ``segment`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    row_number,
    try_divide,
)

from tillroll.functions.numbers import percent
from tillroll.operators.history import CHURN_DAYS
from tillroll.operators.ordering import revenue_sort_order
from tillroll.operators.revenue import total_revenue
from tillroll.operators.rfm import MEASURES
from tillroll.sources.scratch import checkpoint_table

BUBBLE_AREA_PER_INVOICE = 8


def _over_all_segments(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def segment_summary(segmented: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each segment's customer count, revenue, share of both and churn rate, by descending revenue."""
    totals = segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("monetary").alias("revenue"),
        avg((col("recency") > churn_days).cast("int")).alias("churn_rate"),
    )
    return totals.select(
        "segment",
        "customers",
        "revenue",
        percent(col("customers"), _over_all_segments(F.sum("customers"))).alias(
            "customer_pct"
        ),
        percent(col("revenue"), _over_all_segments(F.sum("revenue"))).alias(
            "revenue_pct"
        ),
        "churn_rate",
    ).orderBy(*revenue_sort_order("segment"))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's mean RFM measures, min-max scaled from the worst customer (0) to the best (1)."""
    segment_stats = segmented.groupBy("segment").agg(
        *[
            agg_func(measure).alias(f"{prefix}_{measure}")
            for measure in MEASURES
            for prefix, agg_func in (("low", F.min), ("mean", avg), ("high", F.max))
        ]
    )

    def scale_mean(measure: str) -> Column:
        low = _over_all_segments(F.min(f"low_{measure}"))
        high = _over_all_segments(F.max(f"high_{measure}"))
        mean = least(greatest(f"mean_{measure}", f"low_{measure}"), f"high_{measure}")
        return try_divide(mean - low, high - low)

    return segment_stats.select(
        "segment",
        (1 - scale_mean("recency")).alias("recency_level"),
        scale_mean("frequency").alias("frequency_level"),
        scale_mean("monetary").alias("monetary_level"),
    )


def segment_scatter(segmented: DataFrame) -> DataFrame:
    """Return scatter plot data: recency and spend per customer, with bubble size proportional to frequency."""
    bubble_size = (BUBBLE_AREA_PER_INVOICE * col("frequency")).alias("bubble_size")
    return segmented.select(
        "customer_id", "segment", "recency", "monetary", bubble_size
    )


def segment_actions(segmented: DataFrame, playbook: DataFrame) -> DataFrame:
    """Join each customer to the playbook action for their segment; unmatched segments get nulls."""
    return segmented.join(playbook, "segment", "left").select(
        "customer_id", "segment", *MEASURES, "next_action", "channel"
    )


def segment_top_products(
    sales: DataFrame, segmented: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return each segment's top products by revenue; ``lift`` is the segment share over the overall share."""
    # Pre-aggregate so that even the largest account contributes only one row per product to the join.
    customer_product_revenue = sales.groupBy("customer_id", "stock_code").agg(
        total_revenue()
    )
    segment_products = checkpoint_table(
        customer_product_revenue.join(
            segmented.select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", "stock_code")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("buyers"))
    )
    # Spark applies the row_number limit in each task before the shuffle, avoiding a full sort of any segment.
    rank = row_number().over(
        Window.partitionBy("segment").orderBy(*revenue_sort_order("stock_code"))
    )
    top_products = segment_products.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= top_n
    )
    segment_totals = segment_products.groupBy("segment").agg(
        F.sum("revenue").alias("segment_revenue")
    )
    segment_totals = segment_totals.withColumn(
        "all_revenue", _over_all_segments(F.sum("segment_revenue"))
    )
    product_totals = segment_products.groupBy("stock_code").agg(
        F.sum("revenue").alias("code_revenue")
    )
    share = percent(col("revenue"), col("segment_revenue"))
    lift = share / percent(col("code_revenue"), col("all_revenue"))
    return (
        top_products.join(segment_totals, "segment")
        .join(product_totals, "stock_code")
        .withColumns({"share_pct": share, "lift": lift})
        .select(
            "segment",
            "revenue_rank",
            "stock_code",
            "revenue",
            "buyers",
            "share_pct",
            "lift",
        )
    )
