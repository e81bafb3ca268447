"""Decompose gap-free daily revenue into trend, weekly seasonality and residual, and flag anomalous days.

Each series has one row per day, so its windows and exact percentiles are bounded by the date range. All steps
partition only by the series keys and share one shuffle.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile,
    row_number,
    weekday,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions import stl
from tillroll.functions.numbers import FLOAT_TOLERANCE, snap_to_zero

# Anomaly labels, and the distance of the outlier fences from the quartiles in interquartile ranges (IQR).
HIGH_SPIKE, LOW_DROP = "High Spike", "Low Drop"
FENCE_MULTIPLIER = 2.5

WEEK = 7
DAILY_STL_SETTINGS = stl.StlSettings()


def weekly_decomposition(daily_revenue: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose revenue using a centred 7-day moving average and weekday medians.

    The trend is null for the first and last three days of each series.
    """
    series_window = Window.partitionBy(*keys)
    trend_window = series_window.orderBy("sale_date").rowsBetween(
        -(WEEK // 2), WEEK // 2
    )
    weekday_window = Window.partitionBy(*keys, weekday("sale_date"))
    revenue = col("revenue")
    trend = col("trend")
    weekday_median = col("usual")
    seasonal = col("seasonal")
    # The first week contains each weekday's median exactly once.
    mean_of_medians = avg(when(col("day_no") <= WEEK, weekday_median)).over(
        series_window
    )
    return (
        daily_revenue.withColumns(
            {
                "trend": when(
                    count("*").over(trend_window) == WEEK,
                    F.sum(revenue).over(trend_window) / WEEK,
                ),
                "day_no": row_number().over(series_window.orderBy("sale_date")),
            }
        )
        .withColumn("usual", percentile(revenue - trend, 0.5).over(weekday_window))
        .withColumn("seasonal", weekday_median - mean_of_medians)
        .select(
            *keys,
            "sale_date",
            revenue,
            snap_to_zero(trend).alias("trend"),
            snap_to_zero(seasonal).alias("seasonal"),
            snap_to_zero(revenue - trend - seasonal).alias("residual"),
        )
    )


def stl_decomposition(
    daily_revenue: DataFrame,
    keys: Sequence[str] = (),
    settings: stl.StlSettings = DAILY_STL_SETTINGS,
) -> DataFrame:
    """Decompose each series in parallel using robust STL, dropping series shorter than two periods."""
    series = daily_revenue.select(*keys, "sale_date", "revenue")

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        trend, seasonal = stl.decompose(pdf["revenue"].to_numpy(), settings)
        return pdf.assign(trend=trend, seasonal=seasonal)

    schema = StructType(
        [*series.schema, *StructType.fromDDL("trend double, seasonal double")]
    )
    return (
        series.withColumn("days", count("*").over(Window.partitionBy(*keys)))
        .where(col("days") >= 2 * settings.period)
        .drop("days")
        .groupBy(*keys)
        .applyInPandas(decompose, schema)
        .withColumn("residual", col("revenue") - col("trend") - col("seasonal"))
    )


def with_fences(
    decomposed: DataFrame,
    keys: Sequence[str] = (),
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Add each series' residual quartiles ``q1`` and ``q3``, and its ``lower_fence`` and ``upper_fence``."""
    quartiles = percentile("residual", [0.25, 0.75]).over(Window.partitionBy(*keys))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    fences = {
        "q1": q1,
        "q3": q3,
        "lower_fence": q1 - multiplier * (q3 - q1),
        "upper_fence": q3 + multiplier * (q3 - q1),
    }
    return (
        decomposed.withColumn("quartiles", quartiles)
        .withColumns(fences)
        .drop("quartiles")
    )


def anomaly_type(margin: float = FLOAT_TOLERANCE) -> Column:
    """Return the anomaly label if ``residual`` is more than ``margin`` outside the fences, otherwise null."""
    residual = col("residual")
    is_outlier = (residual < col("lower_fence") - margin) | (
        residual > col("upper_fence") + margin
    )
    return when(is_outlier, when(residual > 0, HIGH_SPIKE).otherwise(LOW_DROP)).alias(
        "anomaly_type"
    )


def residual_fences(series_with_fences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``with_fences`` output to one row per series with its quartiles, fences and anomaly counts."""
    return (
        series_with_fences.where(col("residual").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("residual_days"),
            *[
                snap_to_zero(F.max(name)).alias(name)
                for name in ("q1", "q3", "lower_fence", "upper_fence")
            ],
            count_if(anomaly_type() == HIGH_SPIKE).alias("high_spikes"),
            count_if(anomaly_type() == LOW_DROP).alias("low_drops"),
        )
    )


def anomalous_days(series_with_fences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the anomalous days in ``with_fences`` output. Series with zero IQR are skipped as too sparse."""
    return (
        series_with_fences.where(col("q3") - col("q1") >= FLOAT_TOLERANCE)
        .select(*keys, "sale_date", "revenue", "residual", anomaly_type())
        .where(col("anomaly_type").isNotNull())
    )
