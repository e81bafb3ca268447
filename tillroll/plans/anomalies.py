"""Anomaly detection jobs for daily revenue: overall, per country and per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.operators import anomalies, series
from tillroll.operators.anomalies import FENCE_MULTIPLIER
from tillroll.plans._inputs import Source, read_daily_revenue
from tillroll.sources.outputs import OutputFolder

_COUNTRY, _PRODUCT = ("country",), ("stock_code",)


def run_anomalies(
    daily: DataFrame, out: OutputFolder, anomaly_multiplier: float = FENCE_MULTIPLIER
) -> dict[str, DataFrame]:
    """Write the STL decomposition of total daily revenue, the anomalous days and their count."""
    decomposed = anomalies.stl_decomposition(series.fill_missing_days(daily))
    days_with_fences = anomalies.with_fences(decomposed, (), anomaly_multiplier).drop(
        "q1", "q3"
    )
    labelled_days = out.write(
        "revenue_anomalies",
        days_with_fences.select("*", anomalies.anomaly_type(margin=0.0)),
    )
    anomalous_days = labelled_days.filter(col("anomaly_type").isNotNull())
    reports = out.write_all(
        anomalous_days=anomalous_days.select(
            "sale_date", "revenue", "residual", "anomaly_type"
        ),
        anomaly_count=anomalous_days.agg(count("*").alias("anomalous_days")),
    )
    return {"revenue_anomalies": labelled_days, **reports}


def revenue_anomalies(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    anomaly_multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Decompose total daily revenue into trend, weekly seasonality and residual, and flag anomalous days."""
    daily = read_daily_revenue(spark, source)
    return run_anomalies(daily, OutputFolder(spark, out_dir), anomaly_multiplier)[
        "revenue_anomalies"
    ]


def country_daily_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return a gap-filled daily revenue series per country."""
    return series.fill_missing_days(
        read_daily_revenue(spark, source, *_COUNTRY).dropna(subset=_COUNTRY), _COUNTRY
    )


def weekly_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each country's daily revenue into a rolling trend, weekly seasonality and residual."""
    return anomalies.weekly_decomposition(country_daily_series(spark, source), _COUNTRY)


def residual_fences(
    spark: SparkSession, source: Source, anomaly_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return each country's residual outlier fences and the number of days outside them."""
    days_with_fences = anomalies.with_fences(
        weekly_decomposition(spark, source), _COUNTRY, anomaly_multiplier
    )
    return anomalies.residual_fences(days_with_fences, _COUNTRY)


def country_stl_anomalies(
    spark: SparkSession, source: Source, anomaly_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Decompose each country's daily revenue with robust STL and flag anomalous days."""
    decomposed = anomalies.stl_decomposition(
        country_daily_series(spark, source), _COUNTRY
    )
    days_with_fences = anomalies.with_fences(decomposed, _COUNTRY, anomaly_multiplier)
    return days_with_fences.select(*decomposed.columns, anomalies.anomaly_type())


def product_anomalies(
    spark: SparkSession, source: Source, anomaly_multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Return the days with anomalously high or low revenue for every product."""
    daily = read_daily_revenue(spark, source, *_PRODUCT)
    decomposed = anomalies.weekly_decomposition(
        series.fill_missing_days(daily, _PRODUCT), _PRODUCT
    )
    return anomalies.anomalous_days(
        anomalies.with_fences(decomposed, _PRODUCT, anomaly_multiplier), _PRODUCT
    )
