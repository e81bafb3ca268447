"""End-to-end analysis pipeline, from raw invoice lines to the management report."""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tillroll.operators.anomalies import FENCE_MULTIPLIER
from tillroll.operators.churn import DEFAULT_BOOSTING_PARAMS, Boosting
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.segments import CANDIDATE_KS
from tillroll.plans._inputs import Source, as_shop, read_ledger
from tillroll.plans.anomalies import run_anomalies
from tillroll.plans.churn import run_churn
from tillroll.plans.cleaning import run_cleaning
from tillroll.plans.comparisons import run_market_test
from tillroll.plans.customers import run_features
from tillroll.plans.exploration import run_exploration
from tillroll.plans.forecasting import run_forecast
from tillroll.plans.report import write_report
from tillroll.plans.segmentation import run_segmentation
from tillroll.session import run_concurrently
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.tables import join_single_row_tables


def _build_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row of metrics from the saved stage outputs; a metric is null if its stage had insufficient data."""
    future_forecast = tables["revenue_forecast"].filter(col("phase") == "future")
    error_cols = [
        col(name).alias(f"forecast_{name}") for name in ("rmse", "mae", "mape")
    ]
    anomaly_flag = col("anomaly_type").isNotNull().cast("long")
    return join_single_row_tables(
        tables["sales_overview"].drop(
            "peak_revenue", "median_basket_qty", "max_return_rate"
        ),
        tables["home_market_test"].select(
            "home_median", "other_median", "p_value", "significant"
        ),
        tables["customer_features"].agg(count("*").alias("customers")),
        tables["k_selection"].filter("chosen").select(col("k").alias("chosen_k")),
        tables["forecast_accuracy"].select(*error_cols),
        future_forecast.agg(F.sum("forecast").alias("next_quarter_revenue")),
        tables["cross_validation"].agg(F.max("auc_mean").alias("cv_auc_mean")),
        tables["test_auc"].select(col("auc").alias("test_auc")),
        tables["feature_importance"].agg(
            min_by("feature", "importance_rank").alias("top_churn_feature")
        ),
        tables["revenue_anomalies"].agg(F.sum(anomaly_flag).alias("anomalous_days")),
    )


def run_analysis(
    ledger: DataFrame,
    out: OutputFolder,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    ks: Sequence[int] = CANDIDATE_KS,
    anomaly_multiplier: float = FENCE_MULTIPLIER,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean ``ledger`` once, run every stage with its own output folder, and write the report.

    Cleaning and customer validation run first, since either can abort the run. The remaining stages are
    independent and run concurrently.
    """
    cleaning_tables = run_cleaning(ledger, out.child("cleaning"), rules)
    sales = cleaning_tables["clean_sales"]
    feature_tables = run_features(sales, out.child("features"))
    customers = feature_tables["customer_features"]
    stage_outputs = run_concurrently(
        out.spark,
        lambda: run_churn(customers, out.child("churn"), boosting),
        lambda: run_segmentation(customers, out.child("segmentation"), ks),
        lambda: run_exploration(
            sales, cleaning_tables["returns"], out.child("exploration")
        ),
        lambda: run_forecast(feature_tables["monthly_features"], out.child("forecast")),
        lambda: run_anomalies(
            feature_tables["daily_revenue"], out.child("anomalies"), anomaly_multiplier
        ),
        lambda: run_market_test(sales, out.child("market_test")),
    )
    tables = ChainMap(cleaning_tables, feature_tables, *stage_outputs)
    headline = out.write("headline", _build_headline_metrics(tables))
    write_report(headline, tables, out)
    return headline


def executive_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    ks: Sequence[int] = CANDIDATE_KS,
    anomaly_multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Run the full pipeline, save all tables, models and the report, and return the headline metrics row.

    The pipeline includes the cleaning stage, so it always reads the raw ledger.
    """
    ledger = read_ledger(spark, source)
    out = OutputFolder(spark, out_dir)
    return run_analysis(
        ledger, out, boosting, ks, anomaly_multiplier, as_shop(source).rules
    )
