"""Jobs that compute customer RFM (recency, frequency, monetary) features, history and lifetime value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.numbers import is_finite
from tillroll.operators import cleaning, history, lifetime, revenue, rfm
from tillroll.plans._inputs import (
    Source,
    read_customers,
    read_ledger,
    read_sale_lines,
    read_sales,
)
from tillroll.session import run_concurrently
from tillroll.sources.outputs import OutputFolder


def run_features(
    sales: DataFrame,
    out: OutputFolder,
    snapshot: datetime | None = None,
    scores: int = rfm.NUM_SCORE_BINS,
) -> dict[str, DataFrame]:
    """Write customer features, monthly features and daily revenue; abort if RFM validation fails."""
    customers = rfm.validate_rfm(rfm.build_rfm_table(sales, snapshot))
    return out.write_all(
        customer_features=lambda: rfm.customer_features(customers, scores),
        monthly_features=revenue.monthly_features(sales),
        daily_revenue=revenue.aggregate_by_day(sales).drop("line_count"),
    )


def customer_features(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    snapshot: datetime | None = None,
    scores: int = rfm.NUM_SCORE_BINS,
) -> DataFrame:
    """Compute each customer's RFM measures, their quintile scores and log transforms, and tenure."""
    sales = read_sales(spark, source, *rfm.CUSTOMER_COLUMNS)
    return run_features(sales, OutputFolder(spark, out_dir), snapshot, scores)[
        "customer_features"
    ]


def approx_rfm_scores(
    spark: SparkSession,
    source: Source,
    snapshot: datetime | None = None,
    scores: int = rfm.NUM_SCORE_BINS,
) -> DataFrame:
    """Compute RFM quintile scores using approximate quantile thresholds."""
    customers = read_customers(spark, source, snapshot)
    scored = rfm.with_scores(
        customers, rfm.compute_approx_thresholds(customers, scores)
    )
    return scored.select(
        "customer_id", *rfm.MEASURES, "r_score", "f_score", "m_score", "rfm_score"
    )


def rfm_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Report RFM ranges and rule violations for raw and cleaned data; abort on a violation in the cleaned data."""
    usable_lines = read_ledger(spark, source).filter(
        ~cleaning.is_guest() & is_finite(col("unit_price"))
    )
    clean_rfm, raw_rfm = run_concurrently(
        spark,
        lambda: rfm.validate_rfm(read_customers(spark, source)),
        lambda: rfm.build_rfm_table(
            cleaning.cap_prices_and_add_revenue(usable_lines, fence=None)
        ),
    )

    def build_report(basis: str, customers: DataFrame) -> DataFrame:
        return rfm.rfm_checks(customers).select(lit(basis).alias("basis"), "*")

    return build_report("clean", clean_rfm).unionByName(build_report("raw", raw_rfm))


def rfm_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's RFM measures as of the start of each quarter."""
    return history.quarterly_snapshots(read_sales(spark, source, *rfm.CUSTOMER_COLUMNS))


def rfm_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Return RFM score transitions over the last 90 days, with each group's spend in that period."""
    return history.score_migration(read_sales(spark, source, *rfm.CUSTOMER_COLUMNS))


def repurchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return repurchase rates after 45, 75 and 90 days of inactivity."""
    return history.repurchase_gaps(read_sale_lines(spark, source))


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return retained customers and revenue for each monthly acquisition cohort in each subsequent month."""
    return history.cohort_retention(
        read_sales(spark, source, "customer_id", "invoice_date")
    )


def winback_triggers(
    spark: SparkSession,
    source: Source,
    snapshot: datetime | None = None,
    churn_days: int = history.CHURN_DAYS,
) -> DataFrame:
    """Return customers who are due for a win-back message or past the churn threshold."""
    return history.winback_triggers(
        read_customers(spark, source, snapshot), churn_days=churn_days
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each customer's probability of being active, and their purchases and revenue over the next year."""
    histories = lifetime.build_purchase_histories(
        read_sales(spark, source, "customer_id", "invoice_date")
    )
    return lifetime.lifetime_value(histories, lifetime.fit_pareto_nbd(histories))
