"""Point-in-time customer metrics and subsequent purchase behaviour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.dates import days, months_apart, sale_date, full_days_between
from tillroll.functions.numbers import round_money, percent, sum_or_zero
from tillroll.operators import revenue, rfm, series
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint_table

# Inactivity thresholds in days: the two win-back reminders, and the limit beyond which a customer has churned.
FIRST_REMINDER_DAYS = 45
SECOND_REMINDER_DAYS = 75
CHURN_DAYS = 90


def _aggregate_around_cutoff(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Compute each customer's metrics as of the cutoff (frequency 0 if new), later revenue and current metrics."""
    invoice_date = col("invoice_date")
    line_revenue = col("line_revenue")
    invoices = sales.groupBy("customer_id", "invoice_no").agg(
        F.min(invoice_date).alias("first"),
        F.max(invoice_date).alias("last"),
        F.max(when(invoice_date <= cutoff, invoice_date)).alias("last_known"),
        F.sum(when(invoice_date <= cutoff, line_revenue)).alias("known"),
        F.sum(when(invoice_date > cutoff, line_revenue)).alias("later"),
    )
    totals = invoices.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"),
        F.max("last_known").alias("last_purchase"),
        count("last_known").alias("frequency"),
        round_money(F.sum("known")).alias("monetary"),
        F.sum("later").alias("later_revenue"),
        struct(
            F.max("last").alias("last_purchase"),
            count("*").alias("frequency"),
            round_money(sum_or_zero("known") + sum_or_zero("later")).alias("monetary"),
        ).alias("now"),
    )
    return rfm.with_recency_and_tenure(checkpoint_table(totals), cutoff)


def customers_at_cutoff(sales: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Return customer metrics as of ``horizon_days`` before the latest sale, with a churn label.

    ``churned`` is 1 for customers with no purchases after the cutoff. No other column uses data from after
    the cutoff, so the rows can be used for training without target leakage.
    """
    totals = _aggregate_around_cutoff(
        sales, rfm.get_max_timestamp(sales, "invoice_date") - days(horizon_days)
    )
    churned = col("later_revenue").isNull().cast("int")
    return (
        totals.filter(col("frequency") > 0)
        .withColumn("churned", churned)
        .drop("later_revenue", "now")
    )


def score_migration(sales: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Return customer counts and recent revenue per RFM score transition; new customers have a prior score of 0."""
    latest_sale = rfm.get_max_timestamp(sales, "invoice_date")
    existed_at_cutoff = col("frequency") > 0
    totals = _aggregate_around_cutoff(sales, latest_sale - days(horizon_days))

    def select_current_metrics(
        customers: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        return rfm.with_recency_and_tenure(
            customers.select("customer_id", "first_purchase", "now.*", *extra_columns),
            latest_sale,
        )

    prior_thresholds, current_thresholds = run_concurrently(
        sales.sparkSession,
        lambda: rfm.compute_exact_thresholds(totals.filter(existed_at_cutoff)),
        lambda: rfm.compute_exact_thresholds(select_current_metrics(totals)),
    )
    score_before = (
        when(existed_at_cutoff, col("rfm_score")).otherwise(0).alias("score_before")
    )
    scored = rfm.with_scores(
        select_current_metrics(
            rfm.with_scores(totals, prior_thresholds), score_before, "later_revenue"
        ),
        current_thresholds,
    )
    transitions = scored.groupBy(
        "score_before", col("rfm_score").alias("score_now")
    ).agg(
        count("*").alias("customers"),
        sum_or_zero("later_revenue").alias("recent_revenue"),
    )
    share = percent(
        col("customers"), F.sum("customers").over(Window.partitionBy("score_before"))
    )
    return transitions.select(
        "score_before",
        "score_now",
        "customers",
        share.alias("share_pct"),
        "recent_revenue",
    )


def quarterly_snapshots(sales: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics at the start of each quarter, using only sales strictly before it.

    Sales are aggregated to one row per customer and quarter, which is forward-filled until the next row. Window
    partitions are bounded by the number of quarters, even for high-volume customers.
    """
    next_snapshot = add_months(trunc("invoice_date", "quarter"), 3)
    invoice_quarters = sales.groupBy(
        "customer_id", "invoice_no", next_snapshot.alias("since")
    ).agg(
        F.max("invoice_date").alias("last_line"), F.sum("line_revenue").alias("spent")
    )
    is_first_quarter = col("since") == F.min("since").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    customer_quarters = (
        invoice_quarters.withColumn("opens_invoice", is_first_quarter)
        .groupBy("customer_id", "since")
        .agg(
            F.max("last_line").alias("last_line"),
            count_if("opens_invoice").alias("invoices"),
            F.sum("spent").alias("spent"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    end_exclusive = add_months(sales.agg(F.max(next_snapshot)).scalar(), 3)
    intervals = customer_quarters.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "monetary": round_money(F.sum("spent").over(customer_window)),
            "until": lead("since").over(customer_window),
        }
    ).withColumn("months", months_apart("since", coalesce("until", end_exclusive)))
    snapshot_date = add_months("since", "month")
    return intervals.withColumn(
        "month", explode(sequence(lit(0), col("months") - 3, lit(3)))
    ).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        full_days_between(col("last_line"), snapshot_date.cast("timestamp_ntz")).alias(
            "recency"
        ),
        "frequency",
        "monetary",
    )


def repurchase_gaps(
    sales: DataFrame,
    thresholds: Sequence[int] = (FIRST_REMINDER_DAYS, SECOND_REMINDER_DAYS, CHURN_DAYS),
) -> DataFrame:
    """Count inactivity gaps longer than each threshold, split into those ended by a purchase and those still open.

    Same-day purchases are less than 24 hours apart, so they are aggregated before the window is applied. Each
    window partition then has at most one row per day, even for high-volume customers.
    """
    purchases = sales.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("bought_at")
    )
    daily_purchases = purchases.groupBy("customer_id", sale_date("bought_at")).agg(
        F.min("bought_at").alias("first"),
        F.max("bought_at").alias("last"),
        count("*").alias("purchases"),
    )
    snapshot_time = sales.agg(F.max("invoice_date")).scalar() + days(1)
    gaps = daily_purchases.withColumn(
        "next",
        lead("first").over(Window.partitionBy("customer_id").orderBy("sale_date")),
    ).withColumn(
        "silence", full_days_between(col("last"), coalesce("next", snapshot_time))
    )
    is_open = col("next").isNull()
    threshold_aggregates = [
        build_struct(
            threshold_days=threshold,
            all_gaps=sum_or_zero("purchases") - count_if(is_open),
            came_back=count_if(~is_open & (col("silence") > threshold)),
            still_away=count_if(is_open & (col("silence") > threshold)),
        )
        for threshold in thresholds
    ]
    reactivation_pct = percent(col("came_back"), col("came_back") + col("still_away"))
    return aggregate_to_rows(gaps, threshold_aggregates).withColumn(
        "comeback_pct", reactivation_pct
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohorts = (
        revenue.aggregate_by_month(sales, ["customer_id"])
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return series.fill_missing_months_to_end(cohorts, ["cohort_month"]).select(
        "cohort_month",
        months_apart("cohort_month", "month_start").alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "active_customers",
        percent(col("active_customers"), cohort_size).alias("retention_pct"),
        "revenue",
    )


def winback_triggers(
    customers: DataFrame,
    first_reminder_days: int = FIRST_REMINDER_DAYS,
    second_reminder_days: int = SECOND_REMINDER_DAYS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Select customers from ``build_rfm_table`` output who are due a reminder or past the churn threshold."""
    recency = col("recency")
    stage = (
        when(recency > churn_days, "churned")
        .when(recency >= second_reminder_days, "second_reminder")
        .otherwise("first_reminder")
    )
    return customers.filter(recency >= first_reminder_days).select(
        "customer_id", "last_purchase", "recency", stage.alias("stage"), "monetary"
    )
