"""Audience features for win-back campaigns and A/B tests of customer spend against the control group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions.dates import days, full_days_between
from tillroll.functions.numbers import round_money, sum_or_zero
from tillroll.operators.history import CHURN_DAYS
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.rank_tests import mann_whitney, value_counts
from tillroll.operators.revenue import total_revenue
from tillroll.sources.scratch import stage

CONTROL_OFFER = "control"


def get_first_contacts(contacts: DataFrame) -> DataFrame:
    """Return each customer's earliest valid contact per campaign, which determines their test arm."""
    earliest = F.min(struct("sent_at", "contact_id", "offer"))
    return (
        contacts.dropna(subset=["customer_id", "offer"])
        .groupBy("campaign", "customer_id")
        .agg(earliest["sent_at"].alias("sent_at"), earliest["offer"].alias("offer"))
    )


def spend_after_contact(
    contacts: DataFrame, sales: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each contacted customer's ``spend`` within ``window_days`` of their first contact.

    Timestamps are bucketed into window-length periods, and the bucket is part of the join key. Each contact joins
    to two buckets of sales instead of the customer's full history, which also reduces skew from large accounts.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(to_date(time_col)) / window_days)

    first_contacts = stage(get_first_contacts(contacts))
    bucketed_contacts = first_contacts.withColumn(
        "period", explode(array(time_bucket("sent_at"), time_bucket("sent_at") + 1))
    )
    purchases = sales.groupBy("customer_id", "invoice_date").agg(total_revenue())
    sent_at = col("sent_at")
    purchased_at = col("invoice_date")
    # Spark can split skewed partitions in an inner join but not on this side of an outer join,
    # so non-buyers are added with a union.
    return (
        purchases.withColumn("period", time_bucket("invoice_date"))
        .join(bucketed_contacts, ["customer_id", "period"])
        .filter(
            (purchased_at >= sent_at) & (purchased_at < sent_at + days(window_days))
        )
        .unionByName(first_contacts, allowMissingColumns=True)
        .groupBy("campaign", "offer", "customer_id")
        .agg(round_money(sum_or_zero("revenue")).alias("spend"))
    )


def ab_test(customer_spend: DataFrame, control: str = CONTROL_OFFER) -> DataFrame:
    """Compute customers, buyers, mean spend and a Mann-Whitney U test against the control per campaign and offer."""
    counts = value_counts(
        customer_spend.withColumnsRenamed({"offer": "arm", "spend": "value"}),
        ["campaign"],
    )
    row_count, spend = col("rows"), col("value")
    arm_stats = counts.groupBy("campaign", "arm").agg(
        F.sum(row_count).alias("customers"),
        sum_or_zero(when(spend > 0, row_count)).alias("buyers"),
        (F.sum(spend * row_count) / F.sum(row_count)).alias("mean_spend"),
    )
    test_results = mann_whitney(counts, control, ["campaign"])
    test_results = test_results.select(
        "campaign", "arm", "u_statistic", "effect_size", "p_value"
    )
    return arm_stats.join(test_results, ["campaign", "arm"], "left").withColumnRenamed(
        "arm", "offer"
    )


def build_audience_features(
    contacts: DataFrame, sales: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add the customer's point-in-time recency, frequency, spend and tenure as of just before each contact.

    Contacts and sales are unioned into one timeline per customer, with running totals computed over range
    partitions. Contacts are never joined to a full history, so cost stays linear in an account's row count.
    """
    send_events = (
        contacts.select("customer_id", col("sent_at").alias("time")).dropna().distinct()
    )
    lines = sales.join(send_events, "customer_id", "left_semi").withColumnRenamed(
        "invoice_date", "time"
    )
    invoice_revenue = stage(
        lines.groupBy("customer_id", "invoice_no", "time").agg(total_revenue())
    )
    invoice_starts = invoice_revenue.groupBy("customer_id", "invoice_no").agg(
        F.min("time").alias("time"), lit(1).alias("opened")
    )
    purchase_aggs = [
        F.sum("revenue").alias("revenue"),
        count("opened").alias("opened"),
        lit(1).alias("sale"),
    ]
    purchases = (
        invoice_revenue.unionByName(invoice_starts, allowMissingColumns=True)
        .groupBy("customer_id", "time")
        .agg(*purchase_aggs)
    )

    amounts = {name: col(name) for name in ("sale", "opened", "revenue")}
    events = purchases.unionByName(send_events, allowMissingColumns=True).fillna(
        0, list(amounts)
    )
    timeline = stage(
        with_running_totals(events, ["time", "sale"], amounts, by=["customer_id"])
    )
    ranked_purchases = timeline.filter(col("sale") == 1).select(
        "customer_id", "sale_so_far", "time"
    )
    first_purchases = ranked_purchases.filter(col("sale_so_far") == 1).select(
        "customer_id", col("time").alias("first_purchase")
    )
    snapshots = (
        timeline.filter(col("sale") == 0)
        .join(
            ranked_purchases.withColumnRenamed("time", "last_purchase"),
            ["customer_id", "sale_so_far"],
        )
        .join(first_purchases, "customer_id")
        .withColumnRenamed("time", "sent_at")
    )
    recency = full_days_between(col("last_purchase"), col("sent_at"))
    return contacts.join(snapshots, ["customer_id", "sent_at"], "left").select(
        *contacts.columns,
        recency.alias("recency"),
        zeroifnull("opened_so_far").alias("frequency"),
        round_money(zeroifnull("revenue_so_far")).alias("monetary"),
        full_days_between(col("first_purchase"), col("sent_at")).alias("tenure_days"),
        (recency > churn_days).cast("int").alias("churned"),
    )
