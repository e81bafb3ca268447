"""Streaming jobs that incrementally update sales, daily revenue, baskets and customers from the live feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm
from tillroll.operators.alerts import AlertLimits
from tillroll.sources.batches import BatchTable, VersionedTable
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.intake import FEED_SCHEMA, SalesIntake, is_complete, is_late
from tillroll.streaming.live_tables import Baskets, Customers, DailyRevenue
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _open(
    spark: SparkSession, data_dir: str, out_dir: str | None, pace: Pace
) -> tuple[DataFrame, SalesIntake, OutputFolder]:
    out = OutputFolder(spark, out_dir)
    feed = stream_table(spark, data_dir, "invoice_feed", pace.files_per_batch)
    return feed, SalesIntake(read_table(spark, data_dir, "invoice_lines"), out), out


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate, clean and store new sales from the live feed, using the ledger's price cap and descriptions."""
    feed, ingestor, out = _open(spark, data_dir, out_dir, pace)
    run_stream(feed, ingestor.admit, out, pace)
    return ingestor.new_sales().drop("sale_date")


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily revenue per country, routing messages more than 48 hours late to ``late_messages``.

    Lateness is determined by each message's own arrival time. With a watermark it would depend on other
    messages and on batch boundaries, and one future-dated line would cause on-time messages to be dropped.
    """
    feed, ingestor, out = _open(spark, data_dir, out_dir, pace)
    daily_revenue = DailyRevenue(out)
    late_messages = BatchTable(out, "late_messages", FEED_SCHEMA)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        late_messages.write(batch_id, messages.filter(is_late()))
        sales = ingestor.admit(messages.filter(~is_late() | ~is_complete()), batch_id)
        daily_revenue.add(sales.dropna(subset=["country"]), batch_id)

    run_stream(feed, process_batch, out, pace)
    return daily_revenue.read()


def get_alert_table(out: OutputFolder) -> VersionedTable:
    """Return the alerts table in a stream's output directory. It is safe to read while the stream is running."""
    metrics_ddl = "revenue double, expected double, residual double"
    return VersionedTable(
        out,
        "alerts",
        f"country string, sale_date date, {metrics_ddl}, anomaly_type string",
    )


def stream_revenue_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for days when a country's live revenue breaches the thresholds fitted on the ledger.

    Each batch re-evaluates the small daily revenue table, so late data can update or retract earlier alerts.
    """
    feed, ingestor, out = _open(spark, data_dir, out_dir, pace)
    daily_revenue = DailyRevenue(out)
    limits = AlertLimits.open(ingestor.baseline.sales(), out.child("limits"))
    alerts = get_alert_table(out)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        daily_revenue.add(ingestor.admit(messages, batch_id), batch_id)
        alerts.write(batch_id, limits.breaches(daily_revenue.read(before=batch_id + 1)))

    run_stream(feed, process_batch, out, pace)
    return alerts.read()


def stream_invoice_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the live feed into one basket row per invoice, with no cutoff for late-arriving lines."""
    feed, ingestor, out = _open(spark, data_dir, out_dir, pace)
    baskets = Baskets(out)
    run_stream(
        feed,
        lambda messages, batch_id: baskets.add(
            ingestor.admit(messages, batch_id), batch_id
        ),
        out,
        pace,
    )
    return baskets.read()


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain recency, frequency and monetary value (RFM) per customer, bootstrapped from the ledger.

    Any new sale can change every customer's recency, so it is computed at read time rather than stored.
    """
    feed, ingestor, out = _open(spark, data_dir, out_dir, pace)
    customers = Customers(out)
    customers.start_from(ingestor.baseline.sales())
    run_stream(
        feed,
        lambda messages, batch_id: customers.add(
            ingestor.admit(messages, batch_id), batch_id
        ),
        out,
        pace,
    )
    return rfm.compute_current_rfm(customers.read()).select(
        "customer_id", "first_purchase", "last_purchase", *rfm.MEASURES
    )
