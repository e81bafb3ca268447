"""Incremental jobs that merge one batch of the feed into stored tables.

The first run in an output folder bootstraps the table from the ledger. Every run then processes the feed as one
batch, updates only the affected data, and can be retried after an interruption.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    day,
    explode,
    last_day,
    lit,
    sequence,
)

from tillroll.functions.dates import month_start
from tillroll.operators import churn, cleaning, revenue, rfm
from tillroll.operators.churn import DEFAULT_BOOSTING_PARAMS, Boosting, ChurnModel
from tillroll.operators.segments import SegmentModel
from tillroll.operators.slicing import short_scans
from tillroll.plans._inputs import Source, as_shop, read_input, read_ledger, read_sales
from tillroll.plans.segmentation import build_prototype_model
from tillroll.sources.batches import (
    INITIAL_BATCH_ID,
    BatchTable,
    UpsertTable,
    VersionedTable,
    unseen,
)
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.scratch import stage
from tillroll.sources.tables import build_date_filter, read_table
from tillroll.streaming.intake import FEED_SCHEMA, SalesIntake, is_complete
from tillroll.streaming.live_tables import Customers


def merge_feed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new lines into the stored ``ledger`` and return merge counts per month.

    Lines are only appended, in new files, so month partitions without new lines are not written.
    """
    out = OutputFolder(spark, out_dir)
    feed = read_table(spark, data_dir, "invoice_feed")
    incoming = stage(
        feed.filter(is_complete()).select(*LINE_COLUMNS, month_start()).distinct()
    )
    ledger = BatchTable(out, "ledger", incoming.schema, partition_by=["month_start"])
    if not ledger.has(INITIAL_BATCH_ID):
        baseline = read_ledger(spark, data_dir)
        with short_scans(baseline):
            ledger.write(
                INITIAL_BATCH_ID,
                cleaning.deduplicate_for_monthly_write(baseline).select(
                    "*", month_start()
                ),
            )

    batch_id = ledger.next_batch_id()
    BatchTable(out, "quarantine", FEED_SCHEMA).write(
        batch_id, feed.filter(~is_complete())
    )
    existing = ledger.read(before=batch_id)
    affected_month_lines = existing.filter(build_date_filter(incoming, "month_start"))
    inserted = ledger.write(
        batch_id, unseen(incoming, affected_month_lines, LINE_COLUMNS)
    )

    parts = {
        "before": existing,
        "offered": incoming,
        "inserted": inserted,
        "after": ledger.read(),
    }
    tagged = [
        lines.select("month_start", lit(part).alias("part"))
        for part, lines in parts.items()
    ]
    counts = {part: count_if(col("part") == part) for part in parts}
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("month_start")
        .agg(
            counts["before"].alias("lines_before"),
            counts["inserted"].alias("lines_inserted"),
            (counts["offered"] - counts["inserted"]).alias("lines_matched"),
            counts["after"].alias("lines_after"),
        )
    )


def _compute_monthly_metrics(sales: DataFrame) -> DataFrame:
    columns = (
        "month_start",
        "revenue",
        "invoices",
        "active_customers",
        "avg_line_revenue",
    )
    return revenue.monthly_features(sales).select(*columns)


def refresh_monthly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored ``monthly_features`` with the feed's new sales, overwriting only the affected months.

    Distinct counts are not additive, so each affected month is recomputed from all its sales.
    ``change_type`` records how a month has changed relative to the ledger.
    """
    out = OutputFolder(spark, out_dir)
    ingestor = SalesIntake(read_ledger(spark, data_dir), out)
    base_metrics = _compute_monthly_metrics(ingestor.baseline.sales()).withColumn(
        "change_type", lit("unchanged")
    )
    # The log entry is written last, so an interrupted step has no entry and is retried.
    refresh_log = BatchTable(out, "refresh_log", "month_start date")
    if not refresh_log.has(INITIAL_BATCH_ID):
        refresh_log.write(
            INITIAL_BATCH_ID,
            out.replace_partitions("monthly_features", base_metrics, "month_start"),
        )

    batch_id = refresh_log.next_batch_id()
    batch_sales = ingestor.admit(read_table(spark, data_dir, "invoice_feed"), batch_id)
    months = batch_sales.select(month_start()).distinct()
    day_offset = explode(sequence(lit(0), day(last_day("month_start")) - 1))
    month_dates = months.withColumn("day_no", day_offset).select(
        date_add("month_start", "day_no").alias("sale_date")
    )
    ledger_sales = ingestor.baseline.on_days_of(month_dates).sales()
    feed_sales = (
        ingestor.new_sales()
        .filter(build_date_filter(month_dates, "sale_date"))
        .drop("description")
    )
    ledger_months = ledger_sales.select(month_start()).distinct()
    updated_metrics = (
        _compute_monthly_metrics(ledger_sales.unionByName(feed_sales))
        .join(
            ledger_months.withColumn("change_type", lit("updated")),
            "month_start",
            "left",
        )
        .fillna("inserted", ["change_type"])
    )
    stored = out.replace_partitions("monthly_features", updated_metrics, "month_start")
    refresh_log.write(batch_id, months)
    return stored


def run_rescoring(
    customers: DataFrame, model_folder: OutputFolder, table: UpsertTable
) -> DataFrame:
    """Assign segments with a saved model, and upsert customers who are new or have changed cluster."""
    batch_id = table.next_batch_id()
    assignments = SegmentModel.load(model_folder).assign(customers)
    table.upsert(
        batch_id,
        assignments.join(
            table.read(before=batch_id), ["customer_id", "cluster_id"], "left_anti"
        ),
    )
    return table.read()


def rescore_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the feed's new sales, reassign customers with the ledger's saved model, and flag segment changes."""
    out = OutputFolder(spark, out_dir)
    ingestor = SalesIntake(read_ledger(spark, data_dir), out)
    table = UpsertTable(
        out,
        "customer_segments",
        "customer_id long, cluster_id long, segment string",
        ["customer_id"],
    )
    totals = Customers(out)
    totals.start_from(ingestor.baseline.sales())
    if not table.has(INITIAL_BATCH_ID):
        customers = rfm.compute_current_rfm(totals.read(before=0))
        model = build_prototype_model(customers, data_dir).named_from(customers)
        # The scaler cannot be fitted without customers, so later customers cannot be assigned to a cluster.
        (model if model.names else SegmentModel(model.scaler, {})).save(
            out.child("model")
        )
        table.upsert(INITIAL_BATCH_ID, model.assign(customers))

    batch_id = table.next_batch_id()
    totals.add(
        ingestor.admit(read_table(spark, data_dir, "invoice_feed"), batch_id), batch_id
    )
    current = run_rescoring(
        rfm.compute_current_rfm(totals.read()), out.child("model"), table
    )
    previous = table.read(before=0).select(
        "customer_id", col("segment").alias("previous_segment")
    )
    segment_changed = coalesce(col("segment") != col("previous_segment"), lit(False))
    return current.join(previous, "customer_id", "left").withColumn(
        "moved", segment_changed
    )


def rescore_churn(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all customers after the feed's new sales without refitting, and update the stored ``outreach_list``.

    The model is loaded from ``model_dir``. If that is unset, the first run trains one on the ledger and later runs
    reuse it. ``list_change`` records how a customer's list membership differs from the ledger-only baseline.
    """
    shop = as_shop(source)
    out = OutputFolder(spark, out_dir)
    ingestor = SalesIntake(read_ledger(spark, shop), out, shop.rules)
    totals = Customers(out)
    totals.start_from(
        read_sales(spark, shop, *rfm.CUSTOMER_COLUMNS)
        if shop.sales_dir
        else ingestor.baseline.sales()
    )
    base_features = rfm.customer_features(
        rfm.compute_current_rfm(totals.read(before=0))
    )
    model_folder = OutputFolder(spark, model_dir) if model_dir else out.child("model")
    if not model_dir and not model_folder.has("card"):
        examples = churn.with_train_test_split(churn.with_churn_label(base_features))
        ChurnModel.fit(examples.filter(churn.is_train()), boosting).save(model_folder)

    outreach = outreach_table(out)
    batch_id = outreach.next_batch_id()
    totals.add(
        ingestor.admit(read_input(spark, shop, "invoice_feed"), batch_id), batch_id
    )
    current_features = rfm.customer_features(rfm.compute_current_rfm(totals.read()))
    scores = out.write(
        "churn_scores",
        churn.rescore(ChurnModel.load(model_folder), base_features, current_features),
    )
    outreach.write(batch_id, churn.with_outreach_flag(scores).filter("outreach"))
    return scores


def outreach_table(out: OutputFolder) -> VersionedTable:
    """Return the table of customers to contact, as of the last completed ``rescore_churn`` run in this folder."""
    schema_ddl = (
        "customer_id long, recency int, monetary double, churn_probability double"
    )
    return VersionedTable(out, "outreach_list", schema_ddl)
