"""Feed health monitoring, to distinguish a queue outage from a drop in sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.dates import hour_start
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.tables import stream_table
from tillroll.streaming.intake import is_complete, is_late
from tillroll.streaming.live_tables import IncrementalAggregator
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream


class FeedHealthMonitor(IncrementalAggregator):
    """Tracks total, incomplete and late message counts and the maximum delay per arrival hour.

    No watermark is used, because one message with clock skew could close the hourly windows for all others.
    """

    COMBINE = {
        "messages": F.sum,
        "incomplete_messages": F.sum,
        "late_messages": F.sum,
        "max_delay_hours": F.max,
    }

    def __init__(self, out: OutputFolder):
        counts_ddl = "messages long, incomplete_messages long, late_messages long"
        schema = f"hour_start timestamp_ntz, {counts_ddl}, max_delay_hours double"
        super().__init__(out, "feed_health", schema, ["hour_start"])

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Aggregate messages by arrival hour and merge the results into the stored metrics."""
        hourly_metrics = messages.groupBy(hour_start("received_at")).agg(
            count("*").alias("messages"),
            count_if(~is_complete()).alias("incomplete_messages"),
            count_if(is_late()).alias("late_messages"),
            F.max((col("received_at") - col("invoice_date")).cast("long") / 3600).alias(
                "max_delay_hours"
            ),
        )
        self._merge(batch_id, hourly_metrics)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of total, incomplete and late messages in the live feed."""
    out = OutputFolder(spark, out_dir)
    monitor = FeedHealthMonitor(out)
    run_stream(
        stream_table(spark, data_dir, "invoice_feed", pace.files_per_batch),
        monitor.add,
        out,
        pace,
    )
    return monitor.read()
