"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import cached


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops. With ``poll_every``, such as ``"30 seconds"``,
    it polls for new files until it is stopped. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    out: OutputFolder,
    trigger_config: Pace,
) -> None:
    """Run the stream, calling ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

    After a failure, the same batch is replayed with the same ID.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_handler(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_cached_batch)
        .trigger(**trigger_kwargs)
    )
    query = writer.option("checkpointLocation", out.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
