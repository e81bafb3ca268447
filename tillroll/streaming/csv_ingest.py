"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillroll.session import run_concurrently
from tillroll.sources import csv_exports
from tillroll.sources.batches import BatchTable
from tillroll.sources.csv_archive import Landing
from tillroll.sources.csv_exports import INVALID, LOADED, SKIPPED
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import LINE_SCHEMA
from tillroll.sources.tables import read_table, stream_reader
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_STATUS_BY_COUNT_COLUMN = {
    "loaded_records": LOADED,
    "invalid_records": INVALID,
    "skipped_lines": SKIPPED,
}


def _build_load_log_entries(parsed_lines: DataFrame) -> DataFrame:
    loaded_invoice_date = when(col("status") == LOADED, col("invoice_date"))
    return parsed_lines.groupBy("file_name").agg(
        *[
            count_if(col("status") == status).alias(name)
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        ],
        F.min(loaded_invoice_date).alias("first_invoice_date"),
        F.max(loaded_invoice_date).alias("last_invoice_date"),
    )


def _ingest(lines: DataFrame, out: OutputFolder, trigger_config: Pace) -> DataFrame:
    parsed_lines = csv_exports.parse_lines(lines)
    invoice_lines = BatchTable(out, "invoice_lines", LINE_SCHEMA)
    quarantine = BatchTable(
        out, "quarantine", csv_exports.invalid_records(parsed_lines).schema
    )
    load_log = BatchTable(out, "load_log", _build_load_log_entries(parsed_lines).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            out.spark,
            lambda: invoice_lines.write(
                batch_id, csv_exports.filter_valid_records(batch_df)
            ),
            lambda: quarantine.write(batch_id, csv_exports.invalid_records(batch_df)),
        )
        load_log.write(batch_id, _build_load_log_entries(batch_df))

    run_stream(parsed_lines, process_batch, out, trigger_config)
    # A multi-part export can have log entries in several micro-batches.
    return (
        load_log.read()
        .groupBy("file_name")
        .agg(
            *[F.sum(name).alias(name) for name in _STATUS_BY_COUNT_COLUMN],
            F.min("first_invoice_date").alias("first_invoice_date"),
            F.max("last_invoice_date").alias("last_invoice_date"),
        )
    )


def ingest_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each new file in ``csv_dir`` once into ``invoice_lines`` and ``quarantine``, and return the load log."""
    lines = csv_exports.read_export_lines(
        stream_reader(spark, pace.files_per_batch), csv_dir
    )
    return _ingest(lines, OutputFolder(spark, out_dir), pace)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Restore new CSV exports from the archive to a landing directory and ingest them as a stream."""
    out = OutputFolder(spark, out_dir)
    landing = Landing(out).restore(read_table(spark, data_dir, "invoice_csv"))
    return _ingest(landing.lines(stream_reader(spark, pace.files_per_batch)), out, pace)
