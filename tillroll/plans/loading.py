"""Jobs that load CSV exports and profile raw data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, quality
from tillroll.plans._inputs import read_ledger
from tillroll.sources import csv_exports
from tillroll.sources.csv_archive import Landing
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import stage
from tillroll.sources.tables import read_table


def run_loading(raw_lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Parse CSV lines; write valid records to the typed table ``invoice_lines`` and the rest to ``quarantine``."""
    parsed = stage(csv_exports.parse_lines(raw_lines))
    valid = csv_exports.filter_valid_records(parsed)
    invalid = csv_exports.invalid_records(parsed)
    return out.write_all(invoice_lines=valid, quarantine=invalid)["invoice_lines"]


def run_csv_cleaning(raw_lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Load CSV lines, write the cleaned sales to ``clean_sales_csv``, and read them back."""
    sales = cleaning.clean_sales(run_loading(raw_lines, out))
    return csv_exports.read_sales_csv(
        out.spark, csv_exports.write_sales_csv(sales, out)
    )


def load_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of CSV exports into the typed table ``invoice_lines``; invalid records go to ``quarantine``."""
    return run_loading(
        csv_exports.read_export_lines(spark.read, csv_dir), OutputFolder(spark, out_dir)
    )


def clean_csv_folder(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean a folder of raw CSV exports, write the sales to ``clean_sales_csv``, and read them back."""
    return run_csv_cleaning(
        csv_exports.read_export_lines(spark.read, csv_dir), OutputFolder(spark, out_dir)
    )


def _restore_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Landing(OutputFolder(spark))
        .restore(read_table(spark, data_dir, "invoice_csv"))
        .lines(spark.read)
    )


def load_invoice_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV exports to files and load them as typed invoice lines."""
    return run_loading(
        _restore_csv_lines(spark, data_dir), OutputFolder(spark, out_dir)
    )


def clean_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV exports to files, clean them, and export the sales as CSV."""
    return run_csv_cleaning(
        _restore_csv_lines(spark, data_dir), OutputFolder(spark, out_dir)
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from the archived exports with source file and reason, so they can be repaired."""
    parsed = csv_exports.parse_lines(read_table(spark, data_dir, "invoice_csv"))
    return OutputFolder(spark, out_dir).write(
        "quarantine", csv_exports.invalid_records(parsed)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range, and customer and invoice counts of the raw ledger and the raw feed."""
    ledger_summary, feed_summary = (
        quality.source_summary(read_table(spark, data_dir, table_name), table_name)
        for table_name in ("invoice_lines", "invoice_feed")
    )
    return ledger_summary.unionByName(feed_summary)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw ledger column: data type, missing and distinct value counts, and range."""
    return quality.quality_report(read_ledger(spark, data_dir))


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly missing value counts and approximate distinct counts for the raw ledger."""
    return quality.monthly_quality(read_ledger(spark, data_dir))
