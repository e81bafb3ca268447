"""Tests for scan partition sizes during month-partitioned ledger writes, using synthetic data and a lowered row limit."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    Line,
    create_arrow_table,
    to_sorted_pandas,
    table_path,
    write_tables,
)
from tillroll.cli import find_jobs
from tillroll.operators import slicing
from tillroll.sources import files
from tillroll.sources.tables import read_table

ROWS_PER_TASK = 200
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def many_files_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", ROWS_PER_TASK)
    data_dir = write_tables(tmp_path / "in", invoice_lines=None)
    for part in range(10):
        lines = create_arrow_table(
            "invoice_lines", [Line(f"{part}-{i}") for i in range(100)]
        )
        pq.write_table(lines, f"{table_path(data_dir, 'invoice_lines')}/{part}.parquet")
    return data_dir


@pytest.mark.parametrize(
    "job, table",
    [
        ("stream_invoice_totals", "baseline/sale_lines"),
        ("merge_feed_lines", "ledger/batch_id=-1"),
        ("stream_revenue_alerts", "baseline/sale_lines"),
        ("executive_report", "cleaning/sales"),
        ("rescore_churn", "baseline/sale_lines"),
        ("refresh_monthly_features", "baseline/sale_lines"),
        ("rescore_segments", "baseline/sale_lines"),
        ("stream_clean_sales", "baseline/sale_lines"),
    ],
)
def test_scan_partitions_stay_within_row_limit_during_write(
    spark, many_files_dir, monkeypatch, job, table
):
    original_replacing = files.replacing
    partition_sizes = []

    def record_partition_sizes_and_fail(df, path):
        if not path.endswith(f"/{table}"):
            return original_replacing(df, path)
        lines_df = read_table(spark, many_files_dir, "invoice_lines")
        partition_sizes.extend(
            to_sorted_pandas(lines_df.groupBy(spark_partition_id()).count())["count"]
        )
        raise OSError("stopped for the test")

    monkeypatch.setattr(files, "replacing", record_partition_sizes_and_fail)
    with pytest.raises(OSError, match="stopped for the test"):
        find_jobs()[job](spark, many_files_dir)
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= ROWS_PER_TASK
    assert spark.conf.get(MIN_PARTITIONS_KEY, None) is None


def test_preserves_existing_min_partitions_config(spark, many_files_dir):
    spark.conf.set(MIN_PARTITIONS_KEY, "77")
    try:
        with slicing.short_scans(read_table(spark, many_files_dir, "invoice_lines")):
            assert spark.conf.get(MIN_PARTITIONS_KEY) == "77"
        assert spark.conf.get(MIN_PARTITIONS_KEY) == "77"
    finally:
        spark.conf.unset(MIN_PARTITIONS_KEY)
