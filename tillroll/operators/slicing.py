"""Partition sizing based on row counts.

Spark sizes tasks by compressed bytes. Invoice lines and gap-filled series are many times larger in memory, so
those tasks spill to disk. Sizing by row count keeps the task size constant as the table grows.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

# A million invoice lines take about 200 MB in a hash table or a sort.
ROWS_PER_TASK = 1_000_000

_ROWS_WORTH_A_TASK = 10_000
_MAX_FILES_PER_TASK = 120
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"

# Duplicate lines share these keys, and the combination avoids skew from a busy minute or a very large invoice.
LINE_SORT_KEYS = ("invoice_date", "invoice_no", "stock_code")


def fits_in_one_task(rows: int) -> bool:
    """Return whether this many rows fit in a single task, in which case partitioning does not matter."""
    return rows <= ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count giving at most ``ROWS_PER_TASK`` rows each, using all cores if there is enough data."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, rows // _ROWS_WORTH_A_TASK
    )
    return max(math.ceil(rows / ROWS_PER_TASK), usable_cores, 2)


@contextmanager
def short_scans(stored: DataFrame) -> Iterator[None]:
    """Temporarily size the input splits of ``stored`` to about ``ROWS_PER_TASK`` rows per task.

    A task writing to over 200 shuffle partitions buffers all its rows to sort them, so default-sized splits would
    spill. The config is session-wide: an existing value is preserved; otherwise it is unset on exit.
    """
    spark, rows = stored.sparkSession, stored.count()
    should_set_conf = (
        not fits_in_one_task(rows)
        and spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None) is None
    )
    if should_set_conf:
        spark.conf.set(_MIN_PARTITIONS_CONF_KEY, estimate_task_count(spark, rows))
    try:
        yield
    finally:
        if should_set_conf:
            spark.conf.unset(_MIN_PARTITIONS_CONF_KEY)


def can_write_without_shuffle(stored: DataFrame, partition_col: Column) -> bool:
    """Return whether each task reading ``stored`` can sort locally and write one file per ``partition_col`` value."""
    file_groups = stored.select(
        spark_partition_id().alias("task"), partition_col.alias("folder")
    ).groupBy("task", "folder")
    task_stats = (
        file_groups.count()
        .groupBy("task")
        .agg(F.sum("count").alias("rows"), count("*").alias("files"))
    )
    # Splits follow file and row group boundaries, so their sizes vary even with short_scans.
    return task_stats.filter(
        (col("rows") > 2 * ROWS_PER_TASK) | (col("files") > _MAX_FILES_PER_TASK)
    ).isEmpty()


def in_time_slices(lines: DataFrame, rows: int | None = None) -> DataFrame:
    """Range-partition invoice lines evenly by invoice time; pass an upper bound as ``rows`` to skip the count.

    Duplicates share a partition, so deduplication needs no further shuffle. Each partition spans few days, so it
    can be written by month directly. Spark samples ``lines`` for the range bounds, so it should be cheap to read.
    Write the result within ``short_scans``.
    """
    num_partitions = estimate_task_count(
        lines.sparkSession, lines.count() if rows is None else rows
    )
    return lines.repartitionByRange(num_partitions, *LINE_SORT_KEYS)
