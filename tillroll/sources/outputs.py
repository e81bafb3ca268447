"""Read and write named tables in a job's output folder."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import scratch_path

log = logging.getLogger(__name__)


class OutputFolder:
    """Named Parquet tables under one root.

    Rewriting a table overwrites only that table and leaves everything else under the root untouched. It is
    an error if the target holds anything other than Spark output. Without a root, tables are written to scratch
    space and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the table or model ``name``."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "OutputFolder":
        """Return the sub-folder for one stage of a larger job."""
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether table ``name`` has been committed."""
        return files.is_complete(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``. A partitioned table needs its ``schema``, as it has no data files when empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return a DataFrame that reads it back, so downstream steps do not recompute it."""
        files.replacing(table, self.path(name)).save()
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def write_partitioned(
        self, name: str, table: DataFrame, partition_by: Sequence[str], sort_by: str
    ) -> DataFrame:
        """Like ``write``, but partitioned by ``partition_by`` and sorted by ``sort_by`` for data skipping on both.

        There is no shuffle: each task writes one file per partition value, so it should hold few distinct values.
        """
        sorted_table = table.sortWithinPartitions(*partition_by, sort_by)
        files.replacing(sorted_table, self.path(name)).partitionBy(*partition_by).save()
        log.info("wrote %s", self.path(name))
        return self.read(name, table.schema)

    def write_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back.

        If building a table triggers Spark jobs, pass it as a callable so those jobs also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *[partial(write_table, name) for name in tables]
                ),
            )
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows``, and return the whole table."""
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_column).parquet(self.path(name))
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*rows.columns)
        )
