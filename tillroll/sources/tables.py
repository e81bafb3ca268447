"""Batch and streaming readers for the input tables, and helpers for small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.schema import TABLE_SCHEMAS, check_schema


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` (file or directory), or of a load job's ``<name>/`` if only that exists."""
    table_dir = f"{data_dir}/{name}"
    use_table_dir = files.is_folder(spark, table_dir) and not files.exists(
        spark, f"{table_dir}.parquet"
    )
    return table_dir if use_table_dir else f"{table_dir}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, after validating its columns and types."""
    path = _resolve_table_path(spark, data_dir, name)
    expected_schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, expected_schema, path)
    return (
        df
        if df.schema == expected_schema
        else spark.read.schema(expected_schema).parquet(path)[expected_schema.names]
    )


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads each new file once, up to ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest file first."""
    path = _resolve_table_path(spark, data_dir, name)
    schema = TABLE_SCHEMAS[name]
    reader = stream_reader(spark, files_per_batch).schema(schema)
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return reader.parquet(path).select(*schema.names)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def join_single_row_tables(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row; an empty DataFrame in ``other_dfs`` yields null columns."""
    subqueries = {
        f"_part_{index}": df.select(struct("*")).scalar()
        for index, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *[f"{name}.*" for name in subqueries]
    )


def build_date_filter(df: DataFrame, column: str) -> Column:
    """Build an ``IN`` predicate from the distinct dates in ``column``, using literals to enable file pruning.

    The dates are collected to the driver; the list is bounded by the number of calendar days covered.
    """
    date_literals = [
        f"DATE '{row[0]}'" for row in df.select(column).dropna().distinct().collect()
    ]
    return (
        expr(f"`{column}` IN ({', '.join(date_literals)})")
        if date_literals
        else lit(False)
    )
