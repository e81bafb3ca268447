"""Helpers to build small inputs and to compare results."""

from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.check_sql import build_statement
from tillroll.sources.schema import TABLE_SCHEMAS


class Line(NamedTuple):
    """An invoice line whose default values describe a valid sale."""

    invoice_no: str | None = "1"
    stock_code: str | None = "A"
    description: str | None = "MUG"
    quantity: int | None = 1
    invoice_date: datetime | None = datetime(2024, 1, 1, 12)
    unit_price: float | None = 2.0
    customer_id: int | None = 1
    country: str | None = "United Kingdom"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def create_arrow_table(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty; passing None creates an empty directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        path = table_path(str(data_dir), name)
        table_rows = rows.get(name, [])
        if table_rows is None:
            Path(path).mkdir()
        else:
            pq.write_table(create_arrow_table(name, table_rows), path)
    return str(data_dir)


def ledger(spark, lines) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table("invoice_lines", lines), TABLE_SCHEMAS["invoice_lines"]
    )


def create_spark_df(spark, rows: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the reference SQL query ``query_name`` and return the result as a pandas DataFrame."""
    return run_duckdb_query(data_dir, build_statement(query_name)).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorting by ``sort_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.5f}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    """Assert that columns, types and rows match the reference SQL query ``query_name``, ignoring row order."""
    actual_table = result.toArrow() if isinstance(result, DataFrame) else result
    expected_table = run_duckdb_query(data_dir, build_statement(query_name))
    assert actual_table.schema.names == expected_table.schema.names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-8, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ), f"{actual_row} instead of {expected_row}"


def pairwise_win_rate(first, second) -> float:
    """Return the fraction of all pairs in which the first value is larger, counting ties as 0.5."""
    return (
        np.sign(np.subtract.outer(np.asarray(first), np.asarray(second))).mean() + 1
    ) / 2


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and drop cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
