"""Aggregate tables updated incrementally with the new sales from each micro-batch."""

from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.operators import revenue
from tillroll.sources.batches import (
    INITIAL_BATCH_ID,
    UpsertTable,
    CompactedTable,
    unseen,
)
from tillroll.sources.outputs import OutputFolder


class IncrementalAggregator(UpsertTable):
    """Per-key aggregates updated incrementally by each batch. ``COMBINE`` maps columns to aggregate functions."""

    COMBINE: ClassVar[dict[str, Callable[[str], Column]]]

    def _combine(self, partial_aggs: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, agg_fn in self.COMBINE.items()
            if name in partial_aggs.columns
        ]
        return partial_aggs.groupBy(*keys).agg(*agg_exprs)

    def _merge(
        self, batch_id: int, updates: DataFrame, *extra_updates: DataFrame
    ) -> None:
        partial_aggs = self.lookup(updates, before=batch_id)
        for update_df in (updates, *extra_updates):
            partial_aggs = partial_aggs.unionByName(update_df, allowMissingColumns=True)
        self.upsert(batch_id, self._combine(partial_aggs, *self.keys))


class _DistinctPairTracker(CompactedTable):
    """Tracks the key pairs seen so far. Counting only new pairs makes distinct counts additive across batches."""

    def __init__(self, out: OutputFolder, name: str, schema: str):
        super().__init__(out, name, schema, sort_by=StructType.fromDDL(schema).names)

    def count_new(
        self, sales: DataFrame, batch_id: int, count_column: str
    ) -> DataFrame:
        """Write the batch's previously unseen pairs and return them with ``count_column`` set to 1."""
        incoming = sales.select(*self.schema.names).distinct()
        new_pairs = self.write(
            batch_id, unseen(incoming, self.read(before=batch_id), incoming.columns)
        )
        return new_pairs.withColumn(count_column, lit(1))


class DailyRevenue(IncrementalAggregator):
    """Revenue and line count per day and country."""

    COMBINE = {"revenue": F.sum, "line_count": F.sum}

    def __init__(self, out: OutputFolder):
        schema = "sale_date date, country string, revenue double, line_count long"
        super().__init__(out, "daily_revenue", schema, ["sale_date", "country"])

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Merge new sales into the daily totals."""
        self._merge(batch_id, revenue.aggregate_by_day(sales, ["country"]))


class Baskets(IncrementalAggregator):
    """Revenue, total quantity, distinct SKU count and earliest line timestamp per invoice."""

    COMBINE = {
        "revenue": F.sum,
        "total_quantity": F.sum,
        "unique_skus": F.sum,
        "first_line_at": F.min,
    }

    def __init__(self, out: OutputFolder):
        schema = "invoice_no string, revenue double, total_quantity long, unique_skus long, first_line_at timestamp_ntz"
        super().__init__(out, "baskets", schema, ["invoice_no"])
        self._contents = _DistinctPairTracker(
            out, "basket_contents", "invoice_no string, stock_code string"
        )

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Merge new sales into the invoice totals."""
        column_mapping = {
            "line_revenue": "revenue",
            "quantity": "total_quantity",
            "invoice_date": "first_line_at",
        }
        new_skus = self._contents.count_new(sales, batch_id, "unique_skus")
        self._merge(batch_id, sales.withColumnsRenamed(column_mapping), new_skus)


class Customers(IncrementalAggregator):
    """First and last purchase timestamps, distinct invoice count and total spend per customer."""

    COMBINE = {
        "first_purchase": F.min,
        "last_purchase": F.max,
        "frequency": F.sum,
        "monetary": F.sum,
    }

    def __init__(self, out: OutputFolder):
        timestamps_ddl = "first_purchase timestamp_ntz, last_purchase timestamp_ntz"
        schema = f"customer_id long, {timestamps_ddl}, frequency long, monetary double"
        super().__init__(out, "customers", schema, ["customer_id"])
        self._invoices = _DistinctPairTracker(
            out, "customer_invoices", "invoice_no string, customer_id long"
        )

    @staticmethod
    def _as_totals(sales: DataFrame) -> DataFrame:
        invoice_date = col("invoice_date")
        amount = col("line_revenue")
        return sales.withColumns(
            {
                "first_purchase": invoice_date,
                "last_purchase": invoice_date,
                "monetary": amount,
            }
        )

    def start_from(self, ledger_sales: DataFrame) -> None:
        """Bootstrap the table from the ledger, unless a previous run already has."""
        if not self.has(INITIAL_BATCH_ID):
            # Timestamps and amounts are aggregated directly by customer, so only the keys are shuffled per invoice.
            pairs = ledger_sales.select(*self._invoices.schema.names).distinct()
            invoices = self._invoices.write(INITIAL_BATCH_ID, pairs).withColumn(
                "frequency", lit(1)
            )
            partial_aggs = self._as_totals(ledger_sales).unionByName(
                invoices, allowMissingColumns=True
            )
            self.upsert(INITIAL_BATCH_ID, self._combine(partial_aggs, *self.keys))

    def add(self, sales: DataFrame, batch_id: int) -> None:
        """Upsert customer totals from new sales."""
        self._merge(
            batch_id,
            self._as_totals(sales),
            self._invoices.count_new(sales, batch_id, "frequency"),
        )
