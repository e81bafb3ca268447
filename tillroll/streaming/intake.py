"""Exactly-once ingestion of new sales from feed messages.

A line can be redelivered arbitrarily late, so a watermark could never safely evict it from a state store.
Instead, each batch is deduplicated against the stored lines, restricted to the sale dates in that batch.
"""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, make_dt_interval
from pyspark.sql.types import StructType

from tillroll.functions.dates import month_start, sale_date
from tillroll.operators import cleaning
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.slicing import short_scans
from tillroll.session import run_concurrently
from tillroll.sources.batches import BatchTable, CompactedTable, semi_join_batch
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import (
    LINE_COLUMNS,
    LINE_SCHEMA,
    REQUIRED_COLUMNS,
    SALES_SCHEMA,
    TABLE_SCHEMAS,
)
from tillroll.sources.scratch import cached
from tillroll.sources.tables import build_date_filter, create_small_dataframe

FEED_SCHEMA = TABLE_SCHEMAS["invoice_feed"]
MAX_DELAY_HOURS = 48

# Cleaning caps prices and fills descriptions, but deduplication must compare the original values.
_BOOKED_COLUMN_NAMES = {
    "unit_price": "booked_price",
    "description": "booked_description",
}
_STORED_LINES_SCHEMA = (
    StructType([*LINE_SCHEMA]).add("sale_date", "date").add("month_start", "date")
)
_STORED_SALES_SCHEMA = (
    StructType([*SALES_SCHEMA])
    .add("booked_price", "double")
    .add("booked_description", "string")
    .add("sale_date", "date")
)


def is_complete() -> Column:
    """Return a predicate for messages with a non-null invoice number, stock code, quantity, date and price."""
    return ~greatest(*[col(name).isNull() for name in REQUIRED_COLUMNS])


def is_late() -> Column:
    """Return a predicate for messages received more than 48 hours after their ``invoice_date``."""
    deadline = col("invoice_date") + make_dt_interval(hours=lit(MAX_DELAY_HOURS))
    return coalesce(col("received_at") > deadline, lit(False))


@dataclass(frozen=True)
class Baseline:
    """Reference data for cleaning the feed: the ledger's distinct sale lines, price cap and description lookup.

    Lines are partitioned by month and sorted by date, so a batch scans only the partitions for its months.
    """

    lines: DataFrame
    fence: float | None
    names: DataFrame

    @classmethod
    def open(
        cls, ledger: DataFrame, out: OutputFolder, rules: CleaningRules
    ) -> "Baseline":
        """Compute and store the baseline on the first run; later runs reuse it so the price cap stays consistent."""
        if out.has("price_fence"):
            lines = out.read("sale_lines", _STORED_LINES_SCHEMA)
            return cls(lines, out.read("price_fence").first().fence, out.read("names"))

        with short_scans(ledger):
            deduplicated_lines = cleaning.deduplicate_for_monthly_write(ledger)
            dated_sales = deduplicated_lines.filter(cleaning.is_sale(rules)).select(
                "*", sale_date(), month_start()
            )
            lines = out.write_partitioned(
                "sale_lines", dated_sales, ["month_start"], "sale_date"
            )
        price_stats, description_lookup = run_concurrently(
            out.spark,
            lambda: cleaning.compute_exact_fence(lines, rules),
            lambda: out.write("names", cleaning.build_description_lookup(lines)),
        )
        out.write(
            "price_fence",
            create_small_dataframe(
                out.spark, [astuple(price_stats)], "q1 double, q3 double, fence double"
            ),
        )
        return cls(lines, price_stats.fence, description_lookup)

    def on_days_of(self, df: DataFrame) -> "Baseline":
        """Return a copy of this baseline with its lines filtered to the ``sale_date`` values in ``df``."""
        month_filter = build_date_filter(
            df.select(month_start("sale_date")), "month_start"
        )
        return replace(
            self,
            lines=self.lines.filter(month_filter & build_date_filter(df, "sale_date")),
        )

    def sales(self) -> DataFrame:
        """Return the ledger's cleaned sales to known customers, without descriptions."""
        customer_sales = self.lines.filter(~cleaning.is_guest()).drop(
            "description", "month_start"
        )
        return cleaning.cap_prices_and_add_revenue(customer_sales, self.fence)


class SalesIntake:
    """Cleans the feed against the ledger's ``baseline`` into ``new_sales``, quarantining incomplete messages."""

    def __init__(
        self, ledger: DataFrame, out: OutputFolder, rules: CleaningRules = DEFAULT_RULES
    ):
        self.baseline = Baseline.open(ledger, out.child("baseline"), rules)
        self._rules = rules
        self._sales = CompactedTable(
            out, "new_sales", _STORED_SALES_SCHEMA, sort_by=["sale_date"]
        )
        self._quarantine = BatchTable(out, "quarantine", FEED_SCHEMA)

    def new_sales(self) -> DataFrame:
        """Return all sales ingested from the feed so far, including ``sale_date``."""
        return self._sales.read().drop(*_BOOKED_COLUMN_NAMES.values())

    def _already_stored(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return lines from the ledger and earlier batches that match ``incoming``, with their original values."""
        columns = [*LINE_COLUMNS, "sale_date"]
        ledger_lines = self.baseline.on_days_of(incoming).lines.select(*columns)
        ingested_sales = self._sales.read(before=batch_id).filter(
            build_date_filter(incoming, "sale_date")
        )
        existing = ledger_lines.union(
            ingested_sales.select(
                *[_BOOKED_COLUMN_NAMES.get(name, name) for name in columns]
            )
        )
        # Incoming lines on dates with no stored data cannot match and would only make the lookup filter less selective.
        return semi_join_batch(
            existing,
            incoming.filter(build_date_filter(existing, "sale_date")),
            LINE_COLUMNS,
        )

    def _store_new(self, messages: DataFrame, batch_id: int) -> DataFrame:
        incoming = cleaning.filter_customer_sales(
            messages.filter(is_complete()), self._rules
        ).select("*", sale_date())
        with cached(
            cleaning.deduplicate_new_lines(
                incoming, self._already_stored(incoming, batch_id)
            )
        ) as new_lines:
            dated_sales = new_lines.select(
                "*",
                sale_date(),
                *[
                    col(name).alias(alias)
                    for name, alias in _BOOKED_COLUMN_NAMES.items()
                ]
            )
            enriched_sales = cleaning.fill_descriptions(
                dated_sales, self.baseline.names
            )
            return self._sales.write(
                batch_id,
                cleaning.cap_prices_and_add_revenue(
                    enriched_sales, self.baseline.fence
                ),
            )

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the sales in ``messages`` that are not already in the ledger or an earlier batch."""
        sales, _ = run_concurrently(
            self._sales.spark,
            lambda: self._store_new(messages, batch_id),
            lambda: self._quarantine.write(batch_id, messages.filter(~is_complete())),
        )
        return sales.drop(*_BOOKED_COLUMN_NAMES.values())
