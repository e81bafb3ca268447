"""Readers for common job inputs: the raw ledger, cleaned sales, returns and customers."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.functions.dates import month_start, sale_date
from tillroll.operators import cleaning, revenue, rfm
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import LINE_COLUMNS, SALES_SCHEMA
from tillroll.sources.tables import read_table

_STORED_SALES_SCHEMA = (
    StructType([*SALES_SCHEMA]).add("is_guest", "integer").add("month_start", "date")
)


@dataclass(frozen=True)
class Shop:
    """Job input configuration: the input directory and the source of cleaned sales.

    If ``sales_dir`` points to the output of a previous ``clean_sales`` run, jobs read sales and returns from
    there. Otherwise they clean the ledger using ``rules``.
    """

    data_dir: str
    sales_dir: str | None = None
    rules: CleaningRules = DEFAULT_RULES


Source = str | Shop


def as_shop(source: Source) -> Shop:
    """Coerce a source to a ``Shop``; a plain path gets the default rules and no precomputed sales."""
    return source if isinstance(source, Shop) else Shop(str(source))


def read_input(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table and validate its schema."""
    return read_table(spark, as_shop(source).data_dir, table_name)


def read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw invoice lines."""
    return read_input(spark, source, "invoice_lines")


def read_all_sales(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read cleaned sales including guests, selecting ``columns``, ``line_revenue`` and ``is_guest``."""
    shop = as_shop(source)
    if shop.sales_dir:
        return OutputFolder(spark, shop.sales_dir).read("sales", _STORED_SALES_SCHEMA)[
            *columns, "line_revenue", "is_guest"
        ]
    return cleaning.clean_sales_with_guests(
        read_ledger(spark, shop), columns, shop.rules
    )


def read_sales(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read cleaned sales excluding guests, selecting ``columns`` and ``line_revenue``."""
    return cleaning.drop_guests(read_all_sales(spark, source, *columns))


def read_sale_lines(
    spark: SparkSession, source: Source, distinct: bool = False
) -> DataFrame:
    """Read customer sale lines for jobs that need no prices or names; duplicates may remain unless ``distinct``."""
    shop = as_shop(source)
    if shop.sales_dir:
        return read_sales(spark, shop, *LINE_COLUMNS).drop("line_revenue")
    ledger = read_ledger(spark, shop)
    return cleaning.filter_customer_sales(
        cleaning.deduplicate_lines(ledger) if distinct else ledger, shop.rules
    )


def read_aggregated_sales(
    spark: SparkSession, source: Source, *keys: Column | str, guests: bool = False
) -> DataFrame:
    """Read partially aggregated cleaned sales with a ``lines`` count, for jobs that only sum by ``keys``."""
    shop = as_shop(source)
    if shop.sales_dir:
        stored_sales = read_all_sales(spark, shop, *LINE_COLUMNS)
        sales = stored_sales.select(
            *keys, "quantity", "line_revenue", "is_guest", lit(1).alias("lines")
        )
    else:
        sales = cleaning.aggregate_clean_sales(
            read_ledger(spark, shop), keys, shop.rules
        )
    return sales if guests else cleaning.drop_guests(sales)


def read_daily_revenue(spark: SparkSession, source: Source, *keys: str) -> DataFrame:
    """Return the ``revenue`` and ``line_count`` of cleaned sales, grouped by ``keys`` and ``sale_date``."""
    sales = read_aggregated_sales(spark, source, *keys, sale_date())
    return sales.groupBy(*keys, "sale_date").agg(
        revenue.total_revenue(), F.sum("lines").alias("line_count")
    )


def read_monthly_revenue(spark: SparkSession, source: Source, *keys: str) -> DataFrame:
    """Return the ``revenue`` of cleaned sales, grouped by ``keys`` and ``month_start``."""
    sales = read_aggregated_sales(spark, source, *keys, month_start())
    return sales.groupBy(*keys, "month_start").agg(revenue.total_revenue())


def read_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Read credit-note lines with their values; predicate pushdown ensures only those lines are shuffled."""
    if sales_dir := as_shop(source).sales_dir:
        return OutputFolder(spark, sales_dir).read("returns")
    return cleaning.return_lines(read_ledger(spark, source).distinct())


def read_customers(
    spark: SparkSession, source: Source, snapshot: datetime | None = None
) -> DataFrame:
    """Return the RFM measures and tenure of every customer with cleaned sales."""
    return rfm.build_rfm_table(
        read_sales(spark, source, *rfm.CUSTOMER_COLUMNS), snapshot
    )
