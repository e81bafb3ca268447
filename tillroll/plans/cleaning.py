"""Jobs that clean the ledger and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import month_start
from tillroll.operators import audit, cleaning, quality, revenue
from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillroll.operators.slicing import in_time_slices, short_scans
from tillroll.plans._inputs import (
    Source,
    as_shop,
    read_all_sales,
    read_ledger,
    read_returns,
    read_aggregated_sales,
)
from tillroll.session import run_concurrently
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.scratch import stage


def run_cleaning(
    ledger: DataFrame, out: OutputFolder, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the raw data quality report, then the sales, returns and audit tables.

    Duplicate counts are computed once and reused for the last three tables. The ``sales`` table is
    partitioned by ``is_guest`` and ``month_start``; the ``is_guest=0`` partition holds the cleaned sales to
    known customers, which downstream jobs can use as input.
    """
    quality_report, deduplicated = run_concurrently(
        out.spark,
        lambda: out.write("quality_report", quality.quality_report(ledger)),
        lambda: stage(cleaning.count_duplicates(ledger)),
    )

    def write_sales_and_returns() -> dict[str, DataFrame]:
        sale_lines = deduplicated.filter(cleaning.is_sale(rules)).drop("copies")
        repaired = in_time_slices(
            cleaning.repair_lines(sale_lines, rules), deduplicated.count()
        )
        sales = cleaning.flag_guests(repaired).select("*", month_start())
        with short_scans(deduplicated):
            written_sales, returns = run_concurrently(
                out.spark,
                lambda: out.write_partitioned(
                    "sales", sales, ["is_guest", "month_start"], "invoice_date"
                ),
                lambda: out.write("returns", cleaning.return_lines(deduplicated)),
            )
        all_sales = written_sales.drop("month_start")
        return {
            "clean_sales": cleaning.drop_guests(all_sales),
            "sales": all_sales,
            "returns": returns,
        }

    tables, audit_report = run_concurrently(
        out.spark,
        write_sales_and_returns,
        lambda: out.write("cleaning_audit", audit.cleaning_audit(deduplicated, rules)),
    )
    return {"quality_report": quality_report, "cleaning_audit": audit_report, **tables}


def clean_sales(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw ledger, write the results, and return the sales to known customers with line revenue."""
    return run_cleaning(
        read_ledger(spark, source), OutputFolder(spark, out_dir), as_shop(source).rules
    )["clean_sales"]


def sales_with_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cleaned sales, with guest checkouts flagged instead of dropped."""
    return read_all_sales(spark, source, *LINE_COLUMNS)


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each cleaning step removes or changes."""
    return audit.cleaning_audit(
        cleaning.count_duplicates(read_ledger(spark, source)), as_shop(source).rules
    )


def rejected_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ledger line dropped during cleaning, with its rejection reason."""
    return audit.rejected_lines(
        cleaning.count_duplicates(read_ledger(spark, source)), as_shop(source).rules
    )


def return_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger's credit-note lines with their values."""
    return read_returns(spark, source)


def _read_sale_lines(spark: SparkSession, source: Source) -> DataFrame:
    return cleaning.sale_lines(read_ledger(spark, source), as_shop(source).rules)


def _stage_sale_prices(spark: SparkSession, source: Source) -> DataFrame:
    return stage(_read_sale_lines(spark, source).select("quantity", "unit_price"))


def price_fence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the upper outlier fence for unit prices and the impact of capping at it."""
    prices = _stage_sale_prices(spark, source)
    return cleaning.summarize_fence_impact(
        prices, cleaning.compute_exact_fence(prices, as_shop(source).rules)
    )


def approx_price_fence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the price fence from approximate quartiles, and the exact number of lines above it."""
    prices = _stage_sale_prices(spark, source)
    return cleaning.summarize_fence_impact(
        prices, cleaning.compute_approx_fence(prices, as_shop(source).rules)
    ).drop("revenue_removed")


def description_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent product description for each stock code."""
    return cleaning.build_description_lookup(_read_sale_lines(spark, source))


def guest_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly line counts and revenue for guest checkouts, which the customer analyses exclude."""
    return revenue.guest_share_by_month(
        read_aggregated_sales(spark, source, month_start(), guests=True)
    )
