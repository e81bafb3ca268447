"""Basket totals and size distributions. A basket consists of the lines of one invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, least, lit

from tillroll.functions.numbers import round_money
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.revenue import total_revenue
from tillroll.sources.tables import create_small_dataframe

BASKET_COLUMNS = ("invoice_no", "stock_code", "quantity")
MEASURES = ("revenue", "total_quantity", "unique_skus")


def invoice_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate revenue, quantity and distinct SKU count per invoice, followed by any ``extra_aggs``."""
    return sales.groupBy("invoice_no").agg(
        total_revenue(),
        F.sum("quantity").alias("total_quantity"),
        count_distinct("stock_code").alias("unique_skus"),
        *extra_aggs,
    )


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Return a single row with the exact medians and mean basket value of materialized ``invoice_totals``."""
    medians = exact_quantiles(baskets, MEASURES, [0.5])

    def median(measure: str) -> Column:
        return lit(medians[measure][0].value if medians else None).cast("double")

    return baskets.agg(
        median("revenue").alias("median_basket_value"),
        avg("revenue").alias("mean_basket_value"),
        median("total_quantity").alias("median_basket_qty"),
        median("unique_skus").alias("median_unique_skus"),
    )


def _bin_number(measure: str, low: float, high: float, bins: int) -> Column:
    if low == high:
        return lit(1)
    bin_position = F.round(
        bins * (least(col(measure), lit(high)) - low) / (high - low), 9
    )
    return least(floor(bin_position).cast("int") + 1, lit(bins))


def basket_histogram(
    baskets: DataFrame, bins: int = 40, clip: float = 0.99
) -> DataFrame:
    """Build an equal-width histogram, including empty bins, for each measure of materialized ``invoice_totals``.

    Values are capped at the ``clip`` quantile so that a few bulk orders do not dominate the range.
    """
    baskets = baskets.withColumn("revenue", round_money("revenue"))
    ranges = {
        measure: (lower.value, upper.value)
        for measure, (lower, upper) in exact_quantiles(
            baskets, MEASURES, [0, clip]
        ).items()
    }
    edges = create_small_dataframe(
        baskets.sparkSession,
        [
            (
                measure,
                index + 1,
                low + (high - low) * index / bins,
                low + (high - low) * (index + 1) / bins,
            )
            for measure, (low, high) in ranges.items()
            for index in range(bins if low < high else 1)
        ],
        "measure string, bin_no int, bin_low double, bin_high double",
    )
    bin_columns = [
        _bin_number(measure, *ranges.get(measure, (0, 0)), bins).alias(measure)
        for measure in MEASURES
    ]
    counts = (
        baskets.select(*bin_columns)
        .unpivot([], list(MEASURES), "measure", "bin_no")
        .groupBy("measure", "bin_no")
        .agg(count("*").alias("baskets"))
    )
    return edges.join(counts, ["measure", "bin_no"], "left").fillna(0, ["baskets"])
