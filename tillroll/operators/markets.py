"""Compare basket values between the home market and international markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import round_money
from tillroll.operators.ordering import grouped_median
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.rank_tests import mann_whitney, value_counts
from tillroll.operators.revenue import HOME_MARKET, total_revenue
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint_table
from tillroll.sources.tables import create_small_dataframe

MARKET_COLUMNS = ("invoice_no", "country")
INTERNATIONAL_MARKET = "International"

# Labels for the test outcomes, in order: significant, not significant, not testable.
CONCLUSIONS = ("REJECT H₀", "FAIL TO REJECT H₀", "NOT TESTED")


def market_baskets(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute ``revenue`` and any ``extra_aggregates`` per invoice and non-null country."""
    return (
        sales.filter(col("country").isNotNull())
        .groupBy(*MARKET_COLUMNS)
        .agg(total_revenue(), *extra_aggregates)
    )


def _market_label(home_market: str) -> Column:
    return when(col("country") == home_market, home_market).otherwise(
        INTERNATIONAL_MARKET
    )


def _compare_with_home_market(
    baskets: DataFrame, arm: Column, home_market: str
) -> DataFrame:
    """Return each arm's size and median, plus the home market's Mann-Whitney U test against each other arm."""
    counts = value_counts(
        baskets.select(arm.alias("arm"), round_money("revenue").alias("value"))
    )
    medians, test_results = run_concurrently(
        baskets.sparkSession,
        lambda: grouped_median(counts, ["arm"]),
        lambda: mann_whitney(counts, home_market),
    )
    pair_count = col("n_baseline").cast("double") * col("n_arm")
    home_u_statistic = pair_count - col("u_statistic")
    test_results = test_results.withColumns(
        {
            "u_statistic": home_u_statistic,
            "effect_size": try_divide(home_u_statistic, pair_count),
        }
    )
    return medians.join(test_results, "arm", "left")


def home_market_test(baskets: DataFrame, home_market: str = HOME_MARKET) -> DataFrame:
    """Compare home and international basket values with a Mann-Whitney U test, returning one row.

    ``u_statistic`` counts the pairs in which the home basket has the higher value.
    """
    is_home = col("arm") == home_market
    return _compare_with_home_market(
        baskets, _market_label(home_market), home_market
    ).agg(
        zeroifnull(F.max(when(is_home, col("size")))).alias("n_home"),
        zeroifnull(F.max("n_arm")).alias("n_other"),
        *[
            F.max(name).alias(name)
            for name in ("u_statistic", "p_value", "significant", "effect_size")
        ],
        F.max(when(is_home, col("median"))).alias("home_median"),
        F.max(when(~is_home, col("median"))).alias("other_median"),
    )


def interpret_market_test(test_result: DataFrame) -> DataFrame:
    """Convert a ``home_market_test`` result into a readable conclusion, finding and pricing recommendation."""

    def choose_message(
        if_significant: str, if_not_significant: str, if_untested: str
    ) -> Column:
        return (
            when(col("significant"), if_significant)
            .when(~col("significant"), if_not_significant)
            .otherwise(if_untested)
        )

    uniform_pricing = "Keep pricing uniform across markets."
    return test_result.select(
        "p_value",
        choose_message(*CONCLUSIONS).alias("conclusion"),
        choose_message(
            "Baskets abroad differ in value from those at home.",
            "Baskets abroad cannot be told apart from those at home.",
            "There are too few different baskets to compare the markets.",
        ).alias("finding"),
        choose_message(
            "Set pricing and bundles by market.", uniform_pricing, uniform_pricing
        ).alias("recommendation"),
    )


def country_basket_tests(
    baskets: DataFrame, home_market: str = HOME_MARKET
) -> DataFrame:
    """Test each foreign country separately against the home market; home baskets are ranked only once."""
    return (
        _compare_with_home_market(baskets, col("country"), home_market)
        .filter(col("arm") != home_market)
        .select(
            col("arm").alias("country"),
            col("n_baseline").alias("n_home"),
            col("n_arm").alias("n_country"),
            col("median").alias("country_median"),
            "u_statistic",
            "effect_size",
            "p_value",
            "significant",
        )
    )


def market_distribution(
    baskets: DataFrame, home_market: str = HOME_MARKET
) -> DataFrame:
    """Summarise the home and international basket value distributions, each clipped at its own 99th percentile."""
    markets = {"at_home": home_market, "abroad": INTERNATIONAL_MARKET}
    basket_values = checkpoint_table(
        baskets.select(
            *[
                when(_market_label(home_market) == name, col("revenue")).alias(column)
                for column, name in markets.items()
            ]
        )
    )
    quantiles_by_column = exact_quantiles(
        basket_values, list(markets), [0.99, 0, 0.25, 0.5, 0.75]
    )
    rows = []
    for column, (p99, *quantiles) in quantiles_by_column.items():
        market_values = basket_values.filter(col(column).isNotNull())
        basket_count, mean = market_values.agg(
            count("*"), avg(least(column, lit(p99.value)))
        ).first()
        rows.append(
            (
                markets[column],
                basket_count,
                p99.value,
                *[q.clipped_at(p99.value) for q in quantiles],
                mean,
            )
        )
    return create_small_dataframe(
        baskets.sparkSession,
        rows,
        "market string, baskets long, p99 double, min_value double, "
        "q1 double, median_value double, q3 double, mean_value double",
    )


def monthly_basket_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate basket value quartiles and p99 by country and month of the basket's first line."""
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    quantiles = percentile_approx(
        round_money("revenue"), list(probabilities.values()), accuracy
    )
    return (
        market_baskets(sales, F.min("invoice_date").alias("opened_at"))
        .groupBy("country", month_start("opened_at"))
        .agg(
            count("*").alias("baskets"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
