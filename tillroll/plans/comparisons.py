"""Jobs that compare groups: home vs. foreign market baskets, and campaign offers vs. their control group."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import campaigns, markets
from tillroll.operators.history import CHURN_DAYS
from tillroll.operators.rfm import CUSTOMER_COLUMNS
from tillroll.plans._inputs import Source, read_input, read_sales
from tillroll.sources.outputs import OutputFolder


def run_market_test(sales: DataFrame, out: OutputFolder) -> dict[str, DataFrame]:
    """Write the significance test of home vs. foreign basket values and its pricing implications."""
    test_result = out.write(
        "home_market_test", markets.home_market_test(markets.market_baskets(sales))
    )
    return {
        "home_market_test": test_result,
        "finding": out.write("finding", markets.interpret_market_test(test_result)),
    }


def home_market_test(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Test whether basket values differ between the home market and all other countries."""
    sales = read_sales(spark, source, *markets.MARKET_COLUMNS)
    return run_market_test(sales, OutputFolder(spark, out_dir))["home_market_test"]


def market_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of each basket in each market, the input to the market comparisons."""
    return markets.market_baskets(read_sales(spark, source, *markets.MARKET_COLUMNS))


def country_basket_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each foreign market's basket values differ from the home market's."""
    return markets.country_basket_tests(market_baskets(spark, source))


def market_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of basket values in the home and foreign markets, with outliers clipped."""
    return markets.market_distribution(market_baskets(spark, source))


def approx_basket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate basket value quantiles per country and month."""
    return markets.monthly_basket_quantiles(
        read_sales(spark, source, *markets.MARKET_COLUMNS, "invoice_date")
    )


def campaign_ab_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compare spend in the 30 days after each win-back offer with the campaign's control group."""
    contacts = read_input(spark, source, "campaign_contacts")
    sales = read_sales(spark, source, "customer_id", "invoice_date")
    return campaigns.ab_test(campaigns.spend_after_contact(contacts, sales))


def campaign_audience(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each campaign contact with the customer's recency, frequency and spend as of the send time."""
    contacts = read_input(spark, source, "campaign_contacts")
    return campaigns.build_audience_features(
        contacts, read_sales(spark, source, *CUSTOMER_COLUMNS), churn_days
    )
