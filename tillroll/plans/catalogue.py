"""Product catalogue jobs: market basket analysis and product taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import associations, taxonomy
from tillroll.plans._inputs import Source, read_ledger, read_sale_lines


def frequent_itemsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return itemsets that have at least 0.5% support and appear in at least five baskets."""
    return associations.frequent_itemsets(read_sale_lines(spark, source))


def cross_sell_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return association rules that recommend a product based on a basket's contents."""
    return associations.cross_sell_rules(frequent_itemsets(spark, source))


def cross_sell_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend products each customer has never bought, ranked by the cross-sell rules."""
    sales = read_sale_lines(spark, source)
    return associations.cross_sell_offers(sales, cross_sell_rules(spark, source))


def product_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Infer a category for every stock code in the ledger from the product descriptions."""
    return taxonomy.product_taxonomy(read_ledger(spark, source))
