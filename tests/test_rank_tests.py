"""Tests for the Mann-Whitney U test and its interpretation."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import create_spark_df
from tillroll.functions.numbers import two_sided_p
from tillroll.operators import markets
from tillroll.operators.rank_tests import mann_whitney


def run_home_market_test(spark, home: list[float], abroad: list[float]):
    countries = ["United Kingdom"] * len(home) + ["Norhavn"] * len(abroad)
    baskets = pd.DataFrame({"country": countries, "revenue": map(float, home + abroad)})
    return markets.home_market_test(create_spark_df(spark, baskets))


def test_two_sided_p_matches_erfc(spark):
    z_scores_df = spark.range(-20, 400).select((col("id") / 20).alias("z"))
    for z, p in z_scores_df.select("z", two_sided_p(col("z"))).collect():
        assert p == pytest.approx(min(math.erfc(z / math.sqrt(2)), 1), abs=1e-14)


def test_ties_contribute_half_to_u_statistic(spark):
    row = run_home_market_test(spark, [1, 2, 2], [2, 3]).first()
    assert (row.u_statistic, row.effect_size, row.home_median, row.other_median) == (
        1.0,
        1 / 6,
        2.0,
        2.5,
    )
    assert row.p_value == round(math.erfc(1.5 / math.sqrt(2.4) / math.sqrt(2)), 6)


@pytest.mark.parametrize(
    "home, abroad, u_statistic, recommendation",
    [
        (list(range(10)), list(range(20, 30)), 0.0, "by market"),
        ([4, 4], [4], 1.0, "uniform"),
        ([4, 5], [], None, "uniform"),
        ([], [4, 5], None, "uniform"),
    ],
)
def test_recommends_market_pricing_only_when_significant(
    spark, home, abroad, u_statistic, recommendation
):
    result_df = run_home_market_test(spark, home, abroad)
    row = result_df.first()
    assert (row.n_home, row.n_other, row.u_statistic) == (
        len(home),
        len(abroad),
        u_statistic,
    )
    assert row.significant is (True if recommendation == "by market" else None)
    assert (
        recommendation
        in markets.interpret_market_test(result_df).first().recommendation
    )


def test_billions_of_tied_rows_do_not_overflow(spark):
    half_size, offset = 4 * 10**9, 50_000
    counts = pd.DataFrame(
        {
            "arm": ["a", "a", "b", "b"],
            "value": [0.0, 1.0] * 2,
            "rows": [half_size, half_size, half_size - offset, half_size + offset],
        }
    )
    row = mann_whitney(create_spark_df(spark, counts), baseline="a").first()
    # With two distinct values this reduces to a two-proportion z-test, here with both proportions near 0.5.
    z = (offset / (2 * half_size)) / math.sqrt(0.25 / half_size)
    assert row.p_value == pytest.approx(math.erfc(z / math.sqrt(2)), abs=2e-6)
