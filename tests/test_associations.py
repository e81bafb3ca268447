"""Test frequent itemsets against brute force, and cross-sell rules and offers against hand-computed values."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import Line, ledger
from tillroll.operators import associations


def create_basket_sales(spark, baskets: list[str]):
    """Create sales with one invoice and one customer per basket. Each letter in a basket is a stock code."""
    lines = [
        Line(str(basket_id), code, customer_id=basket_id)
        for basket_id, codes in enumerate(baskets)
        for code in codes
    ]
    return ledger(spark, lines)


def test_itemsets_match_brute_force_with_item_skew_and_multiple_candidate_batches(
    spark, monkeypatch
):
    rng = random.Random(1)
    baskets = [
        "A" * (rng.random() < 0.9) + "".join(rng.sample("BCDEFGa", rng.randint(1, 4)))
        for _ in range(300)
    ]
    counts = Counter(
        codes
        for items in baskets
        for size in range(1, 6)
        for codes in combinations(sorted(items), size)
    )
    monkeypatch.setattr(associations, "CANDIDATES_PER_PASS", 40)
    actual = associations.frequent_itemsets(
        create_basket_sales(spark, baskets)
    ).collect()
    assert sorted((tuple(row.stock_codes), row.baskets) for row in actual) == sorted(
        (codes, count) for codes, count in counts.items() if count >= 5
    )


def test_rules_require_50_percent_confidence_and_offers_exclude_purchased_items(spark):
    sales = create_basket_sales(spark, ["AB"] * 5 + ["A"] * 5 + ["B"] * 6)
    rules = associations.cross_sell_rules(associations.frequent_itemsets(sales))
    lift = pytest.approx(0.5 / (11 / 16))
    assert [tuple(row) for row in rules.collect()] == [
        (["A"], "B", 5, 5 / 16, 0.5, lift)
    ]
    offers = sorted(map(tuple, associations.cross_sell_offers(sales, rules).collect()))
    assert offers == [
        (customer_id, "B", 1, ["A"], 0.5, lift, 1) for customer_id in range(5, 10)
    ]
