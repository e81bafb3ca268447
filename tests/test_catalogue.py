"""Test frequent itemsets and product categories using synthetic product names."""

from itertools import product

from tests.support import Line, to_sorted_pandas, ledger
from tillroll.operators import associations, taxonomy
from tillroll.plans.catalogue import product_taxonomy


def test_min_support_is_inclusive_and_large_basket_counts_once(spark):
    baskets = [["A", "B", "B"]] * 6 + [["a"]] * 6 + [["A", "B", *map(str, range(3000))]]
    baskets += [[f"rare {i}"] for i in range(100 - len(baskets))]
    lines = [
        Line(str(basket_id), code)
        for basket_id, codes in enumerate(baskets)
        for code in codes
    ]
    actual = associations.frequent_itemsets(ledger(spark, lines), min_support=0.07)
    assert sorted(actual.collect()) == [
        (["A"], 1, 7, 0.07),
        (["A", "B"], 2, 7, 0.07),
        (["B"], 1, 7, 0.07),
    ]


def test_categorises_by_product_type_ignoring_modifiers(spark):
    category_by_type = {
        "Mug": "MUG",
        "EGG  CUP": "EGG CUP",
        "CAFETIÈRE": "CAFETIERE",
        "cafetière": "CAFETIERE",
    }
    variants = list(
        product(
            ["RED", "BLUE"],
            ["FERN", "OTTER"],
            category_by_type,
            ["", ' 8"', ", PAIR", " XL"],
        )
    )
    names = {
        str(code): f"{colour} {motif} {product_type}{size}"
        for code, (colour, motif, product_type, size) in enumerate(variants)
    }
    lines = [
        Line(stock_code=code, description=name) for code, name in names.items()
    ] * 2
    lines += [
        Line(stock_code=code, description="broken mug")
        for code in [*names, "remark only"]
    ]
    lines += [
        Line(stock_code="nameless", description=None),
        Line(stock_code="SHIP", description="POSTAGE"),
    ]

    actual = {
        row.stock_code: row.category
        for row in taxonomy.product_taxonomy(ledger(spark, lines)).collect()
    }
    expected = {
        str(code): category_by_type[product_type]
        for code, (_, _, product_type, _) in enumerate(variants)
    }
    assert actual == expected | dict.fromkeys(
        ["remark only", "nameless", "SHIP"], taxonomy.UNCATEGORISED
    )


def test_taxonomy_covers_most_products_with_few_categories(spark, sample_dir):
    actual = to_sorted_pandas(product_taxonomy(spark, sample_dir))
    assert actual["stock_code"].is_unique
    assert actual["category_products"].equals(
        actual.groupby("category")["category"].transform("size")
    )
    assert 5 <= actual["category"].nunique() <= 40
    assert (actual["category"] == taxonomy.UNCATEGORISED).mean() < 0.1
