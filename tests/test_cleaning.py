"""Unit tests for the cleaning rules, using small hand-checkable datasets."""

import math

import pytest

from tests.support import Line, assert_matches_sql, ledger
from tillroll.operators import cleaning
from tillroll.plans.cleaning import clean_sales
from tillroll.sources.outputs import OutputFolder


def test_clean_sales_removes_duplicate_invalid_and_guest_lines(spark):
    valid_lines = [
        Line("1"),
        Line("c2"),
        Line(" C3"),
        Line("4", unit_price=0.01),
        Line("5", country=None),
    ]
    rejected_lines = [
        Line("5", country=None),
        Line("C6"),
        Line("7", quantity=0),
        Line("8", customer_id=None),
        *[Line("9", unit_price=price) for price in (0.009, math.nan, math.inf)],
    ]
    sales_df = cleaning.clean_sales(
        ledger(spark, valid_lines + rejected_lines), ["invoice_no"]
    )
    assert sorted(row.invoice_no for row in sales_df.collect()) == sorted(
        line.invoice_no for line in valid_lines
    )


@pytest.mark.parametrize("multiplier, fence", [(5, 14.0), (1, 6.0)])
def test_price_fence_includes_guests_and_excludes_duplicates_and_credit_notes(
    spark, multiplier, fence
):
    guest_lines = [
        Line(unit_price=price, customer_id=None)
        for price in (1.0, 1.0, 1.0, 2.0, 3.0, 4.0)
    ]
    lines_df = ledger(
        spark,
        [
            *guest_lines,
            Line("C1", unit_price=500.0),
            Line(unit_price=100.0, quantity=2),
        ],
    )
    sales_df = cleaning.clean_sales(
        lines_df, ["unit_price"], cleaning.CleaningRules(fence_multiplier=multiplier)
    )
    assert sales_df.collect() == [(fence, 2 * fence)]


def test_imputes_missing_descriptions_with_mode_after_deduplication(spark):
    lines = [
        Line(description="b", customer_id=None),
        Line(description="a"),
        Line(description=None),
        *[Line(f"C{i}", description="only on credit notes") for i in range(3)],
        Line(stock_code="B", description=None),
    ]
    sales_df = cleaning.clean_sales(ledger(spark, lines), ["stock_code", "description"])
    assert sorted(row[:2] for row in sales_df.collect()) == [
        ("A", "a"),
        ("A", "a"),
        ("B", None),
    ]


def test_cleaning_job_writes_all_output_tables(spark, odd_dir, tmp_path):
    clean_sales(spark, odd_dir, str(tmp_path))
    statement_by_table = {
        "sales/is_guest=0": "clean_sales",
        "sales": "sales_with_guests",
        "returns": "return_lines",
    }
    for name in (*statement_by_table, "quality_report", "cleaning_audit"):
        output_df = OutputFolder(spark, str(tmp_path)).read(name).drop("month_start")
        assert_matches_sql(output_df, odd_dir, statement_by_table.get(name, name))
