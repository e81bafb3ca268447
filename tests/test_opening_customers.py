"""Tests for bootstrapping the customer table from the ledger, using synthetic sales."""

from datetime import datetime
from unittest.mock import Mock

from tests.support import Line, ledger
from tillroll.operators import cleaning
from tillroll.sources import scratch
from tillroll.sources.outputs import OutputFolder
from tillroll.streaming.live_tables import Customers

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


def test_aggregates_customers_without_materializing_purchases_to_scratch(
    spark, tmp_path, monkeypatch
):
    def create_sales_df(*purchases):
        lines = [
            Line(invoice_no, invoice_date=invoice_date, customer_id=customer_id)
            for invoice_no, invoice_date, customer_id in purchases
        ]
        return cleaning.cap_prices_and_add_revenue(ledger(spark, lines), None)

    scratch_path_spy = Mock(wraps=scratch.scratch_path)
    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    customers = Customers(OutputFolder(spark, str(tmp_path)))
    customers.start_from(
        create_sales_df(
            ("1", MAY, 1),
            ("1", JUNE, 1),
            ("2", JUNE, 1),
            ("2", MAY, 2),
            (None, JUNE, 2),
        )
    )
    assert sorted(customers.read().collect()) == [
        (1, MAY, JUNE, 2, 6.0),
        (2, MAY, JUNE, 2, 4.0),
    ]

    customers.add(create_sales_df(("1", JULY, 1), ("1", JULY, 2)), 0)
    assert sorted(customers.read().collect()) == [
        (1, MAY, JULY, 2, 8.0),
        (2, MAY, JULY, 3, 6.0),
    ]
    assert scratch_path_spy.call_count == 0
