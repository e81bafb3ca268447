"""Tests for monthly distinct invoice and customer counts, using synthetic sales."""

from datetime import date, datetime

from tests.support import Line, ledger
from tillroll.operators import cleaning, revenue


def test_counts_distinct_invoices_and_customers_without_expand_node(spark, capsys):
    lines = [
        Line("1"),
        Line("1", stock_code="B"),
        Line("1", customer_id=2),
        Line("2", customer_id=None),
        Line(None, quantity=6, customer_id=3),
        Line("1", invoice_date=datetime(2024, 2, 1)),
        Line("3", invoice_date=None),
    ]
    monthly_df = revenue.monthly_features(
        cleaning.cap_prices_and_add_revenue(ledger(spark, lines), None)
    )
    columns = (
        "month_start",
        "revenue",
        "invoices",
        "active_customers",
        "avg_line_revenue",
        "avg_order_value",
    )
    assert set(monthly_df.select(*columns).collect()) == {
        (date(2024, 1, 1), 20.0, 2, 3, 4.0, 10.0),
        (date(2024, 2, 1), 2.0, 1, 1, 2.0, 2.0),
        (None, 2.0, 1, 1, 2.0, 2.0),
    }
    monthly_df.explain()
    assert "Expand" not in capsys.readouterr().out
