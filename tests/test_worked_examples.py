"""Three small datasets covering boundary conditions, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import Line
from tillroll.cli import find_jobs
from tillroll.operators.silhouette import squared_silhouette
from tillroll.sources.tables import create_small_dataframe

HOME = "United Kingdom"
BEST = "Champions"
OTHERS = "Loyal Customers"


def days_before_last_sale(days: int) -> datetime:
    """Return the timestamp ``days`` days before the last sale. The 90-day churn cutoff is noon on 1 April."""
    return datetime(2024, 6, 30, 12) - timedelta(days=days)


def month(month_number: int) -> date:
    """Return the first day of the given month of 2024. Values outside 1-12 roll over into other years."""
    return date(2024 + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def sale(
    invoice_no: str,
    customer_id: int | None,
    stock_code: str,
    quantity: int,
    days_ago: int,
    **overrides
) -> Line:
    return Line(
        invoice_no,
        stock_code,
        quantity=quantity,
        invoice_date=days_before_last_sale(days_ago),
        customer_id=customer_id,
        **overrides
    )


# Revenue is 2 per unit because the one higher price is capped. Recencies are 1, 91, 90, 75 and 45; repurchase gaps are 91, 75 and 45.
REPEATED = sale("3", 2, "A", 5, 90)
GUEST = sale("9", None, "A", 2, 0, description=None)
CREDIT = sale("C1", 2, "A", -1, 80)
NO_UNITS = sale("10", 1, "A", 0, 0)
GIFT = sale("11", 1, "A", 1, 0, unit_price=0.0)
CUSTOMER_INPUTS = {
    "invoice_lines": [
        *[
            sale("1", 1, "A", 1, 91),
            sale("1", 1, "B", 2, 90),
            sale("2", 1, "A", 3, 0, unit_price=50.0),
        ],
        *[REPEATED, REPEATED, sale("4", 3, "B", 4, 89)],
        *[
            sale("5", 4, "A", 1, 149, country="France"),
            sale("6", 4, "B", 2, 74, country="France"),
        ],
        *[
            sale("7", 5, "A", 1, 89),
            sale("8", 5, "A", 1, 44),
            GUEST,
            CREDIT,
            NO_UNITS,
            GIFT,
        ],
    ],
    "campaign_contacts": [
        (1, "spring", 3, "voucher", days_before_last_sale(89)),
        (2, "spring", 1, "control", days_before_last_sale(30)),
        (3, "spring", 99, "control", days_before_last_sale(30)),
        (4, "spring", 2, None, days_before_last_sale(0)),
        (5, "spring", 2, None, days_before_last_sale(-1)),
        (6, "spring", None, "voucher", days_before_last_sale(0)),
    ],
    "rfm_prototypes": [(1, 1.0, 2.0, 12.0), (2, 90.0, 1.0, 8.0)],
    "segment_playbook": [(BEST, "thank", "letter"), ("Nobody", "wait", None)],
}
NO_HISTORY = (None, 0, 0, None, None)
HISTORIES = [
    NO_HISTORY,
    (60, 1, 6, 61, 0),
    NO_HISTORY,
    (90, 1, 10, 90, 0),
    (91, 1, 10, 91, 1),
    NO_HISTORY,
]
RFM_METRICS = {
    1: (1, 2, 12),
    2: (91, 1, 10),
    3: (90, 1, 8),
    4: (75, 2, 6),
    5: (45, 2, 4),
}
CUSTOMER_RESULTS = {
    "quality_report": [
        ("invoice_no", "string", 0, 0, 12, None, None, "1", "C1"),
        ("stock_code", "string", 0, 0, 2, None, None, "A", "B"),
        ("description", "string", 1, 7.14, 1, None, None, "MUG", "MUG"),
        ("quantity", "bigint", 0, 0, 7, -1, 5, None, None),
        (
            "invoice_date",
            "timestamp_ntz",
            0,
            0,
            8,
            None,
            None,
            "2024-02-02 12:00:00",
            "2024-06-30 12:00:00",
        ),
        ("unit_price", "double", 0, 0, 3, 0, 50, None, None),
        ("customer_id", "bigint", 1, 7.14, 5, 1, 5, None, None),
        ("country", "string", 0, 0, 2, None, None, "France", HOME),
    ],
    "dataset_summary": [
        (
            "invoice_lines",
            14,
            days_before_last_sale(149),
            days_before_last_sale(0),
            5,
            12,
        ),
        ("invoice_feed", 0, None, None, 0, 0),
    ],
    "cleaning_audit": [
        (1, "duplicates", 14, 13, 0, 1),
        (2, "credit_notes", 13, 12, 0, 1),
        (3, "quantity", 12, 11, 0, 1),
        (4, "price_floor", 11, 10, 0, 1),
        (5, "price_cap", 10, 10, 1, 1),
        (6, "descriptions", 10, 10, 1, 0),
        (7, "guests", 10, 9, 0, 0),
    ],
    "rejected_lines": [
        (*REPEATED, "duplicate", 1),
        (*CREDIT, "credit_note", 1),
        (*NO_UNITS, "quantity", 1),
        (*GIFT, "price", 1),
        (*GUEST, "guest", 1),
    ],
    "guest_share_by_month": [
        *[(month(month_number), 1, 0, 0, 2, 0) for month_number in (2, 3, 5)],
        (month(4), 5, 0, 0, 28, 0),
        (month(6), 2, 1, 50, 10, 4),
    ],
    "hourly_sales": [
        (date(2024, 2, 2), 12, 2, 1, 2024, month(2), 2, 0, 0, 5, "Friday"),
        (date(2024, 3, 31), 12, 2, 1, 2024, month(3), 3, 0, 0, 7, "Sunday"),
        (date(2024, 4, 1), 12, 14, 2, 2024, month(4), 4, 0, 0, 1, "Monday"),
        (date(2024, 4, 2), 12, 10, 2, 2024, month(4), 4, 0, 0, 2, "Tuesday"),
        (date(2024, 4, 17), 12, 4, 1, 2024, month(4), 4, 0, 0, 3, "Wednesday"),
        (date(2024, 5, 17), 12, 2, 1, 2024, month(5), 5, 0, 0, 5, "Friday"),
        (date(2024, 6, 30), 12, 6, 1, 2024, month(6), 6, 0, 0, 7, "Sunday"),
    ],
    "top_countries": [(1, HOME, 34, True), (2, "France", 6, False)],
    "product_return_rate": [("A", 12, 24, 1, 2, 100 / 12), ("B", 8, 16, 0, 0, 0)],
    "return_delays": [(2, "A", date(2024, 4, 11), 1, 2, month(4), 10)],
    "rfm_snapshots": [
        *[
            (month(4), 1, 0, 1, 2),
            (month(4), 4, 58, 1, 2),
            (month(7), 1, 0, 2, 12),
            (month(7), 2, 90, 1, 10),
        ],
        *[(month(7), 3, 89, 1, 8), (month(7), 4, 74, 2, 6), (month(7), 5, 44, 2, 4)],
    ],
    "rfm_migration": [
        (0, 7, 1, 50, 8),
        (0, 10, 1, 50, 4),
        (7, 9, 1, 100, 4),
        (9, 13, 1, 100, 6),
        (13, 6, 1, 100, 0),
    ],
    "repurchase_gaps": [(45, 3, 2, 3, 40), (75, 3, 1, 2, 100 / 3), (90, 3, 1, 1, 50)],
    "cohort_retention": [
        *[(month(2), 0, 1, 1, 100, 2), (month(2), 2, 1, 1, 100, 4)],
        *[(month(2), month_offset, 1, 0, 0, 0) for month_offset in (1, 3, 4)],
        *[
            (month(3), 0, 1, 1, 100, 2),
            (month(3), 1, 1, 1, 100, 4),
            (month(3), 2, 1, 0, 0, 0),
        ],
        *[
            (month(3), 3, 1, 1, 100, 6),
            (month(4), 0, 3, 3, 100, 20),
            (month(4), 1, 3, 1, 100 / 3, 2),
        ],
        (month(4), 2, 3, 0, 0, 0),
    ],
    "winback_triggers": [
        (2, days_before_last_sale(90), 91, "churned", 10),
        (3, days_before_last_sale(89), 90, "second_reminder", 8),
        (4, days_before_last_sale(74), 75, "second_reminder", 6),
        (5, days_before_last_sale(44), 45, "first_reminder", 4),
    ],
    "churn_folds": [
        *[
            (1, 1, 0, "train", 0),
            (2, 91, 1, "train", 0),
            (3, 90, 0, "train", 1),
            (4, 75, 0, "train", 3),
        ],
        (5, 45, 0, "test", None),
    ],
    "churn_training_set": [
        (1, 1, 1, 6, 9, 2, 0),
        (2, 1, 1, 10, 13, 1, 1),
        (4, 60, 1, 2, 7, 60, 0),
    ],
    "churn_rule_report": [
        ("churned", 1, 0, 0, 0, 0, 0, 2 / 3),
        ("stayed", 2, 3, 2, 2 / 3, 1, 0.8, 2 / 3),
        ("macro", 3, 3, 2, 1 / 3, 0.5, 0.4, 2 / 3),
        ("weighted", 3, 3, 2, 4 / 9, 2 / 3, 8 / 15, 2 / 3),
    ],
    "churn_feature_auc": [
        *[
            ("recency", 1, 2, 0.25),
            ("frequency", 1, 2, 0.5),
            ("monetary", 1, 2, 1),
            ("rfm_score", 1, 2, 1),
        ],
        ("tenure_days", 1, 2, 0),
    ],
    "segment_summary": [(BEST, 1, 12, 20, 30, 0), (OTHERS, 4, 28, 80, 70, 0.25)],
    "segment_profiles": [(BEST, 1, 1, 1), (OTHERS, 0.175, 0.5, 0.375)],
    "segment_scatter": [
        *[
            (1, BEST, 1, 12, 16),
            (2, OTHERS, 91, 10, 8),
            (3, OTHERS, 90, 8, 8),
            (4, OTHERS, 75, 6, 16),
        ],
        (5, OTHERS, 45, 4, 16),
    ],
    "segment_actions": [
        (1, BEST, *RFM_METRICS[1], "thank", "letter"),
        *[
            (customer_id, OTHERS, *RFM_METRICS[customer_id], None, None)
            for customer_id in (2, 3, 4, 5)
        ],
    ],
    "segment_top_products": [
        (BEST, 1, "A", 8, 1, 200 / 3, 10 / 9),
        (BEST, 2, "B", 4, 1, 100 / 3, 5 / 6),
        (OTHERS, 1, "A", 16, 3, 400 / 7, 20 / 21),
        (OTHERS, 2, "B", 12, 2, 300 / 7, 15 / 14),
    ],
    "market_distribution": [
        (HOME, 6, 9.9, 2, 3, 6, 7.5, 5.65),
        ("International", 2, 3.98, 2, 2.495, 2.99, 3.485, 2.99),
    ],
    "campaign_ab_test": [
        ("spring", "control", 2, 0, 0, None, None, None),
        ("spring", "voucher", 1, 1, 8, 2, 1, 0.4795),
    ],
    "campaign_audience": [
        (*contact, *history)
        for contact, history in zip(CUSTOMER_INPUTS["campaign_contacts"], HISTORIES)
    ],
}

# Four products with 12 to 15 months of sales ending in December; quantity grows by one each month.
MONTHLY_INPUTS = {
    "invoice_lines": [
        Line(
            stock_code=str(num_months),
            quantity=month_index,
            invoice_date=datetime(
                *month(12 - num_months + month_index).timetuple()[:3]
            ),
        )
        for num_months in (12, 13, 14, 15)
        for month_index in range(1, num_months + 1)
    ]
}

# Three weeks of daily revenue at 10, spiking to 80 on the middle day. Seasonal and residual components are scaled by 7.
DAILY_INPUTS = {
    "invoice_lines": [
        sale(str(days), 1, "A", 40 if days == 10 else 5, days) for days in range(21)
    ]
}
DECOMPOSITION_BY_OFFSET = [
    (80, 20, 30, 390),
    *[(10, 20, -5, -65)] * 3,
    *[(10, 10, -5, 5)] * 3,
    (10, 10, 30, -30),
]
DAILY_RESULTS = {
    "weekly_decomposition": [
        *[
            (HOME, days_before_last_sale(days).date(), 10, None, -5 / 7, None)
            for days in (0, 1, 2, 18, 19, 20)
        ],
        *[
            (
                HOME,
                days_before_last_sale(days).date(),
                revenue,
                trend,
                seasonal / 7,
                residual / 7,
            )
            for offset, (revenue, trend, seasonal, residual) in enumerate(
                DECOMPOSITION_BY_OFFSET
            )
            for days in {10 - offset, 10 + offset}
        ],
    ],
    "residual_fences": [(HOME, 15, -65 / 7, 5 / 7, -240 / 7, 180 / 7, 1, 0)],
    "product_anomalies": [
        ("A", days_before_last_sale(10).date(), 80, 390 / 7, "High Spike")
    ],
}


def test_squared_silhouette_of_three_points(spark):
    points_df = create_small_dataframe(
        spark, [(0.0, 1), (2.0, 1), (5.0, 2)], "x double, cluster_id long"
    )
    actual = sorted(squared_silhouette(points_df, ["x"]).collect())
    assert [row.neighbour_id for row in actual] == [2, 2, 1]
    assert [row.silhouette for row in actual] == pytest.approx([21 / 25, 5 / 9, 0])
