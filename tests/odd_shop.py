"""A small synthetic retail dataset with deliberate edge cases in every table."""

import math
import random
from datetime import datetime, timedelta

from tests.support import Line

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
LEDGER_END = datetime(2023, 9, 30, 18)

_LARGE_CUSTOMER_ID = 2**62 + 1
_CUSTOMERS = [-7, 0, *range(100, 150), _LARGE_CUSTOMER_ID - 1, _LARGE_CUSTOMER_ID + 1]
_COUNTRIES = ["United Kingdom"] * 6 + [
    "united kingdom",
    "United Kingdom ",
    "Île, Nord",
    "Île, Nord",
    "",
    None,
]
_PRODUCT_DESCRIPTIONS = {
    "a": ["TIN MUG", "TIN MUG ", None],
    "A": ["TIN MUG", "tin mug"],
    "B": ["CRÈME JUG", "CRÈME JUG", None],
    "C": ['FRAME 8", PAIR', ""],
    "D": ["Ａ BOX", "\U0001f381 BOX", None],
    "": [" "],
    "NAMELESS": [None],
}


def _invoices(
    rng: random.Random, invoice_numbers: range, start: datetime, end: datetime
) -> list[Line]:
    lines = []
    for invoice_no in invoice_numbers:
        invoice_date = start + timedelta(
            minutes=rng.randrange(int((end - start).total_seconds()) // 60)
        )
        prefix = rng.choice([""] * 12 + ["C", "C", "c", " C"])
        customer_id = rng.choice([_LARGE_CUSTOMER_ID] * 30 + [None] * 6 + _CUSTOMERS)
        country = rng.choice(_COUNTRIES)
        for code in rng.choices(list(_PRODUCT_DESCRIPTIONS), k=rng.randint(1, 5)):
            is_inconsistent = rng.random() < 0.05
            lines.append(
                Line(
                    f"{prefix}{invoice_no}",
                    code,
                    rng.choice(_PRODUCT_DESCRIPTIONS[code]),
                    rng.choice([1, 1, 1, 2, 2, 3, 6, 12, 0, -2]),
                    min(
                        invoice_date
                        + timedelta(
                            days=45 * is_inconsistent, microseconds=is_inconsistent
                        ),
                        end,
                    ),
                    rng.choice(
                        [1.0, 1.25, 2.5, 3.33, 4.1] * 6
                        + [0.01, 0.009, 0.0, -1.0, 950.0]
                    ),
                    (
                        rng.choice(_CUSTOMERS)
                        if is_inconsistent and rng.random() < 0.5
                        else customer_id
                    ),
                    rng.choice(_COUNTRIES) if is_inconsistent else country,
                )
            )
    return lines


def _generate_ledger(rng: random.Random) -> list[Line]:
    lines = _invoices(rng, range(700), datetime(2021, 1, 20), LEDGER_END)
    lines = [line for line in lines if f"{line.invoice_date:%Y-%m}" != "2022-02"]
    lines += [
        Line(
            invoice_no,
            unit_price=price,
            invoice_date=datetime(2022, 5, 5),
            customer_id=101,
        )
        for invoice_no in ("900", "C900")
        for price in (math.nan, math.inf, -math.inf)
    ]
    lines += [
        Line(
            "C901",
            "RETURNED ONLY",
            quantity=-1,
            invoice_date=datetime(2022, 2, 10),
            customer_id=999,
        ),
        # One timestamp in the test session time zone's DST gap, and one exactly on a quarter boundary.
        Line("902", invoice_date=datetime(2023, 9, 3, 0, 30), customer_id=200),
        Line("903", invoice_date=datetime(2022, 7, 1), customer_id=201),
        Line("904", invoice_date=LEDGER_END, customer_id=202),
        *[
            Line(
                f"91{days}",
                invoice_date=LEDGER_END - timedelta(days=days),
                customer_id=300 + days,
            )
            for days in (43, 44, 73, 74, 89, 90)
        ],
    ]
    return lines + rng.sample(lines, 60) + [lines[-1]] * (len(lines) // 2)


def _generate_feed(rng: random.Random, ledger: list[Line]) -> list[tuple]:
    lines = _invoices(
        rng,
        range(690, 780),
        LEDGER_END - timedelta(days=12),
        LEDGER_END + timedelta(days=40),
    )
    base_line = Line(
        "950", invoice_date=LEDGER_END + timedelta(days=3), customer_id=5000
    )
    lines += [base_line._replace(**{field: None}) for field in Line._fields]
    lines += [
        base_line._replace(unit_price=price) for price in (math.nan, 800.0, 900.0)
    ]
    lines += [base_line._replace(stock_code="NEW", description=None)]
    lines += rng.sample(ledger, 30) + rng.sample(lines, 60)
    delays = [
        timedelta(minutes=minutes)
        for minutes in (1, 5, 60, -600, 48 * 60, 48 * 60 + 1, 20_000)
    ]
    arrival_times = [
        (line.invoice_date or LEDGER_END) + rng.choice(delays) for line in lines
    ]
    return [
        (row_id, arrived_at, *line)
        for row_id, (arrived_at, line) in enumerate(zip(arrival_times, lines))
    ]


def _generate_csv_rows(ledger: list[Line]) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    records = [",".join(map(format_csv_field, line)) for line in ledger[:300]]
    exports = {
        "desk 1+é.csv": [HEADER, *records[:200], "", HEADER],
        "_desk=2.csv": [
            HEADER,
            *records[150:],
            *[record[:-25] for record in records[:20]],
        ],
        "quiet.csv": [HEADER, ""],
    }
    lines = [
        (file_name, text)
        for file_name, file_lines in exports.items()
        for text in file_lines
    ]
    return [(row_id, *line) for row_id, line in enumerate(lines)]


def _generate_contacts(rng: random.Random) -> list[tuple]:
    campaigns = {
        "spring": (datetime(2022, 4, 1), ["control", "voucher", "Voucher", None]),
        "no control": (datetime(2023, 1, 5), ["voucher"]),
        "before opening": (datetime(2019, 1, 1), ["control", "voucher"]),
    }
    contacts = [
        (
            name,
            customer_id,
            rng.choice(offers),
            start + timedelta(days=rng.randrange(2)),
        )
        for name, (start, offers) in campaigns.items()
        for customer_id in rng.choices(
            [*_CUSTOMERS, _LARGE_CUSTOMER_ID, None, 777], k=90
        )
    ]
    contacts += [
        ("edges", 201, "voucher", datetime(2022, 7, 1)),
        ("edges", 202, "control", LEDGER_END - timedelta(days=30)),
    ]
    return [(row_id, *contact) for row_id, contact in enumerate(contacts)]


def generate_edge_case_tables() -> dict[str, list]:
    """Generate rows for all input tables, with nulls, ties, extreme IDs, customer skew and a heavily duplicated line."""
    rng = random.Random(7)
    ledger = _generate_ledger(rng)
    return {
        "invoice_lines": ledger,
        "invoice_feed": _generate_feed(rng, ledger),
        "invoice_csv": _generate_csv_rows(ledger),
        "campaign_contacts": _generate_contacts(rng),
        "rfm_prototypes": [
            (9, 30.0, 8.0, 150.0),
            (-2, 30.0, 8.0, 150.0),
            (2**40, 300.0, 3.0, 40.0),
            (4, 1.0, 200.0, 5000.0),
            (5, 60.0, 1.0, 2.0),
            (6, 1e9, 0.0, 0.0),
            (7, -1.0, 1.0, 1.0),
            (8, 5.0, math.nan, 1.0),
        ],
        "segment_playbook": [
            ("Champions", "Thank them", None),
            ("loyal customers", "Never matches", "post"),
        ],
    }
