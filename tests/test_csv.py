"""Tests for reading raw CSV exports and writing cleaned sales. The malformed records are synthetic."""

import csv
import io
from collections import Counter
from datetime import datetime
from itertools import product

import pandas as pd

from tests.odd_shop import HEADER
from tests.support import Line, ledger, create_spark_df
from tillroll.operators.cleaning import cap_prices_and_add_revenue
from tillroll.plans.loading import clean_csv_folder, load_csv_folder
from tillroll.sources import csv_exports
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.tables import read_table

VALID_LINE = Line("1", "A", "MUG", "2", "2024-01-01 12:00:00", "1.5", "7.0", "Norhavn")


def build_csv_record(**overrides) -> str:
    return ",".join(VALID_LINE._replace(**overrides))


def parse(spark, records) -> dict:
    lines_df = create_spark_df(spark, pd.DataFrame({"line_text": list(records)}))
    return {row.line_text: row for row in csv_exports.parse_lines(lines_df).collect()}


def test_invalid_record_reports_first_failed_validation(spark):
    invalid_values = {
        "invoice_no": ["", '""'],
        "stock_code": [""],
        "quantity": [
            "",
            "NaN",
            "1.0",
            "+1",
            " 1",
            "1 ",
            "٣",
            "9223372036854775808",
            "1 ",
        ],
        "invoice_date": [
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-1-1 10:00:00",
            "2024-01-01T10:00:00",
            "0000-01-01 10:00:00",
            "2024-01-01",
        ],
        "unit_price": ["", "NaN", "Infinity", "1e3", ".5", "5.", '"3,80"', "2d"],
        "customer_id": ["-1", "7.00", "7.5", "nan", " ", "9223372036854775808.0"],
    }
    expected_reasons = {
        build_csv_record(**{field: text}): field
        for field, texts in invalid_values.items()
        for text in texts
    }
    expected_reasons[build_csv_record(stock_code="", quantity="x")] = "stock_code"
    for text in (
        " ",
        build_csv_record() + ",",
        build_csv_record()[:-8],
        build_csv_record(description="A, B"),
        build_csv_record(country='"Norh'),
    ):
        expected_reasons[text] = "field_count"
    parsed = parse(spark, expected_reasons)
    assert {text: row.reason for text, row in parsed.items()} == expected_reasons
    assert {row.status for row in parsed.values()} == {csv_exports.INVALID}


def test_valid_fields_are_cast_losslessly(spark):
    long_description = 'say ""hi"", ' * 20_000
    cases = [
        ("invoice_no", "#1", "#1"),
        ("invoice_no", " C1", " C1"),
        ("description", '"8"", PAIR"', '8", PAIR'),
        ("description", '""""', '"'),
        ("description", '""""""', '""'),
        ("description", '"a\\"', "a\\"),
        ("description", " ", " "),
        ("description", "NaN", "NaN"),
        ("description", '""', None),
        ("description", f'"{long_description}"', long_description.replace('""', '"')),
        ("quantity", "-9223372036854775808", -(2**63)),
        ("quantity", '"007"', 7),
        ("invoice_date", "2023-09-03 00:30:00", datetime(2023, 9, 3, 0, 30)),
        ("unit_price", "-0.25", -0.25),
        ("customer_id", "9007199254740993.0", 2**53 + 1),
        ("customer_id", "NaN", None),
        ("customer_id", "", None),
        ("country", "", None),
    ]
    parsed = parse(
        spark, [build_csv_record(**{field: text}) for field, text, _ in cases]
    )
    for field, text, expected_value in cases:
        row = parsed[build_csv_record(**{field: text})]
        assert (row.status, row[field]) == (csv_exports.LOADED, expected_value)


def test_parses_special_characters_quoted_by_csv_writer(spark):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('", \\#é', repeat=length)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        VALID_LINE._replace(invoice_no=text, description=text, country=text)
        for text in texts
    )
    lines = buffer.getvalue().splitlines()
    parsed = parse(spark, lines)
    for text, line in zip(texts, lines, strict=True):
        assert (
            parsed[line].invoice_no,
            parsed[line].description,
            parsed[line].country,
        ) == (text, text, text)


def test_sales_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        " a ",
        'a "b", c',
        '"',
        "\\",
        "\\N",
        "null",
        "NaN",
        "#",
        "é🎁",
        "",
        "two\nlines",
        None,
    ]
    lines = [
        Line(description=text, country=text, customer_id=2**63 - 1, unit_price=1e7 / 3)
        for text in texts
    ]
    lines.append(Line(invoice_date=datetime(2024, 1, 1, 1, 1, 1, 5)))
    sales_df = cap_prices_and_add_revenue(ledger(spark, lines), fence=None)
    path = csv_exports.write_sales_csv(sales_df, OutputFolder(spark, str(tmp_path)))
    assert Counter(csv_exports.read_sales_csv(spark, path).collect()) == Counter(
        sales_df.collect()
    )


def test_folder_jobs_quarantine_by_file_and_overwrite_only_their_output(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    exports_dir.mkdir()
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("not ours")
    (exports_dir / "a.csv").write_bytes(
        "\r\n".join([HEADER, build_csv_record(), "", "cut short"]).encode("utf-8-sig")
    )
    (exports_dir / "b.csv").write_text(
        "\n".join(
            [
                HEADER,
                build_csv_record(customer_id="7"),
                build_csv_record(customer_id=""),
            ]
        )
    )

    assert load_csv_folder(spark, str(exports_dir), str(output_dir)).count() == 3
    sales = clean_csv_folder(spark, str(exports_dir), str(output_dir)).collect()

    assert [(row.customer_id, row.country, row.line_revenue) for row in sales] == [
        (7, "Norhavn", 3.0)
    ]
    assert read_table(spark, str(output_dir), "invoice_lines").count() == 3
    assert spark.read.parquet(str(output_dir / "quarantine")).collect() == [
        ("a.csv", "cut short", "field_count")
    ]
    assert (output_dir / "notes.txt").exists()
