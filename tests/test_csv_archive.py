"""Tests that archived CSV exports are read losslessly and each line is loaded exactly once."""

from tests.support import write_tables
from tillroll.plans import loading
from tillroll.streaming.csv_ingest import stream_csv_ingest

RECORD = '1,A,"MUG\rRED",2,2024-01-01 12:00:00,1.5,7,Norhavn'
LONG_NAME = "désk/" * 80 + ".csv"
ARCHIVE = [
    (1, LONG_NAME, "InvoiceNo,StockCode"),
    (2, LONG_NAME, RECORD),
    (3, LONG_NAME, "cut\roff"),
    (4, "", ""),
]


def test_csv_jobs_handle_carriage_returns_and_long_file_names_consistently(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, invoice_csv=ARCHIVE)
    for job in (loading.load_invoice_csv, loading.clean_csv_export):
        assert [row.description for row in job(spark, data_dir).collect()] == [
            "MUG\rRED"
        ]
    assert [
        row.file_name for row in loading.csv_quarantine(spark, data_dir).collect()
    ] == [LONG_NAME]
    load_log = stream_csv_ingest(spark, data_dir).collect()
    assert sorted(row[:4] for row in load_log) == [("", 0, 0, 1), (LONG_NAME, 1, 1, 1)]


def test_rerun_loads_new_exports_and_lines_exactly_once(spark, tmp_path):
    def ingest(archive: list) -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", invoice_csv=archive)
        return sorted(
            row[:2]
            for row in stream_csv_ingest(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    initial_archive = [(5, "a.csv", RECORD)]
    updated_archive = [*initial_archive, (1, "b.csv", RECORD), (6, "a.csv", RECORD)]
    assert ingest(initial_archive) == [("a.csv", 1)]
    assert (
        ingest(updated_archive)
        == ingest(updated_archive)
        == [("a.csv", 2), ("b.csv", 1)]
    )
