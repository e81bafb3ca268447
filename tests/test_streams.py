"""Streams give the same tables however their input is ordered, batched and interrupted."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import LEDGER_END, generate_edge_case_tables
from tests.support import (
    Line,
    create_arrow_table,
    assert_matches_sql,
    run_duckdb_query,
    to_sorted_pandas,
    ledger,
    get_file_mtimes,
    table_path,
    write_tables,
)
from tillroll.sources.outputs import OutputFolder
from tillroll.streaming import feed
from tillroll.streaming.csv_ingest import ingest_csv_folder
from tillroll.streaming.health import stream_feed_health
from tillroll.streaming.intake import FEED_SCHEMA, SalesIntake
from tillroll.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def set_up_stream_source(folder: Path) -> tuple[str, list]:
    """The odd shop with an empty feed folder, and its messages in random order."""
    tables = generate_edge_case_tables()
    messages = tables.pop("invoice_feed")
    return write_tables(folder, **tables, invoice_feed=None), random.Random(1).sample(
        messages, len(messages)
    )


def write_feed_file(data_dir: str, name: str, messages: list) -> None:
    pq.write_table(
        create_arrow_table("invoice_feed", messages),
        f"{table_path(data_dir, 'invoice_feed')}/{name}.parquet",
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (feed.stream_clean_sales, "new_sales"),
        (feed.stream_daily_revenue, "daily_revenue"),
        (feed.stream_invoice_totals, "baskets"),
        (feed.stream_customer_rfm, "customers"),
    ],
)
def test_a_stream_resumes_after_a_failure_without_losing_or_doubling(
    spark, tmp_path, fail_once, job, table
):
    (data_dir, messages), out = (
        set_up_stream_source(tmp_path / "data"),
        tmp_path / "out",
    )
    write_feed_file(data_dir, "first", messages[::2])
    write_feed_file(data_dir, "second", messages[1::2])
    fail_once(table, failing_batch=1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, str(out), ONE_FILE_PER_BATCH)

    assert_matches_sql(
        job(spark, data_dir, str(out), ONE_FILE_PER_BATCH), data_dir, job.__name__
    )

    def set_aside(name: str, condition: str) -> bool:
        wanted = run_duckdb_query(
            data_dir,
            f"SELECT message_id FROM invoice_feed WHERE {condition} ORDER BY 1",
        )
        return (
            to_sorted_pandas(spark.read.parquet(str(out / name)), "message_id")[
                "message_id"
            ].tolist()
            == wanted[0].to_pylist()
        )

    assert set_aside(
        "quarantine",
        "invoice_no || stock_code || quantity || invoice_date || unit_price IS NULL",
    )
    if job is feed.stream_daily_revenue:
        assert set_aside(
            "late_messages", "received_at - invoice_date > INTERVAL 48 HOUR"
        )


def test_late_lines_revise_and_withdraw_alerts(spark, tmp_path):
    data_dir, messages = set_up_stream_source(tmp_path / "data")
    # A rush day stops being abnormal once an order of seven times its size turns up on the day before.
    rush = Line("990", quantity=500, invoice_date=LEDGER_END + timedelta(days=60))
    bulk = Line("991", quantity=3500, invoice_date=LEDGER_END + timedelta(days=59))
    alerted = []
    for name, part, line in (
        ("first", messages[::2], rush),
        ("late", messages[1::2], bulk),
    ):
        write_feed_file(
            data_dir, name, [*part, (-line.quantity, rush.invoice_date, *line)]
        )
        alerts = feed.stream_revenue_alerts(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(alerts, data_dir, "stream_revenue_alerts")
        alerted.append({(row.country, row.sale_date) for row in alerts.collect()})
    assert (rush.country, rush.invoice_date.date()) in alerted[0] - alerted[1]
    assert (bulk.country, bulk.invoice_date.date()) in alerted[1] - alerted[0]


@pytest.mark.parametrize("pace", [Pace(), ONE_FILE_PER_BATCH])
def test_feed_health_counts_every_message_even_after_one_from_a_wrong_clock(
    spark, tmp_path, pace
):
    data_dir = write_tables(tmp_path / "data", invoice_feed=None)
    messages = [
        (number, LEDGER_END + timedelta(minutes=7 * number), *Line())
        for number in range(30)
    ]
    write_feed_file(
        data_dir,
        "first",
        [(-1, LEDGER_END + timedelta(days=60), *Line()), *messages[::3]],
    )
    write_feed_file(data_dir, "second", messages[1::3])
    write_feed_file(data_dir, "third", messages[2::3])
    health = stream_feed_health(spark, data_dir, str(tmp_path / "out"), pace)
    assert to_sorted_pandas(health, "hour_start")["messages"].sum() == 31
    assert_matches_sql(health, data_dir, "stream_feed_health")


def test_a_batch_opens_only_the_baseline_of_its_own_month(spark, tmp_path):
    lines = [
        Line(str(month), invoice_date=datetime(2024, month, 5)) for month in (1, 2, 3)
    ]
    intake = SalesIntake(ledger(spark, lines), OutputFolder(spark, str(tmp_path)))
    # Deliberately corrupted for the test: opening any other month would fail.
    for path in get_file_mtimes(tmp_path / "baseline/sale_lines"):
        if path.parent.name != "month_start=2024-02-01":
            path.write_bytes(b"unreadable")
    messages = create_arrow_table(
        "invoice_feed",
        [(size, LEDGER_END, *lines[1]._replace(quantity=size)) for size in (1, 9)],
    )
    assert [
        row.quantity
        for row in intake.admit(
            spark.createDataFrame(messages, FEED_SCHEMA), 0
        ).collect()
    ] == [9]


def test_alerts_stay_readable_through_a_stop_and_a_restart_keeps_the_limits(
    spark, tmp_path, fail_once
):
    (data_dir, messages), out = (
        set_up_stream_source(tmp_path / "data"),
        tmp_path / "out",
    )
    write_feed_file(data_dir, "first", messages[::2])
    before = sorted(feed.stream_revenue_alerts(spark, data_dir, str(out)).collect())
    limits = get_file_mtimes(out / "limits")
    write_feed_file(data_dir, "second", messages[1::2])
    fail_once("alerts", failing_batch=1)
    with pytest.raises(StreamingQueryException):
        feed.stream_revenue_alerts(spark, data_dir, str(out))
    # A run that stops while it commits leaves its files without the marker.
    (out / "alerts/batch_id=1/_SUCCESS").unlink()
    assert (
        before
        and sorted(feed.get_alert_table(OutputFolder(spark, str(out))).read().collect())
        == before
    )

    assert_matches_sql(
        feed.stream_revenue_alerts(spark, data_dir, str(out)),
        data_dir,
        "stream_revenue_alerts",
    )
    assert limits and get_file_mtimes(out / "limits") == limits


def test_csv_files_are_loaded_once_as_they_arrive(spark, tmp_path, fail_once):
    texts = [text for _, _, text in generate_edge_case_tables()["invoice_csv"]]
    archive = [
        (number, f"desk{number % 3}.csv", text) for number, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "data", invoice_csv=archive)
    landing = tmp_path / "in"
    out = tmp_path / "out"
    landing.mkdir()

    def arrive(desk: int) -> None:
        (landing / f"desk{desk}.csv").write_text(
            "".join(f"{text}\n" for text in texts[desk::3]), encoding="utf-8"
        )

    arrive(2)
    arrive(0)
    fail_once("invoice_lines", failing_batch=1)
    with pytest.raises(StreamingQueryException):
        ingest_csv_folder(spark, str(landing), str(out), ONE_FILE_PER_BATCH)
    arrive(1)

    assert_matches_sql(
        ingest_csv_folder(spark, str(landing), str(out), ONE_FILE_PER_BATCH),
        data_dir,
        "stream_csv_ingest",
    )
    assert_matches_sql(
        spark.read.parquet(str(out / "invoice_lines")).drop("batch_id"),
        data_dir,
        "load_invoice_csv",
    )
