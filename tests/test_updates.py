"""Tests that incremental jobs are idempotent and write only the data affected by an incoming batch."""

from datetime import date, datetime

import pytest

from tests.support import Line, assert_matches_sql, get_file_mtimes, write_tables
from tillroll.plans import updates

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 28) for month in (1, 2, 3))
LEDGER = [Line("1", invoice_date=JANUARY)] * 2 + [
    Line("2", invoice_date=FEBRUARY, country=None)
]
INCOMING_BATCH = [
    *LEDGER[1:],
    Line("2", "B", invoice_date=FEBRUARY),
    *[Line("3", invoice_date=MARCH)] * 2,
    Line(None),
]


def shop(directory, feed_lines) -> str:
    messages = [
        (message_id, MARCH, *line) for message_id, line in enumerate(feed_lines)
    ]
    return write_tables(directory, invoice_lines=LEDGER, invoice_feed=messages)


def test_merge_is_idempotent_and_writes_only_months_with_new_lines(spark, tmp_path):
    data_dir = shop(tmp_path / "data", INCOMING_BATCH)
    output_dir = tmp_path / "out"

    def run_merge() -> list[tuple]:
        return [
            row[1:]
            for row in sorted(
                updates.merge_feed_lines(spark, data_dir, str(output_dir)).collect()
            )
        ]

    assert run_merge() == [(1, 0, 1, 1), (1, 1, 1, 2), (0, 1, 0, 1)]
    assert {
        path.parent.name[-5:]
        for path in get_file_mtimes(output_dir / "ledger/batch_id=0")
    } == {"02-01", "03-01"}
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 1

    # Simulate a failure during commit, which leaves data files without a _SUCCESS marker.
    (output_dir / "ledger/batch_id=0/_SUCCESS").unlink()
    assert run_merge() == [(1, 0, 1, 1), (1, 1, 1, 2), (0, 1, 0, 1)]

    ledger_mtimes = get_file_mtimes(output_dir / "ledger")
    assert run_merge() == [(1, 0, 1, 1), (2, 0, 2, 2), (1, 0, 1, 1)]
    assert get_file_mtimes(output_dir / "ledger") == ledger_mtimes


def test_refresh_overwrites_only_affected_months_and_accumulates_batches(
    spark, tmp_path, fail_once
):
    data_dir = shop(tmp_path / "data", INCOMING_BATCH)
    output_dir = tmp_path / "out"
    fail_once("new_sales", failing_batch=0)
    with pytest.raises(OSError, match="stopped for the test"):
        updates.refresh_monthly_features(spark, data_dir, str(output_dir))
    january_mtimes = get_file_mtimes(
        output_dir / "monthly_features/month_start=2024-01-01"
    )
    resumed_df = updates.refresh_monthly_features(spark, data_dir, str(output_dir))
    assert_matches_sql(resumed_df, data_dir, "refresh_monthly_features")

    next_batch_dir = shop(
        tmp_path / "later", [*INCOMING_BATCH[:3], Line("4", invoice_date=MARCH)]
    )
    assert sorted(
        updates.refresh_monthly_features(
            spark, next_batch_dir, str(output_dir)
        ).collect()
    ) == [
        (date(2024, 1, 1), 2.0, 1, 1, 2.0, "unchanged"),
        (date(2024, 2, 1), 4.0, 1, 1, 2.0, "updated"),
        (date(2024, 3, 1), 4.0, 2, 1, 2.0, "inserted"),
    ]
    assert january_mtimes
    assert (
        get_file_mtimes(output_dir / "monthly_features/month_start=2024-01-01")
        == january_mtimes
    )


def test_rescore_segments_is_idempotent_and_does_not_refit_model(
    spark, odd_dir, tmp_path
):
    updates.rescore_segments(spark, odd_dir, str(tmp_path))
    model_mtimes = get_file_mtimes(tmp_path / "model")
    assert_matches_sql(
        updates.rescore_segments(spark, odd_dir, str(tmp_path)),
        odd_dir,
        "rescore_segments",
    )
    assert get_file_mtimes(tmp_path / "model") == model_mtimes
    assert spark.read.parquet(str(tmp_path / "customer_segments/batch_id=1")).isEmpty()
