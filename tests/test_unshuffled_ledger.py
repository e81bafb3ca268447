"""Tests for partitioning a multi-file ledger by month without a full shuffle, using synthetic data and a lowered row limit."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    Line,
    create_arrow_table,
    assert_matches_sql,
    expected,
    to_sorted_pandas,
    ledger,
    table_path,
    write_tables,
)
from tillroll.cli import find_jobs
from tillroll.operators import cleaning, slicing

MAY = datetime(2024, 5, 1)
LINES = [
    Line(str(i), invoice_date=MAY + timedelta(hours=i), customer_id=i % 50)
    for i in range(1000)
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    feed_lines = [
        *LINES[::25],
        *[line._replace(stock_code="B") for line in LINES[::20]],
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("many_files"),
        invoice_lines=None,
        invoice_feed=[
            (message_id, line.invoice_date, *line)
            for message_id, line in enumerate(feed_lines)
        ],
        rfm_prototypes=[(1, 1.0, 20.0, 40.0), (2, 90.0, 1.0, 2.0)],
    )
    for part, lines in enumerate(
        [LINES[::49], *[LINES[offset::10] for offset in range(10)]]
    ):
        pq.write_table(
            create_arrow_table("invoice_lines", lines),
            f"{table_path(data_dir, 'invoice_lines')}/{part}.parquet",
        )
    return data_dir


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame repartitioned into time slices."""
    row_counts = []

    def count_and_repartition(lines_df):
        row_counts.append(lines_df.count())
        return slicing.in_time_slices(lines_df)

    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(cleaning, "in_time_slices", count_and_repartition)
    return row_counts


def test_deduplicates_across_partitions_and_keeps_distinct_rows_on_hash_collision(
    spark, shuffled
):
    # Hashing skips nulls, so these two distinct rows have the same hash.
    colliding_lines = [
        Line("1", None, "X", customer_id=None),
        Line("1", "X", None, customer_id=None),
    ]
    lines_df = ledger(
        spark, [*LINES, *colliding_lines, *LINES[::49], colliding_lines[0]]
    ).repartition(7)
    actual = cleaning.deduplicate_for_monthly_write(lines_df).collect()
    assert len(actual) == 1002 and set(actual) == {*LINES, *colliding_lines}
    assert sum(shuffled) < 100


def test_falls_back_to_full_shuffle_when_tasks_span_too_many_months(spark, shuffled):
    lines = [
        line._replace(invoice_date=MAY - timedelta(days=31 * i))
        for i, line in enumerate(LINES)
    ]
    assert sorted(
        cleaning.deduplicate_for_monthly_write(
            ledger(spark, lines).repartition(5)
        ).collect()
    ) == sorted(lines)
    assert shuffled == [1000]


def test_rescore_churn_shuffles_only_candidate_duplicates(spark, shop_dir, shuffled):
    scores = to_sorted_pandas(
        find_jobs()["rescore_churn"](spark, shop_dir), "customer_id"
    )
    columns = ["customer_id", "recency", "frequency", "monetary"]
    assert np.allclose(
        scores[columns],
        expected(shop_dir, "stream_customer_rfm")[columns].sort_values(columns),
    )
    assert sum(shuffled) < 100


@pytest.mark.parametrize(
    "job",
    [
        "merge_feed_lines",
        "stream_revenue_alerts",
        "refresh_monthly_features",
        "rescore_segments",
        "stream_clean_sales",
    ],
)
def test_feed_job_shuffles_only_candidate_duplicates(spark, shop_dir, shuffled, job):
    assert_matches_sql(find_jobs()[job](spark, shop_dir), shop_dir, job)
    assert sum(shuffled) < 100
