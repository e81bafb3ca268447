"""Tests for batches that exceed the lookup's Bloom filter capacity, using synthetic data and lowered limits."""

import re
from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from tests.support import (
    Line,
    assert_matches_sql,
    to_sorted_pandas,
    ledger,
    write_tables,
)
from tillroll.functions import bloom
from tillroll.operators import cleaning, slicing
from tillroll.sources import batches
from tillroll.streaming import feed

MAY = datetime(2024, 5, 1)
LINES = [Line(str(i), invoice_date=MAY + timedelta(hours=i)) for i in range(2000)]


def test_lookup_prefilter_stays_selective_when_batch_has_new_dates(
    spark, tmp_path, monkeypatch
):
    existing_lines = LINES[:1000]
    new_lines = LINES[1000:]
    feed_lines = [
        *existing_lines[::24],
        *[line._replace(stock_code="B") for line in existing_lines[::50]],
        *new_lines,
        *new_lines[::30],
    ]
    messages = [(i, line.invoice_date, *line) for i, line in enumerate(feed_lines)]
    data_dir = write_tables(
        tmp_path, invoice_lines=existing_lines, invoice_feed=messages
    )
    original_prefilter = batches._narrow_down
    candidate_counts = []

    def prefilter_and_count(*args):
        candidates_df = original_prefilter(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(batches, "MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr(bloom, "MAX_WORDS", 20)
    monkeypatch.setattr(batches, "_narrow_down", prefilter_and_count)
    assert_matches_sql(
        feed.stream_clean_sales(spark, data_dir), data_dir, "stream_clean_sales"
    )
    assert len(existing_lines[::24]) <= sum(candidate_counts) < 100


def test_drops_duplicate_and_existing_lines_in_one_shuffle_with_bounded_partitions(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 200)
    # Hashing skips nulls, so these two distinct lines have the same hash.
    colliding_lines = [
        Line("1", None, "X", customer_id=None),
        Line("1", "X", None, customer_id=None),
    ]
    existing_lines = [*LINES[:100], colliding_lines[0], Line("elsewhere")]
    new_df = cleaning.deduplicate_new_lines(
        ledger(spark, [*LINES, *colliding_lines, *LINES[::7], *colliding_lines]),
        ledger(spark, existing_lines),
    )
    new_df.explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )
    actual = new_df.collect()
    assert len(actual) == 1901 and set(actual) == {*LINES[100:], colliding_lines[1]}
    assert (
        to_sorted_pandas(new_df.groupBy(spark_partition_id()).count())["count"].max()
        <= 300
    )
