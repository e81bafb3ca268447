"""Tests for inputs that exceed the per-task or broadcast row limit, using synthetic data and lowered limits."""

import re
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    Line,
    assert_matches_sql,
    expected,
    to_sorted_pandas,
    ledger,
    create_spark_df,
    get_file_mtimes,
    write_tables,
)
from tillroll.functions import bloom
from tillroll.functions.quantile_net import Examples, QuantileNet
from tillroll.operators import cleaning, neural, series, slicing
from tillroll.operators.churn import Boosting
from tillroll.plans import (
    anomalies,
    churn,
    comparisons,
    customers,
    segmentation,
    updates,
)
from tillroll.plans.cleaning import approx_price_fence, clean_sales
from tillroll.sources import batches
from tillroll.streaming import feed

ROWS_PER_TASK = 200
MAY = datetime(2024, 5, 1)
SKEWED_MONTH_LINES = [
    Line(str(i), invoice_date=MAY + timedelta(minutes=40 * i), customer_id=i % 50)
    for i in range(1000)
]


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(batches, "MAX_BROADCAST_KEYS", 5)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    feed_lines = [
        *SKEWED_MONTH_LINES[::25],
        *[line._replace(stock_code="B") for line in SKEWED_MONTH_LINES[::20]],
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        invoice_lines=SKEWED_MONTH_LINES + SKEWED_MONTH_LINES[::50],
        invoice_feed=[
            (i, line.invoice_date, *line) for i, line in enumerate(feed_lines)
        ],
        rfm_prototypes=[(1, 1.0, 20.0, 40.0), (2, 90.0, 1.0, 2.0)],
    )


def assert_balanced_writes(table_dir) -> None:
    """Assert that all rows of the skewed month were written and no file far exceeds the per-task row limit."""
    row_counts = [
        pq.read_metadata(path).num_rows for path in get_file_mtimes(table_dir)
    ]
    assert (
        sum(row_counts) == len(SKEWED_MONTH_LINES)
        and max(row_counts) <= 1.5 * ROWS_PER_TASK
    )


def test_deduplicates_and_partitions_by_time_in_one_shuffle(spark, capsys):
    deduplicated_df = cleaning.deduplicate_and_partition_by_time(
        ledger(spark, SKEWED_MONTH_LINES * 2)
    )
    deduplicated_df.explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )
    assert sorted(deduplicated_df.collect()) == sorted(SKEWED_MONTH_LINES)


def test_large_batch_prefilter_keeps_all_matches_with_few_false_positives(spark):
    existing_df = ledger(spark, SKEWED_MONTH_LINES)
    batch_df = ledger(spark, SKEWED_MONTH_LINES[::10])
    candidates = set(
        batches._narrow_down(existing_df, batch_df, existing_df.columns).collect()
    )
    assert candidates >= set(SKEWED_MONTH_LINES[::10]) and len(candidates) < 130


def test_batch_lookup_does_not_duplicate_join_key_columns_in_shuffle(spark, capsys):
    existing_lines = [
        Line("1", description=None),
        Line("2", unit_price=float("nan")),
        Line("3", customer_id=None),
    ]
    new_lines = [Line("1", description=""), Line("3", customer_id=0)]
    existing_df = ledger(spark, existing_lines)
    batch_df = ledger(spark, existing_lines + new_lines).hint("merge")
    new_df = batches.unseen(batch_df, existing_df, batch_df.columns)
    new_df.explain("formatted")
    shuffle_column_counts = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out, re.MULTILINE
    )
    assert max(map(int, shuffle_column_counts)) == len(batch_df.columns)
    assert sorted(new_df.collect()) == new_lines


def test_saturated_bloom_filter_does_not_drop_new_lines(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    existing_df = ledger(spark, SKEWED_MONTH_LINES[:600])
    batch_df = ledger(spark, SKEWED_MONTH_LINES[400:])
    assert sorted(
        batches.unseen(batch_df, existing_df, batch_df.columns).collect()
    ) == sorted(SKEWED_MONTH_LINES[600:])


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_customer_rfm,
        feed.stream_invoice_totals,
        feed.stream_revenue_alerts,
        updates.refresh_monthly_features,
        updates.rescore_segments,
        feed.stream_clean_sales,
    ],
)
def test_feed_job_balances_skewed_month_across_tasks(spark, busy_dir, tmp_path, job):
    assert_matches_sql(job(spark, busy_dir, str(tmp_path)), busy_dir, job.__name__)
    assert_balanced_writes(tmp_path / "baseline/sale_lines")


def test_churn_rescoring_balances_skewed_month_across_tasks(spark, busy_dir, tmp_path):
    scores = to_sorted_pandas(
        updates.rescore_churn(spark, busy_dir, str(tmp_path)), "customer_id"
    )
    rfm_columns = ["customer_id", "recency", "frequency", "monetary"]
    assert np.allclose(
        scores[rfm_columns],
        expected(busy_dir, "stream_customer_rfm")[rfm_columns].sort_values(rfm_columns),
    )
    assert_balanced_writes(tmp_path / "baseline/sale_lines")


def test_merge_balances_skewed_month_across_tasks(spark, busy_dir, tmp_path):
    assert_matches_sql(
        updates.merge_feed_lines(spark, busy_dir, str(tmp_path)),
        busy_dir,
        "merge_feed_lines",
    )
    assert_balanced_writes(tmp_path / "ledger/batch_id=-1")


def test_sparse_series_are_partitioned_by_gap_filled_length(spark):
    rows = [(code, date(2024, 1, day), 1.0) for code in range(100) for day in (1, 20)]
    daily_df = create_spark_df(
        spark, pd.DataFrame(rows, columns=["code", "sale_date", "revenue"])
    )
    partition_ids = to_sorted_pandas(
        series.fill_missing_days(daily_df, ["code"]).select(
            spark_partition_id().alias("task")
        )
    )["task"]
    assert (
        len(partition_ids) == 2000
        and partition_ids.value_counts().max() <= 2 * ROWS_PER_TASK
    )


def test_product_anomalies_match_sql_with_many_partitions(spark, odd_dir):
    assert_matches_sql(
        anomalies.product_anomalies(spark, odd_dir), odd_dir, "product_anomalies"
    )


def test_count_duplicates_avoids_shuffling_most_unique_lines(spark):
    counts_df = cleaning.count_duplicates(
        ledger(spark, SKEWED_MONTH_LINES + SKEWED_MONTH_LINES[::50] * 2).coalesce(1)
    )
    rows = to_sorted_pandas(counts_df.withColumn("task", spark_partition_id()))
    assert rows["copies"].value_counts().to_dict() == {1: 980, 3: 20}
    unshuffled_rows = rows[rows["task"] == 0]
    assert len(unshuffled_rows) > 950 and set(unshuffled_rows["copies"]) == {1}


def test_count_duplicates_handles_hash_collisions(spark):
    # Hashing skips nulls, so these two distinct lines have the same hash.
    colliding_lines = [
        Line("1", None, "X", customer_id=None),
        Line("1", "X", None, customer_id=None),
    ]
    zero_and_nan_lines = [
        Line("free", unit_price=price)
        for price in (0.0, -0.0, float("nan"), float("nan"))
    ]
    counts_df = cleaning.count_duplicates(
        ledger(spark, [*SKEWED_MONTH_LINES, *colliding_lines, *zero_and_nan_lines])
    )
    assert set(counts_df.where(cleaning.is_guest()).collect()) == {
        (*line, 1) for line in colliding_lines
    }
    assert [row.copies for row in counts_df.where("invoice_no = 'free'").collect()] == [
        2,
        2,
    ]


def test_shards_in_same_partition_are_trained_independently(spark):
    rng = np.random.default_rng(1)
    net = QuantileNet(4, 3, tuple(neural.QUANTILES.values()))
    initial_weights = net.initial_weights(1)
    shard_sizes = (30, 50)
    shard_dfs = []
    fitted_weights = []
    for size in shard_sizes:
        features = rng.random((size, 4))
        targets = rng.random((size, 1))
        sample_weights = rng.random(size)
        rows = pd.DataFrame(
            {
                "features": list(features),
                "targets": list(targets),
                "importance": sample_weights,
            }
        )
        schema = "features binary, targets binary, importance binary"
        shard_dfs.append(
            create_spark_df(spark, rows).coalesce(1).mapInArrow(neural._pack, schema)
        )
        examples = Examples(features, np.repeat(targets, 3, axis=1), sample_weights)
        fitted_weights.append(
            net.descend(initial_weights, examples, 0.01, neural._STEPS_PER_EPOCH, 7)
        )
    actual_weights = neural._train_epoch(
        shard_dfs[0].union(shard_dfs[1]).coalesce(1), net, initial_weights, 0.01, 7
    )
    assert np.allclose(
        actual_weights, np.average(fitted_weights, axis=0, weights=shard_sizes)
    )


def test_cleaning_balances_skewed_month_across_tasks(spark, busy_dir, tmp_path):
    assert_matches_sql(
        clean_sales(spark, busy_dir, str(tmp_path)), busy_dir, "clean_sales"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "cleaning_audit")), busy_dir, "cleaning_audit"
    )
    assert_balanced_writes(tmp_path / "sales")


@pytest.mark.parametrize(
    "job, settings",
    [
        (churn.outreach_scoring, {"boosting": Boosting(trees=2)}),
        (comparisons.approx_basket_quantiles, {}),
        (approx_price_fence, {}),
        (customers.approx_rfm_scores, {}),
        (segmentation.assign_clusters, {}),
        (churn.churn_feature_auc, {}),
    ],
)
def test_hash_based_deduplication_does_not_change_results(
    spark, odd_dir, monkeypatch, job, settings
):
    def run_job() -> pd.DataFrame:
        result_df = job(spark, odd_dir, **settings)
        return to_sorted_pandas(result_df, *result_df.columns)

    flag_candidates_spy = Mock(wraps=bloom.flag_candidates)
    monkeypatch.setattr(cleaning, "flag_candidates", flag_candidates_spy)
    hash_based_result = run_job()
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 10**6)
    pd.testing.assert_frame_equal(hash_based_result, run_job(), rtol=1e-9)
    assert flag_candidates_spy.call_count == 1
