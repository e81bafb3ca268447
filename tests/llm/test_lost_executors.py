"""Test that corpus jobs depend only on shared storage, not on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import collect_rows_by_key
from tests.support import simulate_executor_loss
from tillroll.llm import jobs

SHUFFLING_JOBS = [
    jobs.embedding_dedup,
    jobs.line_dedup,
    jobs.decontamination,
    jobs.suffix_array_dedup,
    jobs.minhash_dedup,
    jobs.substring_dedup,
    jobs.source_mixing,
    jobs.quality_scores,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_by_executor_loss_before_each_write(
    spark, sample_dir, monkeypatch, job
):
    baseline_df = job(spark, sample_dir)
    key_column = baseline_df.columns[0]
    original_write = DataFrameWriter.parquet
    expected = {
        key: pytest.approx(row)
        for key, row in collect_rows_by_key(baseline_df, key_column).items()
    }

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    actual_df = job(spark, sample_dir)
    assert collect_rows_by_key(actual_df, key_column) == expected
    simulate_executor_loss(spark)
    assert collect_rows_by_key(actual_df, key_column) == expected
