"""Tests that results depend only on shared storage, not on executor-local state."""

import pytest

from tests.support import assert_matches_sql, simulate_executor_loss
from tillroll.plans import churn, exploration


@pytest.mark.parametrize("job", [exploration.product_pareto, churn.churn_folds])
def test_range_partitioned_ranks_are_correct_after_executor_loss(
    spark, many_slices, sample_dir, job
):
    result_df = job(spark, sample_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sample_dir, job.__name__)
