"""Test training above the MLlib row limit, using synthetic customers and lowered thresholds."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import to_sorted_pandas, simulate_executor_loss, create_spark_df
from tillroll.operators import boosting, churn
from tillroll.operators.churn import FEATURES, Boosting, ChurnModel
from tillroll.plans.churn import outreach_scoring
from tillroll.sources.outputs import OutputFolder


@pytest.fixture
def examples(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.integers(0, 12, (3000, len(FEATURES))) / 12, columns=FEATURES
    )
    risk = (
        pdf["log_recency"]
        - pdf["log_frequency"] * pdf["tenure_days"]
        + rng.normal(0, 0.3, len(pdf))
    )
    return create_spark_df(
        spark, pdf.assign(customer_id=pdf.index, churned=(risk > 0.3).astype("int32"))
    )


@pytest.fixture
def fit_in_blocks(monkeypatch):
    def fit(examples, params: Boosting, task_rows: int = 1000) -> ChurnModel:
        with monkeypatch.context() as patch:
            patch.setattr(churn, "MAX_MLLIB_ROWS", 0)
            patch.setattr(boosting, "_ROWS_WORTH_A_TASK", task_rows)
            patch.setattr(boosting, "_BLOCK_ROWS", task_rows // 3)
            patch.setattr(boosting, "_TREES_PER_CACHE", 2)
            return ChurnModel.fit(examples, params)

    return fit


def scores(model: ChurnModel, examples) -> list[float]:
    return to_sorted_pandas(model.score(examples), "customer_id")[
        "churn_probability"
    ].tolist()


def test_block_training_matches_mllib_without_subsampling(
    spark, examples, fit_in_blocks
):
    params = Boosting(trees=5, subsample=1.0)
    block_model = fit_in_blocks(examples, params)
    mllib_model = ChurnModel.fit(examples, params)
    assert scores(block_model, examples) == scores(mllib_model, examples)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(block_model.importances(spark)),
        to_sorted_pandas(mllib_model.importances(spark)),
    )


def test_model_is_unaffected_by_partitioning_and_executor_loss(
    spark, examples, fit_in_blocks, monkeypatch
):
    params = Boosting(trees=3, depth=2, bins=8)
    original_grow = boosting._grow
    expected_model = fit_in_blocks(examples, params, task_rows=9000)

    def grow_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_grow(*args)

    monkeypatch.setattr(boosting, "_grow", grow_after_executor_loss)
    assert fit_in_blocks(examples.repartition(5), params) == expected_model


def test_checkpointed_margins_skip_earlier_trees_without_changing_model(
    spark, examples, fit_in_blocks, monkeypatch
):
    params = Boosting(trees=9, depth=1, bins=8)
    trees_per_update = []
    expected_model = fit_in_blocks(examples, params)

    def partial_spy(func, *args):
        if func is boosting._update_margins:
            trees_per_update.append(len(args[0]))
            simulate_executor_loss(spark)
        return partial(func, *args)

    monkeypatch.setattr(boosting, "partial", partial_spy)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 4)
    assert fit_in_blocks(examples, params) == expected_model
    assert trees_per_update == [0, 2, 4, 2, 4]


def test_save_overwrites_model_from_other_backend(
    spark, examples, fit_in_blocks, tmp_path
):
    out = OutputFolder(spark, str(tmp_path))
    params = Boosting(trees=2, depth=2)
    for model in (fit_in_blocks(examples, params), ChurnModel.fit(examples, params)):
        model.save(out)
        assert scores(ChurnModel.load(out), examples) == scores(model, examples)


def test_training_uses_all_rows_above_one_million_customers(spark):
    # With a single binary feature, the first tree's leaves encode the exact churn rate of each half.
    customer_id = col("customer_id")
    customers = (
        spark.range(1_200_000)
        .toDF("customer_id")
        .withColumns(dict.fromkeys(FEATURES, customer_id % 2))
    )
    model = ChurnModel.fit(
        customers.withColumn("churned", (customer_id % 6 == 0).cast("int")),
        Boosting(trees=1, subsample=1.0),
    )
    assert [node.value for node in model.trees.trees[0][1:]] == pytest.approx(
        [-1 / 3, -1], abs=1e-12
    )
    assert model.trees.trees[0][0].gain == pytest.approx(1_200_000 / 9)


def test_outreach_scoring_bypasses_mllib_above_row_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(churn, "MAX_MLLIB_ROWS", 10)
    monkeypatch.setattr(churn, "GBTClassifier", None)
    actual = to_sorted_pandas(
        outreach_scoring(spark, sample_dir, boosting=Boosting(trees=2))
    )
    risk = actual.groupby(actual["recency"] > 90)["churn_probability"].mean()
    assert actual["churn_probability"].between(0, 1).all() and risk[True] > risk[False]


def test_cross_validation_trains_on_all_other_folds_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(ChurnModel, "fit", lambda examples, settings: ChurnModel(None))
    customers = spark.range(1_500_000).selectExpr(
        "int(id % 5) fold", "int(id % 2) churned", "'train' data_split"
    )
    assert (
        to_sorted_pandas(churn.cross_validate(customers))["fitted_on"].tolist()
        == [1_200_000] * 5
    )
