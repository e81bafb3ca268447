"""Test churn models for held-out accuracy, reproducibility and label leakage."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    expected,
    to_sorted_pandas,
    pairwise_win_rate,
    create_spark_df,
    get_file_mtimes,
)
from tillroll.operators.churn import (
    FEATURES,
    Boosting,
    ChurnModel,
    take_stratified_sample,
)
from tillroll.plans import Shop, churn, cleaning, updates
from tillroll.sources.outputs import OutputFolder

# Data flow tests hold for any number of trees, so use only a few: each tree costs several Spark jobs.
SMALL_BOOSTING_CONFIG = Boosting(trees=5)


def auc(pdf: pd.DataFrame, score_col: str) -> float:
    return pairwise_win_rate(
        pdf.loc[pdf["churned"] == 1, score_col], pdf.loc[pdf["churned"] == 0, score_col]
    )


@pytest.fixture(scope="module", autouse=True)
def full_forward_run(spark, larger_dir):
    """Train the full-size forward model in a background thread while the other tests run."""
    with ThreadPoolExecutor() as pool:
        yield pool.submit(churn.churn_forward_model, spark, larger_dir)


@pytest.fixture
def examples() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.random((300, len(FEATURES))), columns=FEATURES)
    pdf["churned"] = (pdf["log_recency"] + rng.normal(0, 0.2, len(pdf)) > 0.5).astype(
        "int32"
    )
    return pdf.assign(
        customer_id=pdf.index, data_split=np.where(pdf.index < 240, "train", "test")
    )


def test_churn_job_trains_model_and_reports_test_metrics(spark, sample_dir, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    scores = to_sorted_pandas(
        churn.churn_model(spark, sample_dir, out.root, SMALL_BOOSTING_CONFIG),
        "customer_id",
    )
    folds = expected(sample_dir, "churn_folds").sort_values(
        "customer_id", ignore_index=True
    )
    test = scores[scores["data_split"] == "test"]

    assert scores[["customer_id", "churned", "data_split"]].equals(
        folds[["customer_id", "churned", "data_split"]]
    )
    assert scores["outreach"].equals(scores["churn_probability"] > 0.7)
    assert out.read("test_auc").first().auc == pytest.approx(
        auc(test, "churn_probability")
    )
    assert auc(test, "churn_probability") >= 0.95
    assert (
        to_sorted_pandas(out.read("roc_curve"))["true_positives"].max()
        == test["churned"].sum()
    )
    assert to_sorted_pandas(out.read("classification_report"))["support"].max() == len(
        test
    )

    importance = to_sorted_pandas(out.read("feature_importance"), "importance_rank")
    assert (importance["feature"][0], importance["importance"].sum()) == (
        "log_recency",
        pytest.approx(1),
    )
    assert importance["in_report"].tolist() == [True] * 4 + [False]

    cv_results = to_sorted_pandas(out.read("cross_validation"), "fold")
    assert cv_results["held_out"].tolist() == folds.groupby("fold").size().tolist()
    assert (
        cv_results["held_out_churned"].tolist()
        == folds.groupby("fold")["churned"].sum().tolist()
    )
    assert set(cv_results["fitted_on"] + cv_results["held_out"]) == {
        len(scores) - len(test)
    }
    assert cv_results["auc_std"][0] == pytest.approx(cv_results["auc"].std(ddof=0))
    assert cv_results["auc_mean"][0] >= 0.95


def test_outreach_scores_all_current_customers(spark, sample_dir, tmp_path):
    scores = to_sorted_pandas(
        churn.outreach_scoring(spark, sample_dir, str(tmp_path), SMALL_BOOSTING_CONFIG)
    )
    outreach_list = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "outreach_list"))
    )
    risk = scores.groupby(scores["recency"] > 90)["churn_probability"].mean()
    assert sorted(scores["customer_id"]) == sorted(
        expected(sample_dir, "customer_features")["customer_id"]
    )
    assert set(outreach_list["customer_id"]) == set(
        scores.loc[scores["churn_probability"] > 0.7, "customer_id"]
    )
    assert risk[True] > risk[False]


def test_scores_are_unaffected_by_test_labels_row_order_and_model_reload(
    spark, examples, tmp_path
):
    out = OutputFolder(spark, str(tmp_path))
    is_train = examples["data_split"] == "train"
    perturbed = examples.assign(
        churned=examples["churned"].where(is_train, 1 - examples["churned"])
    ).iloc[::-1]
    scores_df = churn.run_training(
        create_spark_df(spark, perturbed).repartition(5), out, SMALL_BOOSTING_CONFIG
    )["churn_scores"]

    expected_scores = to_sorted_pandas(scores_df, "customer_id")["churn_probability"]
    refitted = ChurnModel.fit(
        create_spark_df(spark, examples[is_train]), SMALL_BOOSTING_CONFIG
    )
    for model in (refitted, ChurnModel.load(out.child("model"))):
        assert to_sorted_pandas(
            model.score(create_spark_df(spark, examples)), "customer_id"
        )["churn_probability"].equals(expected_scores)

    tables = churn.run_training(
        create_spark_df(spark, examples.assign(churned=1)), out, SMALL_BOOSTING_CONFIG
    )
    assert tables["churn_scores"].select(
        "churn_probability", "outreach"
    ).distinct().collect() == [(None, False)]
    assert tables["feature_importance"].isEmpty()
    assert ChurnModel.load(out.child("model")).trees is None


def test_full_forward_model_is_calibrated_and_generalises_to_test_set(
    full_forward_run, larger_dir
):
    scores = to_sorted_pandas(full_forward_run.result())
    scores = scores.merge(
        expected(larger_dir, "churn_training_set"),
        on=["customer_id", "churned"],
        how="outer",
    )
    train, test = (scores[scores["data_split"] == split] for split in ("train", "test"))
    assert not scores.isna().any(axis=None)
    assert train["churn_probability"].mean() == pytest.approx(
        train["churned"].mean(), abs=0.05
    )
    assert auc(test, "churn_probability") >= auc(test, "recency") - 0.06


def test_stratified_sampling_caps_training_rows_and_all_customers_are_scored(
    spark, sample_dir, examples, tmp_path
):
    examples_df = create_spark_df(spark, examples)
    sample = to_sorted_pandas(
        take_stratified_sample(examples_df, 50, 0.4), "customer_id"
    )
    assert (len(sample), sample["churned"].sum()) == (50, 20)
    assert sample.equals(
        to_sorted_pandas(
            take_stratified_sample(examples_df.repartition(5), 50, 0.4), "customer_id"
        )
    )

    scores = to_sorted_pandas(
        churn.churn_model(
            spark, sample_dir, str(tmp_path), Boosting(trees=2, max_train_rows=60)
        )
    )
    assert scores["churn_probability"].count() == len(
        expected(sample_dir, "churn_folds")
    )
    assert auc(scores, "churn_probability") >= 0.95
    assert (
        to_sorted_pandas(OutputFolder(spark, str(tmp_path)).read("cross_validation"))[
            "fitted_on"
        ].tolist()
        == [60] * 5
    )


def test_rescoring_reuses_saved_model_and_is_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    out = OutputFolder(spark, str(tmp_path / "out"))
    scores = to_sorted_pandas(
        updates.rescore_churn(spark, sample_dir, out.root, SMALL_BOOSTING_CONFIG),
        "customer_id",
    )
    rfm_cols = ["customer_id", "recency", "frequency", "monetary"]
    assert np.allclose(
        scores[rfm_cols],
        expected(sample_dir, "stream_customer_rfm")[rfm_cols].sort_values(rfm_cols),
    )
    assert (
        auc(scores.assign(churned=scores["recency"] > 90), "churn_probability") >= 0.95
    )
    is_listed = scores["churn_probability"] > 0.7
    was_listed = scores["previous_probability"] > 0.7
    changes = np.select(
        [is_listed & was_listed, is_listed, was_listed],
        ["kept", "added", "removed"],
        "",
    )
    assert (
        scores["list_change"].fillna("").tolist() == changes.tolist()
        and len(set(changes)) == 4
    )

    model_mtimes = get_file_mtimes(tmp_path / "out/model")
    monkeypatch.setattr(ChurnModel, "fit", None)
    assert to_sorted_pandas(
        updates.rescore_churn(spark, sample_dir, out.root), "customer_id"
    ).equals(scores)
    assert set(
        to_sorted_pandas(updates.outreach_table(out).read())["customer_id"]
    ) == set(scores["customer_id"][is_listed])

    shop = Shop(sample_dir, sales_dir=str(tmp_path / "cleaned"))
    cleaning.clean_sales(spark, sample_dir, shop.sales_dir)
    assert to_sorted_pandas(
        updates.rescore_churn(spark, shop, model_dir=out.path("model")), "customer_id"
    ).equals(scores)
    baseline_scores = to_sorted_pandas(
        churn.outreach_scoring(spark, shop, model_dir=out.path("model")), "customer_id"
    )
    assert (
        baseline_scores["churn_probability"].tolist()
        == scores["previous_probability"].dropna().tolist()
    )
    assert get_file_mtimes(tmp_path / "out/model") == model_mtimes
