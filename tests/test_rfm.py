"""Tests for customer RFM metrics and scores."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import Line, to_sorted_pandas, ledger, create_spark_df
from tillroll.operators import cleaning, rfm
from tillroll.plans.customers import run_features
from tillroll.sources.outputs import OutputFolder


def scores(spark, **metrics) -> pd.DataFrame:
    customers = pd.DataFrame(metrics).rename_axis("customer_id").reset_index()
    return to_sorted_pandas(
        rfm.with_scores(create_spark_df(spark, customers)), "customer_id"
    )


def test_recency_counts_full_days_not_calendar_days(spark):
    timestamps = {
        1: datetime(2020, 1, 1, 11),
        2: datetime(2020, 1, 1, 10),
        3: datetime(2020, 1, 2, 10),
    }
    lines_df = ledger(
        spark,
        [
            Line(customer_id=customer_id, invoice_date=ts)
            for customer_id, ts in timestamps.items()
        ],
    )
    rfm_df = rfm.build_rfm_table(
        cleaning.cap_prices_and_add_revenue(lines_df, fence=None)
    )
    assert {row.customer_id: row.recency for row in rfm_df.collect()} == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_scoring_breaks_frequency_ties_but_not_recency_ties(spark):
    actual = scores(
        spark,
        recency=[1, 1, 1, 1, 1, 2, 3],
        frequency=[1] * 7,
        monetary=[7.0, 6, 5, 4, 3, 2, 1],
    )
    assert actual["rfm_code"].tolist() == [
        "515",
        "515",
        "524",
        "533",
        "542",
        "151",
        "151",
    ]


def test_single_customer_scores_highest_on_recency_and_lowest_on_other_metrics(spark):
    assert scores(spark, recency=[1], frequency=[4], monetary=[9.0])[
        "rfm_code"
    ].tolist() == ["511"]


@pytest.mark.parametrize("size", [11, 36, 997])
def test_scores_match_pandas_qcut(spark, size):
    rng = np.random.default_rng(size)
    actual = scores(
        spark,
        recency=rng.integers(1, 700, size),
        frequency=rng.geometric(0.5, size),
        monetary=rng.lognormal(3, 1, size).round(),
    )
    assert (actual["r_score"] == 5 - pd.qcut(actual["recency"], 5, labels=False)).all()
    assert (
        actual["f_score"]
        == 1 + pd.qcut(actual["frequency"].rank(method="first"), 5, labels=False)
    ).all()
    assert (
        actual["m_score"]
        == 1 + pd.qcut(actual["monetary"].rank(method="first"), 5, labels=False)
    ).all()


def test_failed_validation_aborts_stage_before_writing(spark, tmp_path):
    sales_df = cleaning.cap_prices_and_add_revenue(
        ledger(spark, [Line(), Line(customer_id=2, quantity=-1)]), fence=None
    )
    with pytest.raises(rfm.RfmCheckError, match="1 with impossible monetary"):
        run_features(sales_df, OutputFolder(spark, str(tmp_path)))
    assert not list(tmp_path.iterdir())
