"""Tests for the Pareto/NBD model against numerical integration and simulated customers."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    Line,
    expected,
    to_sorted_pandas,
    create_spark_df,
    write_tables,
)
from tillroll.functions import pareto_nbd
from tillroll.functions.pareto_nbd import ParetoNbdParams
from tillroll.operators import lifetime
from tillroll.plans.customers import customer_lifetime_value


@pytest.mark.parametrize(
    "model",
    [(0.6, 30, 0.8, 400), (5, 0.01, 0.05, 0.02), (0.1, 900, 40, 9000), (1, 10, 1, 10)],
)
@pytest.mark.parametrize(
    "repeats, span, age",
    [(0, 0, 1), (0, 0, 1400), (3, 90, 700), (1399, 1399, 1400), (600, 600, 1400)],
)
def test_formulas_match_numerical_integration(model, repeats, span, age):
    r, alpha, s, beta = model
    dropout_times = span + np.concatenate(
        [[0], np.geomspace(1e-9, age - span, 100_000)]
    )
    log_density = (
        math.log(s)
        - (r + repeats) * np.log(alpha + dropout_times)
        - (s + 1) * np.log(beta + dropout_times)
    )
    log_dropout = log_density[0] + math.log(
        np.trapezoid(np.exp(log_density - log_density[0]), dropout_times)
    )
    log_alive = -(r + repeats) * math.log(alpha + age) - s * math.log(beta + age)
    log_total = np.logaddexp(log_alive, log_dropout)
    constant = (
        math.lgamma(r + repeats)
        - math.lgamma(r)
        + r * math.log(alpha)
        + s * math.log(beta)
    )

    history = np.array([[repeats], [span], [age]], float)
    assert pareto_nbd.log_likelihood(
        ParetoNbdParams(*model), *history
    ) == pytest.approx(constant + log_total, abs=1e-5)
    assert pareto_nbd.p_alive(ParetoNbdParams(*model), *history) == pytest.approx(
        math.exp(log_alive - log_total), rel=1e-5
    )


def test_fit_is_at_least_as_likely_as_true_params_and_predicts_holdout_year(spark):
    rng = np.random.default_rng(9)
    true_params = ParetoNbdParams(1.2, 40.0, 0.9, 300.0)
    rows = []
    for age in rng.integers(200, 900, 4000):
        lifespan = min(
            rng.exponential(
                1 / rng.gamma(true_params.dropout_shape, 1 / true_params.dropout_rate)
            ),
            age + 365,
        )
        purchases_per_day = rng.gamma(
            true_params.purchase_shape, 1 / true_params.purchase_rate
        )
        purchase_times = rng.uniform(
            0, lifespan, rng.poisson(purchases_per_day * lifespan)
        )
        rows.append(
            (
                (purchase_times < age).sum(),
                purchase_times[purchase_times < age].max(initial=0),
                age,
                (purchase_times >= age).sum(),
            )
        )
    customers = pd.DataFrame(
        rows, columns=[*lifetime.HISTORY_COLUMNS, "bought_later"]
    ).assign(mean_spend=2.0)

    model = lifetime.fit_pareto_nbd(create_spark_df(spark, customers))
    history = customers[list(lifetime.HISTORY_COLUMNS)].to_numpy(float).T
    assert (
        pareto_nbd.log_likelihood(model, *history).sum()
        >= pareto_nbd.log_likelihood(true_params, *history).sum()
    )
    predictions = to_sorted_pandas(
        lifetime.lifetime_value(create_spark_df(spark, customers), model)
    )
    assert predictions["expected_purchases"].sum() == pytest.approx(
        predictions["bought_later"].sum(), rel=0.1
    )
    assert predictions["expected_revenue"].equals(2 * predictions["expected_purchases"])


def test_job_counts_distinct_purchase_days_and_maximizes_likelihood(spark, odd_dir):
    sales = expected(odd_dir, "clean_sales").assign(
        day=lambda pdf: pdf["invoice_date"].dt.normalize()
    )
    purchase_days = sales.groupby("customer_id")["day"]
    total_spend = sales.groupby("customer_id")["line_revenue"].sum()
    actual = to_sorted_pandas(customer_lifetime_value(spark, odd_dir), "customer_id")
    assert actual["repeat_purchases"].tolist() == (purchase_days.nunique() - 1).tolist()
    assert (
        actual["span_days"].tolist()
        == (purchase_days.max() - purchase_days.min()).dt.days.tolist()
    )
    assert (
        actual["age_days"].tolist()
        == ((sales["day"].max() - purchase_days.min()).dt.days + 1).tolist()
    )
    assert actual["mean_spend"].tolist() == pytest.approx(
        (total_spend / purchase_days.nunique()).tolist()
    )
    assert np.isfinite(actual).all(axis=None)

    fitted_params = actual[list(ParetoNbdParams._fields)].to_numpy()[0]
    history = actual[list(lifetime.HISTORY_COLUMNS)].to_numpy(float).T
    fitted_log_likelihood = pareto_nbd.log_likelihood(
        ParetoNbdParams(*fitted_params), *history
    ).mean()
    for factors in np.random.default_rng(10).lognormal(0, 0.2, (200, 4)):
        assert (
            pareto_nbd.log_likelihood(
                ParetoNbdParams(*fitted_params * factors), *history
            ).mean()
            <= fitted_log_likelihood + 1e-4
        )


def test_skips_model_fit_without_repeat_customers(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=[Line("1"), Line("2")])
    assert customer_lifetime_value(spark, data_dir).collect() == [
        (1, 0, 0, 1, 4.0, *[None] * 7)
    ]
