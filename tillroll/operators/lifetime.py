"""Customer lifetime value from a single Pareto/NBD model, fitted to all customers by maximum likelihood."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, pandas_udf

from tillroll.functions import pareto_nbd
from tillroll.functions.pareto_nbd import ParetoNbdParams
from tillroll.operators.revenue import aggregate_by_day
from tillroll.sources.scratch import checkpoint_table

HISTORY_COLUMNS = ("repeat_purchases", "span_days", "age_days")

# Parameters are optimised in log space to keep them positive.
_LOG_PARAM_LIMIT = 16.0
_FINITE_DIFFERENCE_STEP = 1e-3
_MAX_STEP = 2.0
_MIN_GAIN = 1e-7
_MAX_PASSES = 200


def build_purchase_histories(sales: DataFrame) -> DataFrame:
    """Compute each customer's repeat purchase days, days from first to last purchase, age in days and mean spend."""
    customers = checkpoint_table(
        aggregate_by_day(sales, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            (count("*") - 1).alias("repeat_purchases"),
            F.min("sale_date").alias("first"),
            F.max("sale_date").alias("last"),
            avg("revenue").alias("mean_spend"),
        )
    )
    return customers.select(
        "customer_id",
        "repeat_purchases",
        datediff("last", "first").alias("span_days"),
        (datediff(customers.agg(F.max("last")).scalar(), "first") + 1).alias(
            "age_days"
        ),
        "mean_spend",
    )


def _mean_log_likelihoods(
    history_counts: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Compute the mean log-likelihood for every row of log-parameters in ``candidates`` in a single pass."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *history, customer_counts = [
                column.to_numpy().astype(float) for column in batch.columns
            ]
            sums = [
                customer_counts
                @ pareto_nbd.log_likelihood(
                    ParetoNbdParams(*np.exp(log_params)), *history
                )
                for log_params in candidates
            ]
            columns = [
                np.arange(len(candidates)),
                np.array(sums),
                np.full(len(candidates), customer_counts.sum()),
            ]
            yield pa.record_batch(columns, names=["trial", "total", "customers"])

    sums = history_counts.mapInArrow(
        compute_partial_sums, "trial long, total double, customers double"
    )
    means = sums.groupBy("trial").agg(F.sum("total") / F.sum("customers")).collect()
    return np.array([mean for _, mean in sorted(means)])


def _newton_step(
    history_counts: DataFrame, log_params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean log-likelihood and Newton step at ``log_params``, using finite differences in one pass."""
    num_params = len(log_params)
    perturbations = _FINITE_DIFFERENCE_STEP * np.eye(num_params)
    index_pairs = list(combinations(range(num_params), 2))
    offsets = np.vstack(
        [
            np.zeros(num_params),
            perturbations,
            -perturbations,
            *[perturbations[i] + perturbations[j] for i, j in index_pairs],
        ]
    )
    (loglik,), forward, backward, pair_logliks = np.split(
        _mean_log_likelihoods(history_counts, log_params + offsets),
        [1, 1 + num_params, 1 + 2 * num_params],
    )
    hessian = np.diag(forward + backward - 2 * loglik)
    for (i, j), pair_loglik in zip(index_pairs, pair_logliks):
        hessian[i, j] = hessian[j, i] = pair_loglik - forward[i] - forward[j] + loglik
    # Treat the Hessian as negative definite so the step is an ascent direction even far from a maximum.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / _FINITE_DIFFERENCE_STEP**2)
    eigenbasis_step = (
        eigenvectors.T
        @ (forward - backward)
        / (2 * _FINITE_DIFFERENCE_STEP)
        / np.maximum(np.abs(eigenvalues), 1e-9)
    )
    return loglik, eigenvectors @ np.clip(eigenbasis_step, -_MAX_STEP, _MAX_STEP)


def fit_pareto_nbd(histories: DataFrame) -> ParetoNbdParams | None:
    """Return the maximum likelihood parameters, or None if there are no repeat purchases.

    Identical histories are evaluated only once.
    """
    mean_repeats, mean_age = histories.agg(
        avg("repeat_purchases"), avg("age_days")
    ).first()
    if not mean_repeats:
        return None
    num_partitions = histories.sparkSession.sparkContext.defaultParallelism
    history_counts = checkpoint_table(
        histories.groupBy(*HISTORY_COLUMNS).count().repartition(num_partitions)
    )
    log_params = np.log([1.0, mean_age / mean_repeats, 1.0, mean_age])
    best_loglik, step = _newton_step(history_counts, log_params)
    for _ in range(_MAX_PASSES):
        candidate = np.clip(log_params + step, -_LOG_PARAM_LIMIT, _LOG_PARAM_LIMIT)
        loglik, next_step = _newton_step(history_counts, candidate)
        gain = loglik - best_loglik
        if gain > 0:
            log_params = candidate
            best_loglik = loglik
            step = next_step
        else:
            step = step / 4
        if abs(gain) < _MIN_GAIN:
            break
    return ParetoNbdParams(*np.exp(log_params).tolist())


def lifetime_value(
    histories: DataFrame, model: ParetoNbdParams | None, horizon_days: int = 365
) -> DataFrame:
    """Add the model parameters, ``p_alive`` and expected purchases and revenue over the next ``horizon_days``."""
    prediction_schema = "struct<p_alive: double, expected_purchases: double>"

    @pandas_udf(prediction_schema)
    def predict(repeats: pd.Series, span: pd.Series, age: pd.Series) -> pd.DataFrame:
        repeats, span, age = (column.to_numpy(float) for column in (repeats, span, age))
        p_alive = pareto_nbd.p_alive(model, repeats, span, age)
        expected_purchases = p_alive * pareto_nbd.expected_purchases_if_alive(
            model, repeats, age, horizon_days
        )
        return pd.DataFrame(
            {"p_alive": p_alive, "expected_purchases": expected_purchases}
        )

    param_columns = [
        lit(getattr(model, name, None)).cast("double").alias(name)
        for name in ParetoNbdParams._fields
    ]
    return (
        histories.withColumn(
            "outlook",
            predict(*HISTORY_COLUMNS) if model else lit(None).cast(prediction_schema),
        )
        .select(*histories.columns, *param_columns, "outlook.*")
        .withColumn("expected_revenue", col("expected_purchases") * col("mean_spend"))
    )
