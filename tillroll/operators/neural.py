"""Global neural quantile model for monthly time series, with data-parallel training.

Each series is normalized by its recent sales, so low- and high-volume products can share one model. In every
epoch each shard runs the same number of gradient steps and Spark averages the weights; only those weights,
about a thousand values, are transferred between epochs. Examples are hash-partitioned into shards, so the
model does not depend on the cluster configuration.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    log1p,
    pandas_udf,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.dates import months_apart
from tillroll.functions.quantile_net import Examples, QuantileNet
from tillroll.operators.series import HORIZON_MONTHS, SEASON_MONTHS
from tillroll.session import run_concurrently
from tillroll.sources.scratch import stage
from tillroll.sources.tables import create_small_dataframe

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_HIDDEN_UNITS = 32
_EXAMPLES_PER_SHARD = 20_000
# Enough mini-batches for two passes over a full shard.
_STEPS_PER_EPOCH = 160
_INITIAL_LEARNING_RATE = 0.01


def _feature_columns() -> list[Column]:
    """Return the features: a year of scaled lags, series scale and age, active-month ratio and one-hot month."""
    scale = col("scale")
    lags = [col(f"lag_{lag}") for lag in range(SEASON_MONTHS)]
    return [
        *[log1p(revenue / scale) for revenue in lags],
        log1p(scale) / 10,
        least("age", lit(SEASON_MONTHS)) / SEASON_MONTHS,
        sum((revenue > 0).cast("double") for revenue in lags) / SEASON_MONTHS,
        *[
            (F.month("month_start") == month).cast("double")
            for month in range(1, SEASON_MONTHS + 1)
        ],
    ]


def _build_examples(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Build one example per series and month, with its features and the next ``horizon`` months of revenue."""
    series_window = Window.partitionBy(*keys).orderBy("month_start")
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    trailing_year = series_window.rowsBetween(1 - SEASON_MONTHS, 0)
    windowed = series.withColumns(
        {
            "scale": coalesce(
                avg(positive_revenue).over(trailing_year),
                avg(positive_revenue).over(series_window),
                lit(1.0),
            ),
            "age": row_number().over(series_window),
            "months_left": months_apart(
                "month_start", F.max("month_start").over(Window.partitionBy(*keys))
            ),
            "actuals": F.array(
                *[
                    lead("revenue", step + 1).over(series_window)
                    for step in range(horizon)
                ]
            ),
            **{
                f"lag_{lag}": F.lag("revenue", lag, 0.0).over(series_window)
                for lag in range(SEASON_MONTHS)
            },
        }
    )
    features = F.array(*_feature_columns()).alias("features")
    return windowed.select(
        *keys, "month_start", "months_left", "scale", "actuals", features
    )


def _as_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into one row of binary matrices to avoid per-example conversion in each epoch."""
    if batches := list(batches):
        shard = pa.Table.from_batches(batches)
        data = Examples(
            _as_matrix(shard["features"]),
            _as_matrix(shard["targets"]),
            shard["importance"].to_numpy(),
        )
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in data._asdict().items()}
        )


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Examples]:
    """Yield each shard written by ``_pack``, repeating its targets for every quantile."""
    for batch in batches:
        for shard in zip(*batch.columns):
            features, targets, importance = (
                np.frombuffer(blob.as_py()) for blob in shard
            )
            targets = np.repeat(
                targets.reshape(len(importance), -1), len(QUANTILES), axis=1
            )
            yield Examples(features.reshape(len(importance), -1), targets, importance)


def _train_epoch(
    shards: DataFrame,
    net: QuantileNet,
    start: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Run gradient descent from ``start`` on each shard and average the results, weighted by example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = np.zeros(len(start))
        num_examples = 0
        for examples in _deserialize_shards(batches):
            weighted_sum += net.descend(
                start, examples, learning_rate, _STEPS_PER_EPOCH, seed
            ) * len(examples.features)
            num_examples += len(examples.features)
        columns = [
            np.arange(len(start)),
            weighted_sum,
            np.full(len(start), num_examples),
        ]
        yield pa.record_batch(columns, names=["index", "weighted", "seen"])

    partial_sums = shards.mapInArrow(
        train_partition, "index long, weighted double, seen long"
    )
    means = (
        partial_sums.groupBy("index").agg(F.sum("weighted") / F.sum("seen")).collect()
    )
    return np.array([mean for _, mean in sorted(means)])


def _train(
    examples: DataFrame, keys: Sequence[str], net: QuantileNet, epochs: int, seed: int
) -> np.ndarray | None:
    """Train the network and return its weights, or None if there are no examples."""
    num_examples = examples.count()
    if not num_examples:
        return None
    shuffle_key = xxhash64(*keys, "month_start")
    scale = col("scale")
    targets = transform("actuals", lambda actual: actual / scale)
    shards = stage(
        examples.repartition(math.ceil(num_examples / _EXAMPLES_PER_SHARD), shuffle_key)
        .sortWithinPartitions(shuffle_key)
        # Weight by scale, as errors on best sellers cost more; the square root keeps the long tail from being ignored.
        .select("features", targets.alias("targets"), sqrt(scale).alias("importance"))
        .mapInArrow(_pack, "features binary, targets binary, importance binary")
    )
    weights = net.initial_weights(seed)
    for epoch in range(epochs):
        weights = _train_epoch(
            shards,
            net,
            weights,
            _INITIAL_LEARNING_RATE * (1 - epoch / epochs),
            seed + epoch,
        )
    return weights


def neural_forecast(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON_MONTHS,
    epochs: int = 10,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Forecast the 10th, 50th and 90th percentiles. All series must be gap-free and end in the same month.

    Phase 'future' forecasts the next months with a network trained on the full history. Phase 'holdout' forecasts
    the last observed months, excluded from its training data, and includes their ``actual`` revenue. A phase has no
    rows if no series is long enough to train on. Returns the forecasts and the ``weights`` of each phase's network.
    """
    examples = stage(_build_examples(series, keys, horizon))
    net = QuantileNet(
        len(_feature_columns()), _HIDDEN_UNITS, tuple(QUANTILES.values()) * horizon
    )
    months_left = col("months_left")
    holdout_months = {"future": 0, "holdout": horizon}
    train_sets = [
        examples.where(months_left >= horizon + months)
        for months in holdout_months.values()
    ]
    fits = run_concurrently(
        series.sparkSession,
        *[partial(_train, df, keys, net, epochs, seed) for df in train_sets],
    )
    weights = {
        phase: fit for phase, fit in zip(holdout_months, fits) if fit is not None
    }

    phase = when(months_left == 0, "future").when(months_left == horizon, "holdout")
    origins = examples.withColumn("phase", phase).where(
        col("phase").isin(list(weights))
    )
    model_rows = [
        (name, net.inputs, net.hidden, net.levels, fit) for name, fit in weights.items()
    ]
    schema = "phase string, inputs int, hidden int, levels array<double>, weights array<double>"
    return _predict(origins, keys, net, weights), create_small_dataframe(
        series.sparkSession, model_rows, schema
    )


def _predict(
    origins: DataFrame,
    keys: Sequence[str],
    net: QuantileNet,
    weights: Mapping[str, np.ndarray],
) -> DataFrame:
    @pandas_udf("array<double>")
    def predict(phases: pd.Series, features: pd.Series) -> pd.Series:
        inputs = np.stack(features)
        outputs = np.zeros((len(features), len(net.levels)))
        for phase, phase_weights in weights.items():
            outputs[phases == phase] = net.predict(
                phase_weights, inputs[phases == phase]
            )
        # Clip at zero because revenue is non-negative, and sort to prevent quantile crossing.
        quantiles = np.sort(
            np.maximum(outputs, 0).reshape(len(inputs), -1, len(QUANTILES))
        )
        return pd.Series(list(quantiles.reshape(len(inputs), -1)))

    step = col("step")
    return (
        origins.withColumn("outputs", predict("phase", "features"))
        .select("*", posexplode("actuals").alias("step", "actual"))
        .select(
            *keys,
            add_months("month_start", step + 1).alias("month_start"),
            "phase",
            "actual",
            *[
                (col("scale") * col("outputs")[step * len(QUANTILES) + index]).alias(
                    name
                )
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def quantile_scores(forecasts: DataFrame) -> DataFrame:
    """Compute each quantile's mean pinball loss and coverage (share of actuals at or below it), skipping nulls."""
    scores = []
    for name, level in QUANTILES.items():
        error = col("actual") - col(name)
        loss = greatest(level * error, (level - 1) * error)
        scores.append(
            build_struct(
                level=level,
                pinball_loss=avg(loss),
                coverage=avg((error <= 0).cast("int")),
            )
        )
    return aggregate_to_rows(forecasts, scores)
