"""Gap-filled revenue time series, one per key.

Inputs have one row per key and period, so window partitions are bounded by the number of periods,
regardless of skew in the underlying sales.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillroll.functions.dates import months_apart
from tillroll.operators.slicing import estimate_task_count
from tillroll.sources.scratch import checkpoint_table

SEASON_MONTHS = 12
HORIZON_MONTHS = 3


def _fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    period_diff: Callable[[Column, Column], Column],
    add_periods: Callable[[Column, Column], Column],
    end: Column | None = None,
) -> DataFrame:
    """Fill gaps without a join by exploding each row up to the next one; added periods have null values.

    Sparse series expand considerably, so repartition by key based on the expected output row count.
    """
    period = col(period_col)
    if keys:
        spans = series.groupBy(*keys).agg(
            F.min(period).alias("_first"), F.max(period).alias("_last")
        )
        lengths = spans.select(
            (
                period_diff(col("_first"), col("_last") if end is None else end) + 1
            ).alias("rows")
        )
        series = series.repartition(
            estimate_task_count(
                series.sparkSession, lengths.agg(F.sum("rows")).first()[0] or 0
            ),
            *keys,
        )
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    gap = coalesce(
        period_diff(period, next_period) - 1,
        lit(0) if end is None else period_diff(period, end),
    )
    value_cols = [name for name in series.columns if name not in (*keys, period_col)]
    return (
        series.withColumn("gap", gap)
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            *keys,
            add_periods(period, col("step")).alias(period_col),
            *[when(col("step") == 0, col(name)).alias(name) for name in value_cols],
        )
    )


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill missing days between each key's first and last ``sale_date`` with zeros."""
    filled = _fill_gaps(
        daily, keys, "sale_date", lambda start, end: datediff(end, start), date_add
    )
    return filled.fillna(0, [name for name in filled.columns if name not in keys])


def fill_missing_months(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill missing months between each key's first and last ``month_start`` with nulls."""
    return _fill_gaps(monthly, keys, "month_start", months_apart, add_months)


def fill_missing_months_to_end(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing months with zeros, from each key's first month to the latest month across all keys."""
    monthly = checkpoint_table(monthly)
    last_month = monthly.agg(F.max("month_start")).scalar()
    filled = _fill_gaps(
        monthly, keys, "month_start", months_apart, add_months, last_month
    )
    return filled.fillna(0, [name for name in filled.columns if name not in keys])


def with_holdout(
    series: DataFrame,
    keys: Sequence[str],
    test_months: int = HORIZON_MONTHS,
    min_train_months: int = SEASON_MONTHS,
) -> DataFrame:
    """Add a train/test ``data_split`` to a gap-filled monthly series, holding out up to the last ``test_months``.

    At least ``min_train_months`` remain for training. The split is null for series too short for a holdout.
    """
    key_window = Window.partitionBy(*keys)
    available_months = count("*").over(key_window) - min_train_months
    months_from_end = months_apart("month_start", F.max("month_start").over(key_window))
    split = when(
        months_from_end < least(available_months, lit(test_months)), "test"
    ).otherwise("train")
    return series.withColumn("data_split", when(available_months > 0, split))


def aggregate_monthly_history(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate gap-filled months to one row per key, with ``last_month`` and chronological revenue ``history``."""
    history = sort_array(collect_list(struct("month_start", "revenue")))["revenue"]
    return series.groupBy(*keys).agg(
        F.max("month_start").alias("last_month"), history.alias("history")
    )
