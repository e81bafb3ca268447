"""Running totals, ranks and medians over groups of any size.

An unpartitioned window, or a window over one heavily skewed key, runs in a single task. These operators instead
range-partition the data, apply the window within each partition, and add the totals of preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import round_money
from tillroll.sources.scratch import checkpoint_table


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``<name>_so_far`` and a group total ``<name>_total`` for each amount, per ``by`` group.

    Rows that tie on ``order_by`` get the same running sum and land in the same partition, so pre-aggregate
    large ties. Amounts and ``by`` columns must not be null.
    """
    amount_cols = {name: F.col(f"_{name}") for name in amounts}
    # Range bounds are sampled, so checkpoint to ensure both consumers below see the same partitions.
    partitioned = checkpoint_table(
        df.withColumns({f"_{name}": amount for name, amount in amounts.items()})
        .repartitionByRange(*by, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last group can cross its boundaries, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(col).alias(f"_{name}") for name, col in amount_cols.items()])
        .select(
            *partition_keys,
            F.count("*").over(group_window).alias("_slices"),
            *[
                F.sum(col).over(preceding_window).alias(f"_{name}_earlier")
                for name, col in amount_cols.items()
            ],
            *[
                F.sum(col).over(group_window).alias(f"_{name}_total")
                for name, col in amount_cols.items()
            ],
        )
        .filter(F.col("_slices") > 1)
    )
    running_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    partition_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name, col in amount_cols.items():
        total_cols.append(
            (zeroifnull(f"_{name}_earlier") + F.sum(col).over(running_window)).alias(
                f"{name}_so_far"
            )
        )
        total_cols.append(
            coalesce(f"_{name}_total", F.sum(col).over(partition_window)).alias(
                f"{name}_total"
            )
        )
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    return repartitioned.join(broadcast(offsets), partition_keys, "left").select(
        *df.columns, *total_cols
    )


def grouped_median(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact interpolated ``median`` and the ``size`` of each group.

    ``counts`` has one row per group and distinct ``value``, with its frequency in ``rows``.
    """
    ranked = with_running_totals(counts, ["value"], {"rows": F.col("rows")}, by)
    twice_running_count = 2 * F.col("rows_so_far")
    group_size = F.col("rows_total")
    lower = F.min(when(twice_running_count >= group_size, F.col("value")))
    upper = F.min(when(twice_running_count > group_size, F.col("value")))
    return ranked.groupBy(*by).agg(
        F.max(group_size).alias("size"), ((lower + upper) / 2).alias("median")
    )


def revenue_sort_order(tie_break: str) -> list[Column]:
    """Return the sort order for revenue rankings: rounded revenue descending, then ``tie_break`` by code point."""
    return [round_money("revenue").desc(), F.col(tie_break).asc()]


def top_by_revenue(df: DataFrame, tie_break: str, count: int) -> DataFrame:
    """Return the top ``count`` rows by revenue, with a 1-based ``revenue_rank``."""
    order_by = revenue_sort_order(tie_break)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(rank.alias("revenue_rank"), "*")


def average_rank(order_by: Column) -> Column:
    """Rank rows, giving ties their average rank. Unpartitioned, so only for small tables such as clusters."""
    window = Window.orderBy(order_by)
    return (F.rank().over(window) + F.count("*").over(window)) / 2
