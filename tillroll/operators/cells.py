"""Summarize large point sets with an adaptive grid whose cells are refined to the required resolution."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    var_pop,
    when,
    width_bucket,
    xxhash64,
)

from tillroll.sources.tables import create_small_dataframe

MAX_CELLS = 2_000_000

_REFINEMENT_STEPS = 4


def cell_stat_columns(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a group's size, centroid and mean squared distance to the centroid."""
    return [
        count("*").alias("size"),
        array(*[avg(name) for name in columns]).alias("centre"),
        sum(var_pop(name) for name in columns).alias("spread"),
    ]


def build_adaptive_grid(
    points: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    num_buckets: int,
    needs_refinement: Callable[[pd.DataFrame], np.ndarray],
) -> pd.DataFrame:
    """Return summary statistics for grid cells covering all points in each ``by`` group.

    Each group's bounding box is split into ``num_buckets`` per dimension. Later passes subdivide the cells flagged by
    ``needs_refinement`` within their own bounding boxes, adapting the resolution to dense clusters and outliers.
    """
    points = points.select(*by, *columns, xxhash64(lit(0), *by).alias("cell"))
    cells = _shapes(points, columns, by)
    split_mask = cells["can_split"]
    while split_mask.any():
        bounds = cells.loc[split_mask, ["cell", "low", "high"]].itertuples(index=False)
        bounds = create_small_dataframe(
            points.sparkSession,
            bounds,
            "cell long, low array<double>, high array<double>",
        )
        joined = points.join(broadcast(bounds), "cell", "left")
        should_split = col("low").isNotNull()
        bucket_ids = [
            least(
                width_bucket(name, col("low")[axis], col("high")[axis], num_buckets),
                lit(num_buckets),
            )
            for axis, name in enumerate(columns)
        ]
        joined = joined.withColumn(
            "cell",
            when(should_split, xxhash64("cell", *bucket_ids)).otherwise(col("cell")),
        )
        cells = pd.concat(
            [cells[~split_mask], _shapes(joined.where(should_split), columns, by)]
        )
        cells = cells.sort_values("cell", ignore_index=True)
        points, num_buckets, split_mask = (
            joined.drop("low", "high"),
            _REFINEMENT_STEPS,
            cells["can_split"] & needs_refinement(cells),
        )
    return cells[[*by, "size", "centre", "spread"]]


def _shapes(
    points: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> pd.DataFrame:
    low, high = (array(*map(agg_func, columns)) for agg_func in (F.min, F.max))
    bounds_aggs = [
        low.alias("low"),
        high.alias("high"),
        (low != high).alias("can_split"),
    ]
    cell_stats = (
        points.groupBy(*by, "cell")
        .agg(*cell_stat_columns(columns), *bounds_aggs)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(cell_stats) > MAX_CELLS:
        raise ValueError(
            f"expected at most {MAX_CELLS} cells; the points have too many groups or dimensions"
        )
    return cell_stats.to_pandas()
