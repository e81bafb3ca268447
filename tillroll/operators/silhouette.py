"""Silhouette scores computed in time linear in the number of points, without pairwise point distances."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.geometry import (
    argmin_distance,
    squared_distance,
    squared_distances,
)
from tillroll.operators.cells import build_adaptive_grid, cell_stat_columns
from tillroll.sources.tables import collect_bounded, create_small_dataframe

MAX_CLUSTERS = 1000

_CLUSTER_KEYS = ["model", "cluster_id"]
_INITIAL_GRID_STEPS = 16
_MAX_APPROXIMATION_ERROR = 0.03
_CELLS_PER_BLOCK = 256


def _silhouette_coefficient(intra: Column, inter: Column) -> Column:
    return when(
        inter.isNotNull(), zeroifnull(try_divide(inter - intra, greatest(intra, inter)))
    )


def squared_silhouette(clustered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each point's ``neighbour_id`` and its exact ``silhouette`` using squared Euclidean distance.

    The mean squared distance to a cluster's points is the squared distance to its centre plus its total variance.
    """
    cluster_stats = collect_bounded(
        clustered.groupBy("cluster_id").agg(*cell_stat_columns(columns)),
        MAX_CLUSTERS,
        "clusters",
    )
    intra_distances = [lit(None).cast("double")]
    inter_distances = {}
    for cluster in cluster_stats:
        is_member = col("cluster_id") == cluster.cluster_id
        distance = squared_distance(columns, cluster.centre) + cluster.spread
        if cluster.size > 1:
            intra_distances.append(
                when(is_member, distance * (cluster.size / (cluster.size - 1)))
            )
        if len(cluster_stats) > 1:
            inter_distances[cluster.cluster_id] = when(is_member, math.inf).otherwise(
                distance
            )
    neighbour = col("neighbour")
    return (
        clustered.withColumns(
            {
                "own": coalesce(*intra_distances),
                "neighbour": argmin_distance(inter_distances),
            }
        )
        .withColumn("neighbour_id", neighbour["cluster_id"])
        .withColumn(
            "silhouette", _silhouette_coefficient(col("own"), neighbour["distance"])
        )
        .drop("own", "neighbour")
    )


def _find_cells_to_split(cells: pd.DataFrame) -> np.ndarray:
    """Return a mask of the grid cells to split in clusters whose approximation error is too high.

    Approximating points by their cell adds a relative error to their mean distance to other points. The error
    grows with the squared ratio of the cell radius to that distance.
    """
    split_mask = np.zeros(len(cells), dtype=bool)
    for indices in cells.groupby(_CLUSTER_KEYS).indices.values():
        centres = np.stack(cells["centre"].to_numpy()[indices])
        variances = cells["spread"].to_numpy()[indices]
        weights = (
            cells["size"].to_numpy()[indices] / cells["size"].to_numpy()[indices].sum()
        )
        distances = np.linalg.norm(centres - weights @ centres, axis=1)
        errors = (
            weights
            * variances
            / (
                np.maximum(distances, weights @ distances) ** 2
                + variances
                + np.finfo(float).tiny
            )
        )
        split_mask[indices] = (errors.sum() > _MAX_APPROXIMATION_ERROR) & (
            errors > _MAX_APPROXIMATION_ERROR / len(indices)
        )
    return split_mask


def _summarize_clusters(clustered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return grid cell statistics for each cluster, with all cluster ids of its model in ``siblings``."""
    cells = build_adaptive_grid(
        clustered, columns, _CLUSTER_KEYS, _INITIAL_GRID_STEPS, _find_cells_to_split
    )
    cluster_ids_by_model = cells.groupby("model")["cluster_id"].unique()
    rows = cells.assign(siblings=cells["model"].map(cluster_ids_by_model)).itertuples(
        index=False
    )
    schema = "model int, cluster_id long, size long, centre array<double>, spread double, siblings array<long>"
    return create_small_dataframe(clustered.sparkSession, rows, schema)


def _cluster_silhouette(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Estimate one cluster's mean silhouette from the grid cells of all clusters in its model."""
    model, target_id = key
    cluster_ids, labels = np.unique(cells["cluster_id"], return_inverse=True)
    centres = np.stack(cells["centre"])
    variances = cells["spread"].to_numpy()
    member_counts = np.eye(len(cluster_ids))[labels] * cells[["size"]].to_numpy()
    sizes = member_counts.sum(axis=0)
    target_idx = cluster_ids.searchsorted(target_id)
    result = {
        "model": [model],
        "cluster_id": [target_id],
        "customers": [int(sizes[target_idx])],
    }
    if len(cluster_ids) == 1 or sizes[target_idx] == 1:
        return pd.DataFrame(
            {**result, "silhouette": [np.nan if len(cluster_ids) == 1 else 0.0]}
        )

    target_cells = np.flatnonzero(labels == target_idx)
    silhouette_sum = 0.0
    for block in np.array_split(
        target_cells, math.ceil(len(target_cells) / _CELLS_PER_BLOCK)
    ):
        # Only variance orthogonal to the line between two cells increases their mean distance.
        orthogonal_variance = (variances[block, None] + variances) * (
            1 - 1 / centres.shape[1]
        )
        distance_sums = (
            np.sqrt(squared_distances(centres[block], centres) + orthogonal_variance)
            @ member_counts
        )
        intra_distances = distance_sums[:, target_idx] / (sizes[target_idx] - 1)
        inter_distances = np.delete(distance_sums / sizes, target_idx, axis=1).min(
            axis=1
        )
        denominator = np.maximum(
            np.maximum(intra_distances, inter_distances), np.finfo(float).tiny
        )
        silhouette_sum += member_counts[block, target_idx] @ (
            (inter_distances - intra_distances) / denominator
        )
    return pd.DataFrame({**result, "silhouette": [silhouette_sum / sizes[target_idx]]})


def euclidean_silhouette(clustered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the mean Euclidean silhouette per ``cluster_id`` and overall per ``model``.

    Every point contributes through its grid cell. Cells are split until the error in mean distances is within
    1-2%, which takes about a thousand cells per cluster, regardless of cluster size or outliers.
    """
    cells = (
        _summarize_clusters(clustered, columns)
        .withColumn("target", explode("siblings"))
        .drop("siblings")
    )
    parallelism = clustered.sparkSession.sparkContext.defaultParallelism
    cluster_scores = (
        cells.repartition(min(parallelism, MAX_CLUSTERS), "model", "target")
        .groupBy("model", "target")
        .applyInPandas(
            _cluster_silhouette,
            "model int, cluster_id long, customers long, silhouette double",
        )
    )
    model_window = Window.partitionBy("model")
    overall = F.sum(col("silhouette") * col("customers")).over(model_window) / F.sum(
        "customers"
    ).over(model_window)
    return cluster_scores.withColumn("overall_silhouette", overall)
