"""K-means for large, low-dimensional datasets.

MLlib's estimator does not accept initial centroids and fits one model at a time, so sixty restarts would scan the
points about two thousand times. This module runs the restarts on an adaptive grid summary of the points, then
refines the best models on the full dataset, with one pass per iteration shared by all models.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.functions.geometry import cluster_sums, nearest_centre, squared_distances
from tillroll.operators.cells import build_adaptive_grid

# Floating-point sums vary slightly between passes; a centroid shift below this means no point changed cluster.
CONVERGENCE_TOLERANCE = 1e-24

_INITIAL_GRID_STEPS = 40
# Maximum ratio of within-cell inertia to total inertia for the grid used to compare restarts.
_MAX_CELL_INERTIA_RATIO = 0.04


@dataclass(frozen=True)
class Clustering:
    """The centroid, point count and inertia (sum of squared distances to the centroid) of each cluster."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centroids in proportion to weighted squared distance from the nearest one already chosen."""
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centroids) < k:
        sampling_weights = (
            weights * squared_distances(points, centroids).min(axis=1)
            + np.finfo(float).tiny
        )
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    return centroids


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iterations: int
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations on the grid cells and return the cost and centroids."""
    weighted = np.column_stack([weights, points * weights[:, None]])
    for _ in range(max_iterations):
        distances = squared_distances(points, centroids)
        sums = cluster_sums(distances.argmin(axis=1), weighted, len(centroids))
        new_centroids = np.divide(
            sums[:, 1:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return weights @ distances.min(axis=1), centroids


def select_initial_centroids(
    points: DataFrame,
    k_values: Sequence[int],
    starts: int,
    max_iterations: int,
    seed: int,
) -> dict[int, np.ndarray]:
    """For each k, return the best centroids from ``starts`` restarts on a grid summary of all ``points``.

    Grid cells are split until within-cell inertia is a small fraction of the total inertia at the largest k.
    This takes a few thousand cells, regardless of the number of points.
    """

    def find_best_fit(cells: pd.DataFrame, k: int) -> tuple[float, np.ndarray]:
        means = np.stack(cells["centre"])
        weights = cells["size"].to_numpy(float)
        rng = np.random.default_rng([seed, k])
        initial_centroids = [
            _init_kmeans_plus_plus(means, weights, k, rng) for _ in range(starts)
        ]
        return min(
            (
                _run_weighted_lloyd(means, weights, centroids, max_iterations)
                for centroids in initial_centroids
            ),
            key=lambda result: result[0],
        )

    def flag_cells_to_split(cells: pd.DataFrame) -> np.ndarray:
        cell_inertia = (cells["size"] * cells["spread"]).to_numpy()
        inertia_limit = _MAX_CELL_INERTIA_RATIO * (
            find_best_fit(cells, max(k_values))[0] + cell_inertia.sum()
        )
        return (cell_inertia.sum() > inertia_limit) & (
            cell_inertia > inertia_limit / len(cell_inertia)
        )

    grid = build_adaptive_grid(
        points, points.columns, (), _INITIAL_GRID_STEPS, flag_cells_to_split
    )
    return {k: find_best_fit(grid, k)[1] for k in k_values}


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in batch.columns])


def _run_lloyd_iteration(
    points: DataFrame, models: Mapping[int, np.ndarray]
) -> dict[int, Clustering]:
    """Run one Lloyd iteration for every model. Only per-cluster sums are shuffled, never the points."""
    num_dimensions = len(points.columns)
    sum_columns = ["size", "cost", *[f"sum_{axis}" for axis in range(num_dimensions)]]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _as_matrix(batch)
            for model_id, centroids in models.items():
                distances = squared_distances(matrix, centroids)
                values = np.column_stack(
                    [np.ones(len(matrix)), distances.min(axis=1), matrix]
                )
                sums = cluster_sums(distances.argmin(axis=1), values, len(centroids))
                keys = [np.full(len(centroids), model_id), np.arange(len(centroids))]
                yield pa.record_batch(
                    [*keys, *sums.T], names=["model", "cluster", *sum_columns]
                )

    schema = ", ".join(
        ["model long", "cluster long", *[f"{name} double" for name in sum_columns]]
    )
    rows = sorted(
        points.mapInArrow(compute_partial_sums, schema)
        .groupBy("model", "cluster")
        .sum(*sum_columns)
        .collect()
    )
    clusterings = {}
    for model_id, centroids in models.items():
        sums = np.array(
            [row[2:] for row in rows if row.model == model_id]
            or np.zeros((len(centroids), len(sum_columns)))
        )
        sizes, cost = sums[:, 0], sums[:, 1]
        means = np.divide(
            sums[:, 2:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )
        inertia = np.maximum(cost - sizes * ((means - centroids) ** 2).sum(axis=1), 0.0)
        clusterings[model_id] = Clustering(means, sizes.astype(np.int64), inertia)
    return clusterings


def fit_kmeans(
    points: DataFrame,
    starts: Mapping[int, np.ndarray],
    max_iterations: int,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm on materialised ``points`` from each set of initial centroids in ``starts``.

    A model converges when the sum of its squared centroid shifts is at most ``tolerance``. Ties go to the
    centroid with the lower index, and the centroid of an empty cluster is left unchanged.
    """
    active_models, results = dict(starts), {}
    for _ in range(max_iterations):
        if not active_models:
            break
        clusterings = _run_lloyd_iteration(points, active_models)
        results.update(clusterings)
        active_models = {
            model_id: clustering.centres
            for model_id, clustering in clusterings.items()
            if ((clustering.centres - active_models[model_id]) ** 2).sum() > tolerance
        }
    return results


def fit(
    points: DataFrame,
    k_values: Sequence[int],
    starts: int,
    max_iterations: int,
    seed: int = 42,
    tolerance: float = 1e-4,
) -> dict[int, Clustering]:
    """Fit one model per k on materialised, standardised ``points``; requires at least k distinct points."""
    results = fit_kmeans(
        points,
        select_initial_centroids(points, k_values, starts, max_iterations, seed),
        max_iterations,
        tolerance,
    )
    for k in k_values:
        for _ in range(k):
            if results[k].sizes.all():
                break
            # Reinitialise an empty cluster at the point farthest from its nearest centroid.
            centroids = results[k].centres.copy()
            nearest_distance = nearest_centre(
                points.columns, dict(enumerate(centroids))
            )["distance"]
            centroids[results[k].sizes.argmin()] = points.orderBy(
                nearest_distance.desc(), *points.columns
            ).first()
            results.update(
                fit_kmeans(points, {k: centroids}, max_iterations, tolerance)
            )
    return results


def assign_clusters(points: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """Return one row per point and ``model``, with the index of the nearest centroid as ``cluster_id``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _as_matrix(batch)
            for model_id, centroids in models.items():
                cluster_ids = squared_distances(matrix, centroids).argmin(axis=1)
                with_model = batch.append_column(
                    "model", pa.array(np.full(len(matrix), model_id, np.int32))
                )
                yield with_model.append_column("cluster_id", pa.array(cluster_ids))

    schema = ", ".join(
        [*[f"{name} double" for name in points.columns], "model int", "cluster_id long"]
    )
    return points.mapInArrow(label_batches, schema)
