"""Distances between points, as expressions and as array arithmetic inside tasks."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, expr

from tillroll.functions.aggregates import build_struct
from tillroll.functions.numbers import sql_double


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    """The squared Euclidean distance from the point in ``columns`` to a fixed centre."""
    gaps = [
        f"`{name}` - {sql_double(coordinate)}"
        for name, coordinate in zip(columns, centre, strict=True)
    ]
    return expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))


def argmin_distance(distances: Mapping[int, Column]) -> Column:
    """A struct of the smallest ``distance`` and its ``cluster_id``, the lowest id on ties."""
    options = [
        build_struct(distance=distance, cluster_id=cluster_id)
        for cluster_id, distance in distances.items()
    ]
    return array_min(
        array(*options).cast("array<struct<distance: double, cluster_id: bigint>>")
    )


def nearest_centre(
    columns: Sequence[str], centres: Mapping[int, Sequence[float]]
) -> Column:
    """A struct of the squared ``distance`` to the nearest centre and its ``cluster_id``; null without any."""
    return argmin_distance(
        {
            cluster_id: squared_distance(columns, centre)
            for cluster_id, centre in centres.items()
        }
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The matrix of squared distances, with a row per point and a column per centre."""
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def cluster_sums(labels: np.ndarray, values: np.ndarray, clusters: int) -> np.ndarray:
    """The column sums of ``values`` per label, with a row for each of ``clusters``."""
    return np.column_stack(
        [np.bincount(labels, column, clusters) for column in values.T]
    )
