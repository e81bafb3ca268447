"""Connected components of an edge list, using the large-star/small-star algorithm (Kiveris et al. 2014)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillroll.sources.scratch import stage


def connected_components(df: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each non-root ``id`` with its ``component``, the smallest id in its connected component.

    ``df`` is an edge list with two id columns. Each iteration contracts the edges within bounded-size partitions,
    then runs large-star and small-star steps to merge components across partitions. Every iteration is
    materialised, so losing an executor requires recomputing at most one.
    """
    id_cols = df.columns
    edges_df = df.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("component")
    )
    edges_df = stage(edges_df.filter(col("id") != col("component")))
    while num_partitions := math.ceil(edges_df.count() / links_per_task):
        edges_df = stage(
            edges_df.repartition(num_partitions).mapInArrow(
                _contract_edges, "id long, component long"
            )
        )
        if num_partitions == 1 or _is_star_forest(edges_df):
            break
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df


def with_component(
    df: DataFrame, components_df: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Add each row's ``component``, defaulting to its own id if it is not connected to a smaller one."""
    joined_df = df.join(components_df.withColumnRenamed("id", id_col), id_col, "left")
    return joined_df.withColumn("component", coalesce("component", id_col))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Apply union-find to the new edges and return updated ``roots``, the smallest index in each node's component."""
    roots = roots.copy()
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        ids, inverse = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = ids[union_components(np.arange(len(ids)), *inverse.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[roots != ids], "component": roots[roots != ids]}
        )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("component").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("id", "component"),
        "component",
        "left",
    )
    return joined_df.select("id", coalesce("least", "component").alias("component"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("component") == col("least"), col("id")).otherwise(col("component"))
    joined_df = edges_df.join(_min_neighbours(edges_df), "id")
    return joined_df.select(src.alias("id"), col("least").alias("component")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every id points to a single root that has no outgoing edges."""
    nodes_df = edges_df.select("id", lit(1).alias("out"), lit(0).alias("into"))
    nodes_df = nodes_df.union(edges_df.select("component", lit(0), lit(1)))
    return (
        nodes_df.groupBy("id")
        .agg((F.sum("out") + F.max("into")).alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
