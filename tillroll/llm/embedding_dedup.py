"""Find near-duplicate embeddings with an exact cosine similarity self-join, using dual traversal of cover trees.

Identical vectors are deduplicated first. Each label's remaining vectors are sorted by orthant and partitioned into
cells of bounded size, each with its own cover tree. Spark descends a hierarchy of bounding balls over the cells to
find candidate cell pairs, and a task then traverses each pair's trees. Tasks return link counts and a spanning
forest rather than vector pairs.

Pruning depends on structure in the data. For uniformly distributed high-dimensional vectors, the cost is quadratic
in a label's size, as for any exact method, but the load stays balanced and memory use stays bounded.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exists,
    first,
    floor,
    forall,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.components import (
    connected_components,
    union_components,
    with_component,
)
from tillroll.llm.corpus import deduplicate_by_id
from tillroll.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    normalise_rows,
    find_similar_node_pairs,
)
from tillroll.operators.ordering import with_running_totals
from tillroll.sources.scratch import checkpoint_table, stage

FAN_OUT = 16


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.98, cell_values: int = 1 << 18
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the smallest id in the connected component)
    and a ``kept`` flag. A row is never linked if its label is null or its ``embedding`` is null, empty, all zeros
    or contains a null or non-finite value. Vectors of different dimensions are never linked to each other. Rows
    with a null id are dropped and the rest are deduplicated by id. ``cell_values`` limits the number of scalar
    values per tree and does not affect the result.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    space_key = when(is_valid, struct("label", size(vector).alias("dimensions")))
    content_hash = xxhash64("label", vector)
    vectors = stage(
        deduplicate_by_id(
            embeddings,
            "vec_id",
            content_hash,
            space_key.alias("space"),
            vector.alias("vector"),
        )
    )
    valid_vectors = vectors.filter(col("space").isNotNull())
    points = stage(
        valid_vectors.groupBy("space", "vector").agg(
            F.min("id").alias("point"), count("*").alias("weight")
        )
    )

    trees = checkpoint_table(_build_cell_trees(points, cell_values))
    cell_pairs = _find_candidate_cell_pairs(stage(trees.drop("tree")), threshold)
    for side in ("left", "right"):
        side_trees = trees.select(
            "space", col("node").alias(side), col("tree").alias(f"{side}_tree")
        )
        cell_pairs = cell_pairs.join(side_trees.hint("merge"), ["space", side])
    partial_links = stage(
        cell_pairs.mapInArrow(
            partial(_traverse_tree_pairs, threshold),
            "point long, links long, root long",
        )
    )

    link_counts = partial_links.groupBy("point").agg(
        (F.sum("links") - 1).alias("n_links")
    )
    link_counts = with_component(
        link_counts,
        connected_components(partial_links.select("point", "root")),
        "point",
    )
    valid_results = valid_vectors.join(
        points.join(link_counts, "point"), ["space", "vector"]
    ).select("id", "n_links", "component")
    invalid_results = vectors.filter(col("space").isNull()).select("id", lit(0), "id")
    results = valid_results.union(invalid_results).toDF(
        "vec_id", "n_links", "component_id"
    )
    return results.withColumn("kept", col("vec_id") == col("component_id"))


def _build_cell_trees(points: DataFrame, cell_values: int) -> DataFrame:
    """Return one row per cell with its ``space``, index (``node``), ``centre``, ``radius`` and serialised ``tree``."""

    def build_tree(cell: pa.Table) -> pa.Table:
        vectors = (
            cell["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(cell.num_rows, -1)
        )
        tree = CoverTree.build(
            vectors, cell["point"].to_numpy(), cell["weight"].to_numpy()
        )
        columns = {
            "centre": list(normalise_rows(tree.vectors[:1])),
            "radius": tree.radii[:1],
            "tree": [tree.to_bytes()],
        }
        return pa.table(
            {"space": cell["space"][:1], "node": cell["node"][:1]} | columns
        )

    sign_bits = transform(
        F.slice("vector", 1, 62), lambda value: (value > 0).cast("bigint")
    )
    orthant = aggregate(
        sign_bits, lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit
    )
    keyed_points = points.withColumns({"orthant": orthant, "first": col("vector")[0]})
    ranked_points = with_running_totals(
        keyed_points, ["orthant", "first", "point"], {"points": lit(1)}, by=["space"]
    )
    cell_index = floor(
        (col("points_so_far") - 1) / ceil(cell_values / col("space.dimensions"))
    )
    cells = ranked_points.select(
        "space", cell_index.alias("node"), "vector", "point", "weight"
    )
    schema = f"space {dict(cells.dtypes)['space']}, node long, centre array<double>, radius double, tree binary"
    return cells.groupBy("space", "node").applyInArrow(build_tree, schema)


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _find_candidate_cell_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Search each space top-down for cell pairs ``left <= right`` whose bounding balls are close enough for a link."""
    parent = floor(col("node") / FAN_OUT)
    levels = [cells]
    max_node = cells.agg(F.max("node")).first()[0] or 0
    while max_node := max_node // FAN_OUT:
        parent_centre = first("centre").over(
            Window.partitionBy("space", parent).orderBy("node")
        )
        parent_radius = F.max(_euclidean_distance("hub", "centre") + col("radius"))
        by_parent = (
            levels[-1]
            .withColumn("hub", parent_centre)
            .groupBy("space", parent.alias("node"))
        )
        levels.append(
            stage(
                by_parent.agg(
                    first("hub").alias("centre"), parent_radius.alias("radius")
                )
            )
        )

    pairs = cells.filter(col("node") == 0).select(
        "space", col("node").alias("left"), col("node").alias("right")
    )
    min_distance = (
        _euclidean_distance("ours.centre", "theirs.centre")
        - col("ours.radius")
        - col("theirs.radius")
    )
    is_candidate = (col("ours.node") <= col("theirs.node")) & (
        min_distance <= float(cosine_to_euclidean(threshold)) + TOLERANCE
    )
    for level in reversed(levels):
        for side, alias in (("left", "ours"), ("right", "theirs")):
            children = level.select(
                "space",
                parent.alias(side),
                struct("node", "centre", "radius").alias(alias),
            )
            pairs = pairs.join(children, ["space", side])
        pairs = (
            pairs.filter(is_candidate)
            .select("space", "ours.node", "theirs.node")
            .toDF("space", "left", "right")
        )
    return pairs


def _traverse_tree_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            trees = [
                CoverTree.from_bytes(batch[name][row].as_py())
                for name in ("left_tree", "right_tree")
            ]
            left_links, right_links = _find_cross_tree_links(*trees, threshold)
            yield from (
                [left_links]
                if batch["left"][row] == batch["right"][row]
                else [left_links, right_links]
            )


def _find_cross_tree_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> list[pa.RecordBatch]:
    """Return one batch per tree with each linked point's cross-tree ``links`` count and component ``root``."""
    trees, offsets = (left, right), (0, len(left.ids))
    ids = np.concatenate([left.ids, right.ids])
    roots = np.arange(len(ids))
    weights = [tree.node_weights() for tree in trees]
    node_link_counts = [np.zeros_like(tree_weights) for tree_weights in weights]
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        np.add.at(node_link_counts[0], left_nodes, weights[1][right_nodes])
        np.add.at(node_link_counts[1], right_nodes, weights[0][left_nodes])
        roots = union_components(
            roots, left.starts[left_nodes], offsets[1] + right.starts[right_nodes]
        )

    link_counts = np.zeros(len(ids), dtype=np.int64)
    for tree, offset, counts in zip(trees, offsets, node_link_counts):
        nodes, members = tree.members(np.flatnonzero(counts))
        np.add.at(link_counts, offset + members, counts[nodes])
        roots = union_components(roots, offset + members, offset + tree.starts[nodes])
    linked_indices = np.flatnonzero(link_counts)
    sides = np.split(linked_indices, [np.searchsorted(linked_indices, offsets[1])])
    return [
        pa.record_batch(
            {"point": ids[side], "links": link_counts[side], "root": ids[roots[side]]}
        )
        for side in sides
    ]
