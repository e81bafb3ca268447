"""Gradient-boosted trees for millions of examples, using the loss and split criterion of MLlib's classifier.

MLlib caches several objects per example for every tree and shuffles every task's histograms for every level.
This implementation bins the examples once into array blocks that stay on the executors. One Spark job per level
sums residuals by node and bin, and only those sums are collected. The sums are fixed-point integers, so the model
does not depend on how the examples are partitioned.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    lit,
    pandas_udf,
    posexplode,
    when,
    xxhash64,
)

from tillroll.operators.ordering import with_running_totals
from tillroll.operators.slicing import estimate_task_count
from tillroll.sources.scratch import cached, checkpoint_table
from tillroll.sources.tables import create_small_dataframe

_ROWS_WORTH_A_TASK = 400_000
_BLOCK_ROWS = 65_536
_BLOCK_DTYPES = {
    "bins": np.uint16,
    "signs": np.int8,
    "lots": np.uint32,
    "margins": np.float64,
}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)

# Number of trees between refreshes of the cached margins. In between, each job applies the newer trees on the fly.
_TREES_PER_CACHE = 10

# Number of trees between margin checkpoints, which bounds the recomputation needed to refresh the cache.
_TREES_PER_CHECKPOINT = 40

# Residuals and squared residuals are summed as integer multiples of this unit.
_FIXED_POINT_UNIT = 2.0**-26


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the classifier.

    Training uses all examples unless ``max_train_rows`` limits it, for quick experiments, to a stratified sample
    selected by a hash of the customer id. Scoring always covers all customers. The default ``bins`` allows daily
    splits over five years of recency. A split must reduce its node's variance by at least ``min_gain``; otherwise
    rounding error would count as gain and pure nodes would keep splitting.
    """

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    bins: int = 2048
    min_gain: float = 1e-6
    max_train_rows: int | None = None


class TreeNode(NamedTuple):
    """A leaf, or a split that routes values <= ``threshold`` to node ``2 * number`` and others to ``2 * number + 1``."""

    number: int
    value: float
    feature: int | None = None
    threshold: float | None = None
    gain: float = 0.0


Tree = list[TreeNode]


def _assign_leaves(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return each example's leaf number. ``tree`` must be sorted by node number, starting with the root at 1."""
    node_ids = np.ones(columns.shape[1], np.min_scalar_type(tree[-1].number))
    for node in tree:
        if node.feature is not None:
            goes_left = columns[node.feature] <= node.threshold
            node_ids += (node_ids == node.number) * (
                node_ids.dtype.type(node.number + 1) - goes_left
            )
    return node_ids


def _predict_margins(
    trees: Sequence[Tree], columns: np.ndarray, base_margins: np.ndarray | float = 0.0
) -> np.ndarray:
    margins = np.full(columns.shape[1], base_margins)
    for tree in trees:
        node_values = np.bincount(
            [node.number for node in tree], [node.value for node in tree]
        )
        margins += node_values.take(_assign_leaves(tree, columns))
    return margins


def _compute_bin_edges(examples: DataFrame, bins: int) -> list[np.ndarray]:
    """Return per-feature midpoints between distinct values, or between quantile bins if cardinality exceeds ``bins``."""
    value_counts = (
        examples.select(posexplode("features").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    ranked = with_running_totals(
        value_counts,
        ["value"],
        {"rows": col("count"), "values": lit(1)},
        by=["feature"],
    )
    quantile_bin = floor(
        (col("rows_so_far") - col("count") / 2) * bins / col("rows_total")
    )
    bin_id = when(col("values_total") <= bins, col("values_so_far")).otherwise(
        quantile_bin
    )
    bin_ranges = np.array(
        sorted(
            ranked.groupBy("feature", bin_id)
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    )
    ranges_by_feature = [
        bin_ranges[bin_ranges[:, 0] == feature, 2:].T
        for feature in np.unique(bin_ranges[:, 0])
    ]
    midpoints = [(upper[:-1] + lower[1:]) / 2 for lower, upper in ranges_by_feature]
    return [edges[~np.isnan(edges)] for edges in midpoints]


def _serialize_block(*arrays: np.ndarray) -> pa.RecordBatch:
    fields = _BLOCK_DTYPES.items()
    return pa.record_batch(
        {
            name: [array.astype(dtype).tobytes()]
            for (name, dtype), array in zip(fields, arrays)
        }
    )


def _deserialize_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in blocks:
        for row in zip(*batch.columns):
            bins, signs, *rest = (
                np.frombuffer(v.as_buffer(), dtype)
                for v, dtype in zip(row, _BLOCK_DTYPES.values())
            )
            yield bins.reshape(-1, len(signs)), signs, *rest


def _build_binned_blocks(
    edges: list[np.ndarray], examples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = list(examples)
    for batch in (
        pa.Table.from_batches(batches).combine_chunks().to_batches(_BLOCK_ROWS)
        if batches
        else ()
    ):
        columns = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, columns)])
        yield _serialize_block(
            bins,
            2 * batch["label"].to_numpy() - 1,
            batch["lot"].to_numpy(),
            np.zeros(len(batch)),
        )


def _update_margins(
    trees: Sequence[Tree], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bins, signs, id_hashes, margins in _deserialize_blocks(blocks):
        yield _serialize_block(
            bins, signs, id_hashes, _predict_margins(trees, bins, margins)
        )


class _BoostingStage(NamedTuple):
    """Inputs for fitting one tree. ``share`` is the subsampling rate and ``draw`` the odd multiplier for the sampling hash."""

    is_first: bool
    uncached_trees: list[Tree]
    draw: np.uint32
    share: float


def _build_histograms(
    blocks: DataFrame,
    starts: np.ndarray,
    stage: _BoostingStage,
    tree: Tree,
    leaves: list[int],
) -> np.ndarray:
    """Compute per-bin counts, residual sums and squared residual sums for the given leaves of a partial tree."""
    shape = (len(leaves), 3, starts[-1])
    leaf_index_by_node = np.full(tree[-1].number + 1, -1)
    leaf_index_by_node[leaves] = range(len(leaves))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for bins, signs, id_hashes, margins in _deserialize_blocks(batches):
            leaf_indices = leaf_index_by_node.take(_assign_leaves(tree, bins))
            rows = np.flatnonzero(
                (leaf_indices >= 0)
                & (id_hashes * stage.draw <= int(stage.share * 0xFFFFFFFF))
            )
            bins, signs, margins, leaf_indices = (
                array.take(rows, axis=-1)
                for array in (bins, signs, margins, leaf_indices)
            )
            margins += _predict_margins(stage.uncached_trees, bins)
            residuals = (
                signs
                if stage.is_first
                else 4 * signs / (1 + np.exp(2 * signs * margins))
            )
            stat_weights = (
                None,
                np.rint(residuals / _FIXED_POINT_UNIT),
                np.rint(residuals**2 / _FIXED_POINT_UNIT),
            )
            for feature_bins, (start, end) in zip(bins, pairwise(starts)):
                flat_indices = leaf_indices * (end - start) + feature_bins
                for index, weights in enumerate(stat_weights):
                    bin_sums = np.bincount(
                        flat_indices, weights, len(leaves) * (end - start)
                    )
                    sums[:, index, start:end] += bin_sums.reshape(
                        len(leaves), -1
                    ).astype(np.int64)
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partition_sums = blocks.mapInArrow(aggregate_partition, "sums binary").collect()
    return sum(np.frombuffer(row.sums, np.int64) for row in partition_sums).reshape(
        shape
    )


def _find_best_split(
    histogram: np.ndarray, starts: np.ndarray
) -> tuple[int, int, float, np.ndarray, np.ndarray]:
    """Return the feature, bin, gain, and left and right sums of the split with the largest variance reduction."""
    left = np.hstack(
        [histogram[:, start:end].cumsum(axis=1) for start, end in pairwise(starts)]
    )
    right = left[:, -1:] - left
    mean_diff = (
        left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    ) * _FIXED_POINT_UNIT
    left_fraction = left[0] / max(left[0, -1], 1)
    gains = left_fraction * (1 - left_fraction) * mean_diff**2
    best = gains.argmax()
    feature = np.searchsorted(starts, best, side="right") - 1
    return (
        int(feature),
        int(best - starts[feature]),
        gains[best],
        left[:, best],
        right[:, best],
    )


def _grow(
    measure: Callable[[Tree, list[int]], np.ndarray],
    starts: np.ndarray,
    rules: Boosting,
    step: float,
) -> Tree:
    """Grow one tree, using bin indices as thresholds.

    Only the smaller child's histogram is computed; its sibling's is derived by subtraction from the parent's.
    """

    def make_leaf(node_id: int, sums: np.ndarray) -> TreeNode:
        return TreeNode(
            node_id, float(step * _FIXED_POINT_UNIT * sums[1] / max(sums[0], 1))
        )

    def can_split(sums: np.ndarray) -> bool:
        # Gain is bounded by the node's variance. Allow a few fixed-point units for rounding error.
        mean, mean_square = _FIXED_POINT_UNIT * sums[1:] / sums[0]
        return mean_square - mean**2 + 8 * _FIXED_POINT_UNIT >= rules.min_gain

    histograms = {1: measure([TreeNode(1, 0.0)], [1])[0]}
    nodes = {1: make_leaf(1, histograms[1][:, : starts[1]].sum(axis=1))}
    for depth in range(1, rules.depth + 1):
        parent_histograms = {}
        for node_id, histogram in histograms.items():
            feature, split_bin, gain, left, right = _find_best_split(histogram, starts)
            if gain > 0 and gain >= rules.min_gain:
                nodes[node_id] = TreeNode(
                    node_id, 0.0, feature, split_bin, float(gain * (left[0] + right[0]))
                )
                nodes |= {
                    child: make_leaf(child, sums)
                    for child, sums in enumerate((left, right), 2 * node_id)
                }
                if depth < rules.depth and (can_split(left) or can_split(right)):
                    parent_histograms[2 * node_id + int(right[0] < left[0])] = histogram
        histograms = (
            dict(
                zip(
                    parent_histograms,
                    measure(sorted(nodes.values()), list(parent_histograms)),
                )
            )
            if parent_histograms
            else {}
        )
        histograms |= {
            child ^ 1: parent - histograms[child]
            for child, parent in parent_histograms.items()
        }
    return sorted(nodes.values())


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to half the log odds of label 1."""

    trees: list[Tree]

    @classmethod
    def fit(cls, examples: DataFrame, rows: int, rules: Boosting) -> "BoostedTrees":
        """Train on all ``rows`` examples, each with an ``id``, a ``features`` array and a 0/1 ``label``."""
        if rules.bins > 2**16:
            raise ValueError(f"bins must be at most {2**16}")
        edges = _compute_bin_edges(examples, rules.bins)
        starts = np.cumsum([0, *[len(feature_edges) + 1 for feature_edges in edges]])
        num_partitions = min(
            estimate_task_count(examples.sparkSession, rows),
            math.ceil(rows / _ROWS_WORTH_A_TASK),
        )
        hashed = examples.select("features", "label", xxhash64("id").alias("lot"))
        checkpointed = checkpoint_table(
            hashed.repartition(num_partitions).mapInArrow(
                partial(_build_binned_blocks, edges), _BLOCK_SCHEMA
            )
        )

        multipliers = np.random.default_rng(rules.seed % 2**64).integers(
            2**32, size=rules.trees, dtype=np.uint32
        )
        trees = []
        last_checkpoint = 0
        for first_tree in range(0, rules.trees, _TREES_PER_CACHE):
            updated = checkpointed.mapInArrow(
                partial(_update_margins, trees[last_checkpoint:]), _BLOCK_SCHEMA
            )
            if first_tree - last_checkpoint >= _TREES_PER_CHECKPOINT:
                checkpointed = updated = checkpoint_table(updated)
                last_checkpoint = first_tree
            with cached(updated) as blocks:
                for multiplier in multipliers[
                    first_tree : first_tree + _TREES_PER_CACHE
                ]:
                    stage = _BoostingStage(
                        not trees, trees[first_tree:], multiplier | 1, rules.subsample
                    )
                    step = 1.0 if stage.is_first else rules.learning_rate
                    trees.append(
                        _grow(
                            partial(_build_histograms, blocks, starts, stage),
                            starts,
                            rules,
                            step,
                        )
                    )

        def unbin_threshold(node: TreeNode) -> TreeNode:
            return (
                node
                if node.feature is None
                else node._replace(threshold=float(edges[node.feature][node.threshold]))
            )

        return cls([[unbin_threshold(node) for node in tree] for tree in trees])

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of label 1."""
        trees = self.trees

        @pandas_udf("double")
        def margin(*columns: pd.Series) -> pd.Series:
            return pd.Series(_predict_margins(trees, np.array(columns)))

        return 1 / (1 + exp(-2 * margin(*features)))

    def importances(self, features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain (reduction in squared error)."""
        splits = [
            node for tree in self.trees for node in tree if node.feature is not None
        ]
        gains = np.array(
            [
                sum(node.gain for node in splits if node.feature == index)
                for index in range(features)
            ]
        )
        return gains / (gains.sum() or 1)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per node."""
        rows = [
            (index, *node) for index, tree in enumerate(self.trees) for node in tree
        ]
        schema = "tree int, number long, value double, feature int, threshold double, gain double"
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "BoostedTrees":
        """Deserialize a model from the output of ``as_table``."""
        rows = sorted(nodes.select("tree", *TreeNode._fields).collect())
        return cls(
            [
                [TreeNode(*row[1:]) for row in tree]
                for _, tree in groupby(rows, key=lambda row: row.tree)
            ]
        )
