"""Cover trees (Beygelzimer et al. 2006) with dual-tree traversal for cosine similarity threshold search.

Uses Euclidean distance between unit vectors, which obeys the triangle inequality and ranks pairs as cosine does.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillroll.llm.tokens import expand_counts

# Distances near zero lose half their digits. Bounds are padded by this margin; within it, cosines are compared directly.
TOLERANCE = 1e-5

_BUCKET_SIZE = 8
_PAIRS_PER_BATCH = 1 << 18


def cosine_to_euclidean(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CoverTree:
    """A tree of nested balls whose radii at least halve at each level; node 0 is the root.

    Node ``i`` covers points ``starts[i]:ends[i]``; the first is the centre of both the node and its first child.
    Its children are nodes ``children[i]:children[i + 1]``. ``weights`` counts the identical vectors at each point.
    """

    vectors: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> "CoverTree":
        """Build a tree from finite, non-zero vectors."""
        # Scaling by powers of two is exact and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        points = normalise_rows(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(order))]
        radii = []
        children = [1]
        for start, end in nodes:
            radius = 0.0
            if end - start > 1:
                radius, balls = _split(points[order[start:end]])
                order[start:end] = order[start:end][np.concatenate(balls)]
                boundaries = np.cumsum([start, *map(len, balls)]).tolist()
                nodes.extend(zip(boundaries, boundaries[1:]))
            radii.append(radius)
            children.append(len(nodes))
        return cls(
            vectors[order],
            ids[order],
            weights[order],
            *np.array(nodes).T,
            np.array(radii),
            np.array(children)
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialise a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Check whether each node is a leaf, which holds a single point."""
        return self.children[nodes] == self.children[nodes + 1]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Expand internal nodes into their children, keeping leaves unchanged."""
        node_indices, offsets = expand_counts(
            self.children[nodes + 1] - self.children[nodes]
        )
        return np.concatenate(
            [nodes[self.is_leaf(nodes)], self.children[nodes[node_indices]] + offsets]
        )

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each node with every point it covers."""
        node_indices, offsets = expand_counts(self.ends[nodes] - self.starts[nodes])
        return nodes[node_indices], self.starts[nodes[node_indices]] + offsets

    def node_weights(self) -> np.ndarray:
        """Return the number of vectors under each node, including duplicates."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.weights)])
        return prefix_sums[self.ends] - prefix_sums[self.starts]


def _split(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the covering radius around the first point and separated balls at the next smaller power-of-two scale."""
    radius = float(cosine_to_euclidean(points @ points[0]).max())
    if len(points) <= _BUCKET_SIZE or radius < TOLERANCE:
        return radius, list(np.arange(len(points))[:, None])
    scale = 2.0 ** (math.ceil(math.log2(radius * (1 - TOLERANCE))) - 1)
    min_cosine = max(1 - scale**2 / 2, np.nextafter((points @ points[0]).min(), 2))
    uncovered = np.ones(len(points), dtype=bool)
    balls = []
    for centre in range(len(points)):
        if uncovered[centre]:
            balls.append(
                centre
                + np.flatnonzero(
                    uncovered[centre:]
                    & (points[centre:] @ points[centre] >= min_cosine)
                )
            )
            uncovered[balls[-1]] = False
    return radius, balls


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs that cover each point pair with cosine similarity >= ``threshold`` exactly once.

    Node pairs further apart than the distance threshold plus their radii are pruned. Pairs entirely within the
    threshold are emitted whole, which avoids enumerating point pairs in dense clusters. Only the rest are expanded.
    """
    max_dist = cosine_to_euclidean(threshold)
    left_unit = normalise_rows(left.vectors)
    right_unit = normalise_rows(right.vectors)
    stack = [(np.zeros(1, dtype=np.intp), np.zeros(1, dtype=np.intp))]
    while stack:
        l_nodes, r_nodes = stack.pop()
        if len(l_nodes) > 1 and len(l_nodes) * len(r_nodes) > _PAIRS_PER_BATCH:
            stack += [(half, r_nodes) for half in np.array_split(l_nodes, 2)]
            continue
        margins = (
            cosine_to_euclidean(
                left_unit[left.starts[l_nodes]] @ right_unit[right.starts[r_nodes]].T
            )
            - max_dist
        )
        slack = left.radii[l_nodes, None] + (right.radii[r_nodes] + TOLERANCE)
        rows, columns = np.nonzero(margins <= slack)
        is_match = margins[rows, columns] <= -slack[rows, columns]
        l_nodes, r_nodes = l_nodes[rows], r_nodes[columns]
        is_leaf_pair = left.is_leaf(l_nodes) & right.is_leaf(r_nodes)
        for pair in np.flatnonzero(is_leaf_pair & ~is_match):
            u = left.vectors[left.starts[l_nodes[pair]]]
            v = right.vectors[right.starts[r_nodes[pair]]]
            is_match[pair] = u @ v / math.sqrt((u @ u) * (v @ v)) >= threshold
        if is_match.any():
            yield l_nodes[is_match], r_nodes[is_match]
        needs_expansion = ~(is_match | is_leaf_pair)
        nodes, group_starts = np.unique(l_nodes[needs_expansion], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(r_nodes[needs_expansion], group_starts[1:])
        ):
            stack.append((left.descend(node), right.descend(candidates)))
