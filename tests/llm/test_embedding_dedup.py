import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_rows_by_key,
    reference_connected_components,
    with_conflicting_columns,
)
from tillroll.llm.cover_tree import (
    CoverTree,
    cosine_to_euclidean,
    normalise_rows,
    find_similar_node_pairs,
)
from tillroll.llm.embedding_dedup import embedding_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def generate_clustered_vectors(
    seed: int, num_vectors: int, dimensions: int
) -> np.ndarray:
    """Generate clusters whose spread ranges from well within the similarity threshold to well beyond it."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 8, num_vectors)
    spread = np.array([0, 1e-9, 0.01, 0.1, 0.14, 0.2, 0.3, 5])[cluster_ids, None]
    return rng.normal(size=(8, dimensions))[cluster_ids] + spread * rng.normal(
        size=(num_vectors, dimensions)
    )


def embeddings(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(
        vectors, np.arange(len(vectors)), np.ones(len(vectors), dtype=int)
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_yields_each_similar_pair_exactly_once(dimensions):
    left_vectors, right_vectors = np.split(
        generate_clustered_vectors(dimensions, 500, dimensions), 2
    )
    left_tree = build_cover_tree(left_vectors)
    right_tree = build_cover_tree(right_vectors)
    pair_counts = np.zeros((len(left_vectors), len(right_vectors)), dtype=int)
    for node_pairs in find_similar_node_pairs(left_tree, right_tree, 0.98):
        for left_node, right_node in zip(*node_pairs):
            rows = left_tree.members(np.array([left_node]))[1]
            columns = right_tree.members(np.array([right_node]))[1]
            pair_counts[np.ix_(left_tree.ids[rows], right_tree.ids[columns])] += 1
    assert np.array_equal(
        pair_counts,
        normalise_rows(left_vectors) @ normalise_rows(right_vectors).T >= 0.98,
    )


def test_node_radii_cover_members_and_halve_per_level():
    tree = build_cover_tree(np.random.default_rng(0).normal(size=(600, 3)))
    points = normalise_rows(tree.vectors)
    for node in np.flatnonzero(tree.radii):
        assert cosine_to_euclidean(
            points[tree.starts[node] : tree.ends[node]] @ points[tree.starts[node]]
        ).max() == pytest.approx(tree.radii[node])
        assert (
            tree.radii[tree.descend(np.array([node]))].max()
            <= 2 ** np.ceil(np.log2(tree.radii[node])) / 2
        )


@pytest.mark.parametrize(("dimensions", "cell_values"), [(3, 30), (32, 1 << 12)])
def test_components_match_brute_force(spark, many_slices, dimensions, cell_values):
    vectors = generate_clustered_vectors(1, 700, dimensions)
    labels = np.arange(len(vectors)) % 3 // 2
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    embeddings_df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    actual = collect_rows_by_key(
        embedding_components(embeddings_df, cell_values=cell_values), "vec_id"
    )
    for vec_id, component in reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    ).items():
        assert list(actual[vec_id].values()) == [
            vec_id,
            adjacency[vec_id].sum() - 1,
            component,
            component == vec_id,
        ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, -0.0], 1),
        (None, [1.0, 0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [1.0, 0.0], 2),
    ]
    rows += [(8, [7.0, 1.0, 0.0], 3), (9, [7.0, 0.0, 1.0], 3)]
    actual = collect_rows_by_key(
        embedding_components(with_conflicting_columns(embeddings(spark, rows))),
        "vec_id",
    )
    matched = {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in actual.items()
        if row["n_links"]
    }
    assert matched == {1: (2, 1), 2: (2, 1), 3: (2, 1), 8: (1, 8), 9: (1, 8)}
    assert len(actual) == len(invalid_vectors) + 9 and all(
        row["kept"] for row in actual.values() if not row["n_links"]
    )
    assert embedding_components(embeddings(spark, [])).count() == 0
