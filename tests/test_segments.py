"""Tests for clustering and silhouette scores against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import expected, to_sorted_pandas, create_spark_df
from tillroll.operators import kmeans, segments, silhouette
from tillroll.operators.segments import Z_COLUMNS, SegmentModel
from tillroll.plans import segmentation
from tillroll.sources.outputs import OutputFolder


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_rfm_points(data_dir: str) -> np.ndarray:
    return (
        expected(data_dir, "rfm_standardised")
        .sort_values("customer_id")[list(Z_COLUMNS)]
        .to_numpy()
    )


def lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    labels, centroids = None, centroids.copy()
    while True:
        new_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return labels, centroids
        labels = new_labels
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in set(labels)
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    return min(
        inertia(points, lloyd(points, rng.choice(points, k, replace=False))[0])
        for _ in range(25)
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    masks = {cluster: labels == cluster for cluster in set(labels)}
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        intra_dist = distances[masks[label]].sum() / max(masks[label].sum() - 1, 1)
        inter_dist = min(
            distances[mask].mean()
            for cluster, mask in masks.items()
            if cluster != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if masks[label].sum() > 1
            else 0.0
        )
    return np.array(scores)


def test_refined_centroids_match_reference_lloyd(spark, data_dir):
    initial_centroids = expected(data_dir, "prototype_points").pivot(
        index="cluster_id", columns="measure", values="centre_z"
    )
    points = load_rfm_points(data_dir)
    labels, centroids = lloyd(
        points, initial_centroids[["recency", "frequency", "monetary"]].to_numpy()
    )
    actual = to_sorted_pandas(
        segmentation.refine_centroids(spark, data_dir), "cluster_id"
    )
    assert actual["cluster_id"].tolist() == initial_centroids.index.tolist()
    assert (
        actual["customers"].tolist()
        == np.bincount(labels, minlength=len(initial_centroids)).tolist()
    )
    assert actual[list(Z_COLUMNS)].to_numpy() == pytest.approx(centroids)
    assert actual["inertia"].sum() == pytest.approx(inertia(points, labels))


def test_silhouette_estimate_is_close_to_exact_score(spark, data_dir):
    labels = (
        expected(data_dir, "assign_clusters")
        .sort_values("customer_id")["cluster_id"]
        .to_numpy()
    )
    exact_scores = pd.Series(silhouettes(load_rfm_points(data_dir), labels))
    actual = to_sorted_pandas(
        segmentation.silhouette_estimate(spark, data_dir), "cluster_id"
    )
    assert actual["customers"].tolist() == exact_scores.groupby(labels).size().tolist()
    assert actual["silhouette"].tolist() == pytest.approx(
        exact_scores.groupby(labels).mean().tolist(), abs=0.01
    )
    assert actual["overall_silhouette"].tolist() == pytest.approx(
        [exact_scores.mean()] * len(actual), abs=0.005
    )


def test_segmentation_finds_low_inertia_clusters_and_saved_model_reproduces_them(
    spark, data_dir, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    points = load_rfm_points(data_dir)
    segmented_df = segmentation.segment_customers(spark, data_dir, output.root)
    actual = to_sorted_pandas(segmented_df, "customer_id")
    k_selection = to_sorted_pandas(output.read("k_selection"), "k").set_index("k")

    assert k_selection["inertia"].is_monotonic_decreasing
    assert all(
        k_selection.loc[k, "inertia"] <= 1.05 * best_inertia(points, k)
        for k in range(2, 8)
    )
    best_k = k_selection["silhouette"].idxmax()
    (k,) = k_selection.index[k_selection["chosen"]]
    assert k == (best_k if best_k < 7 else 4)

    labels = actual["cluster_id"].to_numpy()
    assert (set(actual["chosen_k"]), set(labels)) == ({k}, set(range(k)))
    assert inertia(points, labels) <= 1.01 * best_inertia(points, k)
    assert k_selection.loc[k, "silhouette"] == pytest.approx(
        silhouettes(points, labels).mean(), abs=0.01
    )

    reassigned_df = SegmentModel.load(output.child("model")).assign(
        segmented_df.drop("cluster_id", "segment")
    )
    assert to_sorted_pandas(reassigned_df[segmented_df.columns], "customer_id").equals(
        actual
    )


def test_too_few_distinct_customers_give_no_segments(spark, tmp_path):
    customers = pd.DataFrame(
        {
            "customer_id": range(21),
            "recency": [*range(7)] * 3,
            "frequency": 1,
            "monetary": 5.0,
        }
    )
    tables = segmentation.run_segmentation(
        create_spark_df(spark, customers), OutputFolder(spark, str(tmp_path))
    )
    assert all(table.isEmpty() for table in tables.values())


def test_no_empty_clusters_when_most_points_share_a_grid_cell(spark):
    points = pd.DataFrame({"x": [*np.arange(9) * 1e-4, 3.0], "y": 0.0})
    assert kmeans.fit(create_spark_df(spark, points), [4], starts=2, max_iterations=20)[
        4
    ].sizes.all()


def test_tied_clusters_share_a_name_and_lower_ranks_get_numbered_names(spark):
    def get_segment_names(**metrics) -> list[str]:
        clusters = pd.DataFrame(metrics).rename_axis("cluster_id").reset_index()
        return to_sorted_pandas(
            segments.label_clusters(create_spark_df(spark, clusters)), "cluster_id"
        )["segment"].tolist()

    assert get_segment_names(
        recency=[5, 5, 9], frequency=[3, 2, 1], monetary=[2.0, 3.0, 1.0]
    ) == [
        "Champions",
        "Champions",
        "Potential Loyalists",
    ]
    names = get_segment_names(recency=range(20), frequency=1, monetary=1.0)
    assert names[4:6] + names[18:] == [
        "Hibernating",
        "Micro-Segment 6",
        "Micro-Segment 19",
        "Segment 20",
    ]


def test_inertia_is_close_to_random_restarts_for_dense_clusters_with_outliers(spark):
    rng = np.random.default_rng(3)
    spend = np.log1p(
        [
            *rng.normal(100, 1, 1000),
            *rng.normal(20_000, 200, 1000),
            88,
            91,
            110,
            114,
            18e3,
            22.5e3,
        ]
    )
    points = np.column_stack(
        [(spend - spend.mean()) / spend.std(), np.zeros((len(spend), 2))]
    )
    fits = kmeans.fit(
        create_spark_df(spark, pd.DataFrame(points, columns=Z_COLUMNS)),
        range(2, 8),
        10,
        300,
    )
    for k, fit in fits.items():
        assert fit.inertia.sum() <= 1.05 * best_inertia(points, k)


@pytest.mark.parametrize("outlier", [30.0, 1000.0, 1e5])
def test_silhouette_estimate_is_robust_to_extreme_outlier(spark, outlier):
    labels = np.repeat([0, 1], [1000, 1001])
    points = np.random.default_rng(4).normal(size=(len(labels), 3)) * [
        1,
        0.05,
        0.05,
    ] + labels[:, None] * [2, 0, 0]
    points[-1] = outlier
    clustered_df = create_spark_df(
        spark,
        pd.DataFrame(points, columns=Z_COLUMNS).assign(model=0, cluster_id=labels),
    )
    actual = to_sorted_pandas(
        silhouette.euclidean_silhouette(clustered_df, Z_COLUMNS), "cluster_id"
    )
    exact_scores = silhouettes(points, labels)
    assert actual["silhouette"].tolist() == pytest.approx(
        [exact_scores[:1000].mean(), exact_scores[1000:].mean()], abs=0.02
    )
