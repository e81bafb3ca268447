"""Customer segmentation: RFM standardization, k-means clustering and segment labelling."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    desc,
    floor,
    format_string,
    inline,
    lit,
    log1p,
    stddev_pop,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.geometry import nearest_centre
from tillroll.operators import kmeans
from tillroll.operators.ordering import average_rank
from tillroll.operators.rfm import MEASURES
from tillroll.operators.silhouette import MAX_CLUSTERS, euclidean_silhouette
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import cached
from tillroll.sources.tables import collect_bounded, create_small_dataframe

Z_COLUMNS = tuple(f"z_{measure}" for measure in MEASURES)

# Names of the five top-ranked clusters. Later ranks up to MAX_MICRO_SEGMENT_RANK are micro-segments.
SEGMENT_NAMES = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Hibernating",
)
MAX_MICRO_SEGMENT_RANK = 19

# Marketing cannot serve more than six segments; fall back to four if the best k exceeds that.
CANDIDATE_KS = (2, 3, 4, 5, 6, 7)
MAX_SEGMENTS = 6
FALLBACK_K = 4


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of ln(1 + value) per measure; the latter is 0 if constant."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, customers: DataFrame) -> "Scaler":
        """Fit the scaler on all customers, weighted equally."""
        summary = customers.agg(
            *[
                array(
                    zeroifnull(avg(log1p(measure))),
                    when(
                        F.min(measure) < F.max(measure), stddev_pop(log1p(measure))
                    ).otherwise(0.0),
                ).alias(measure)
                for measure in MEASURES
            ]
        ).first()
        return cls({measure: tuple(summary[measure]) for measure in MEASURES})

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add z-score columns, using 0 for constant measures."""
        return customers.withColumns(
            {
                f"z_{measure}": (log1p(measure) - mean) / stddev if stddev else lit(0.0)
                for measure, (mean, stddev) in self.moments.items()
            }
        )

    def points(self, customers: DataFrame) -> DataFrame:
        """Return only the z-score columns. Clustering reads them repeatedly, so callers should cache them."""
        return self.apply(customers).select(*Z_COLUMNS)

    def save(self, folder: OutputFolder) -> None:
        """Write the scaling parameters to the ``scaler`` table."""
        rows = [(measure, *moments) for measure, moments in self.moments.items()]
        folder.write(
            "scaler",
            create_small_dataframe(
                folder.spark, rows, "measure string, mean double, deviation double"
            ),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "Scaler":
        """Load a scaler written by ``save``."""
        rows = collect_bounded(folder.read("scaler"), len(MEASURES), "measures")
        return cls({row.measure: (row.mean, row.deviation) for row in rows})


@dataclass(frozen=True)
class SegmentModel:
    """A segmentation model: the scaler, plus centres and segment names keyed by cluster id."""

    scaler: Scaler
    centres: Mapping[int, tuple[float, ...]]
    names: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def from_prototypes(cls, scaler: Scaler, prototypes: DataFrame) -> "SegmentModel":
        """Use hand-picked prototype customers as centres, skipping those with negative or infinite values."""
        for measure in MEASURES:
            prototypes = prototypes.filter(
                (col(measure) >= 0) & (col(measure) < math.inf)
            )
        scaled = scaler.apply(prototypes).select("cluster_id", *Z_COLUMNS)
        rows = sorted(collect_bounded(scaled, MAX_CLUSTERS, "prototypes"))
        return cls(scaler, {row.cluster_id: row[1:] for row in rows})

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the z-scores, the nearest ``cluster_id``, its ``squared_distance`` and its ``segment``.

        The result is empty if the model has no centres.
        """
        name_map = create_map(
            *[lit(item) for pair in self.names.items() for item in pair]
        )
        return (
            self.scaler.apply(customers if self.centres else customers.limit(0))
            .select("*", inline(array(nearest_centre(Z_COLUMNS, self.centres))))
            .withColumnRenamed("distance", "squared_distance")
            .withColumn(
                "segment", name_map.cast("map<bigint, string>")[col("cluster_id")]
            )
        )

    def named_from(self, customers: DataFrame) -> "SegmentModel":
        """Return a copy of the model with segment names based on how its clusters rank on ``customers``."""
        labels = label_clusters(self.assign(customers)).collect()
        return replace(self, names={row.cluster_id: row.segment for row in labels})

    def save(self, folder: OutputFolder) -> None:
        """Write the model to the ``scaler`` and ``centres`` tables."""
        self.scaler.save(folder)
        rows = [
            (cluster_id, list(centre), self.names.get(cluster_id))
            for cluster_id, centre in self.centres.items()
        ]
        schema = "cluster_id long, centre array<double>, segment string"
        folder.write("centres", create_small_dataframe(folder.spark, rows, schema))

    @classmethod
    def load(cls, folder: OutputFolder) -> "SegmentModel":
        """Load a model written by ``save``."""
        rows = collect_bounded(folder.read("centres"), MAX_CLUSTERS, "centres")
        return cls(
            Scaler.load(folder),
            {row.cluster_id: tuple(row.centre) for row in rows},
            {row.cluster_id: row.segment for row in rows if row.segment is not None},
        )


def segment_name(rank: Column) -> Column:
    """Map a cluster rank to its segment name."""
    return (
        when(rank <= len(SEGMENT_NAMES), try_element_at(lit(list(SEGMENT_NAMES)), rank))
        .when(rank <= MAX_MICRO_SEGMENT_RANK, format_string("Micro-Segment %d", rank))
        .otherwise(format_string("Segment %d", rank))
    )


def label_clusters(clustered: DataFrame) -> DataFrame:
    """Label clusters by ranking their mean RFM measures, so that names do not depend on cluster ids."""
    means = clustered.groupBy("cluster_id").agg(
        count("*").alias("customers"),
        *[avg(measure).alias(f"mean_{measure}") for measure in MEASURES],
    )
    recency, frequency, monetary = [
        average_rank(F.round(f"mean_{measure}", 9)) for measure in MEASURES
    ]
    return (
        means.withColumn("composite", frequency + monetary - recency)
        .withColumn("segment_rank", floor(average_rank(desc("composite"))).cast("int"))
        .withColumn("segment", segment_name(col("segment_rank")))
    )


def refine_centres(
    customers: DataFrame, model: SegmentModel, max_iterations: int = 500
) -> DataFrame:
    """Run k-means from the model's centres until assignments converge, and return one row per centre."""
    rows = []
    if model.centres:
        cluster_ids = sorted(model.centres)
        initial_centres = np.array(
            [model.centres[cluster_id] for cluster_id in cluster_ids]
        )
        with cached(model.scaler.points(customers)) as points:
            (result,) = kmeans.fit_kmeans(
                points, {0: initial_centres}, max_iterations
            ).values()
        rows = zip(cluster_ids, result.sizes, *result.centres.T, result.inertia)
    centre_fields = ", ".join(f"{name} double" for name in Z_COLUMNS)
    schema = f"cluster_id long, customers long, {centre_fields}, inertia double"
    return create_small_dataframe(customers.sparkSession, rows, schema)


def compare_cluster_counts(
    customers: DataFrame,
    scaler: Scaler,
    k_values: Sequence[int] = CANDIDATE_KS,
    n_init: int = 10,
    max_iterations: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Return inertia and silhouette per k, flagging one as ``chosen``; empty if there are too few distinct points."""
    spark = customers.sparkSession
    schema = "k int, customers long, inertia double, silhouette double, chosen boolean"
    points = scaler.points(customers)
    if points.distinct().limit(max(k_values) + 1).count() <= max(k_values):
        return create_small_dataframe(spark, [], schema)

    fits = kmeans.fit(points, k_values, n_init, max_iterations, seed)
    labelled = kmeans.assign_clusters(
        points, {k: fit.centres for k, fit in fits.items()}
    )
    silhouettes = {
        row.model: row.overall_silhouette
        for row in euclidean_silhouette(labelled, Z_COLUMNS).collect()
    }
    best_k = max(sorted(k_values), key=silhouettes.get)
    chosen_k = (
        FALLBACK_K if best_k > MAX_SEGMENTS and FALLBACK_K in k_values else best_k
    )
    rows = [
        (k, fits[k].sizes.sum(), fits[k].inertia.sum(), silhouettes[k], k == chosen_k)
        for k in k_values
    ]
    return create_small_dataframe(spark, rows, schema)


def fit_segments(
    customers: DataFrame,
    scaler: Scaler,
    k: int,
    n_init: int = 20,
    max_iterations: int = 500,
    seed: int = 42,
) -> SegmentModel:
    """Cluster all customers into k named segments."""
    points = scaler.points(customers)
    centres = kmeans.fit(points, [k], n_init, max_iterations, seed, tolerance=1e-6)[
        k
    ].centres
    return SegmentModel(
        scaler, dict(enumerate(map(tuple, centres.tolist())))
    ).named_from(customers)
