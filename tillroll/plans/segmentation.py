"""Customer segmentation jobs, using fitted clusters or the prototype customers defined by marketing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import rfm, segment_reports, segments, silhouette
from tillroll.operators.history import CHURN_DAYS
from tillroll.operators.segments import CANDIDATE_KS, Z_COLUMNS, Scaler, SegmentModel
from tillroll.plans._inputs import Source, read_customers, read_input, read_sales
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import cached


def run_segmentation(
    customers: DataFrame, out: OutputFolder, ks: Sequence[int] = CANDIDATE_KS
) -> dict[str, DataFrame]:
    """Select k, fit and label the clusters, then write the model, customer assignments and segment reports."""
    scaler = Scaler.fit(customers)
    with cached(scaler.points(customers)):
        comparison = segments.compare_cluster_counts(customers, scaler, ks)
        chosen_row = comparison.filter("chosen").first()
        model = (
            segments.fit_segments(customers, scaler, chosen_row.k)
            if chosen_row
            else SegmentModel(scaler, {})
        )
    model.save(out.child("model"))
    chosen_k = lit(len(model.centres)).alias("chosen_k")
    assignments = model.assign(customers).select(
        "customer_id", *rfm.MEASURES, chosen_k, "cluster_id", "segment"
    )
    segmented = out.write("customer_segments", assignments)
    reports = out.write_all(
        k_selection=comparison,
        segment_summary=segment_reports.segment_summary(segmented),
        segment_profiles=segment_reports.segment_profiles(segmented),
    )
    return {"customer_segments": segmented, **reports}


def segment_customers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    ks: Sequence[int] = CANDIDATE_KS,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Cluster all customers into labelled segments using the best k, and save the model."""
    customers = read_customers(spark, source, snapshot)
    return run_segmentation(customers, OutputFolder(spark, out_dir), ks)[
        "customer_segments"
    ]


def rfm_standardised(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Log-transform and standardise each customer's RFM measures, and save the scaler for later scoring."""
    customers = read_customers(spark, source)
    scaler = Scaler.fit(customers)
    out = OutputFolder(spark, out_dir)
    scaler.save(out)
    return out.write(
        "rfm_standardised", scaler.apply(customers).select("customer_id", *Z_COLUMNS)
    )


def k_selection(
    spark: SparkSession, source: Source, ks: Sequence[int] = CANDIDATE_KS
) -> DataFrame:
    """Compare cluster counts (2 to 7 by default) by inertia and silhouette score, and flag the selected k."""
    customers = read_customers(spark, source)
    scaler = Scaler.fit(customers)
    with cached(scaler.points(customers)):
        return segments.compare_cluster_counts(customers, scaler, ks)


def build_prototype_model(customers: DataFrame, source: Source) -> SegmentModel:
    """Build an unlabelled model with the prototypes as centroids and a scaler fitted on ``customers``."""
    prototypes = read_input(customers.sparkSession, source, "rfm_prototypes")
    return SegmentModel.from_prototypes(Scaler.fit(customers), prototypes)


def _assign_prototype_clusters(spark: SparkSession, source: Source) -> DataFrame:
    customers = read_customers(spark, source)
    return build_prototype_model(customers, source).assign(customers)


def _assign_prototype_segments(customers: DataFrame, source: Source) -> DataFrame:
    return (
        build_prototype_model(customers, source).named_from(customers).assign(customers)
    )


def assign_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to the nearest prototype."""
    return _assign_prototype_clusters(spark, source).select(
        "customer_id", "cluster_id", "squared_distance"
    )


def refine_centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Refine the prototype centroids until the clusters converge."""
    customers = read_customers(spark, source)
    return segments.refine_centres(customers, build_prototype_model(customers, source))


def silhouette_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the separation of the prototype clusters using the Euclidean silhouette score."""
    clustered = _assign_prototype_clusters(spark, source).withColumn("model", lit(0))
    return silhouette.euclidean_silhouette(clustered, Z_COLUMNS).drop("model")


def silhouette_squared(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's squared-distance silhouette score and nearest neighbouring cluster."""
    scored = silhouette.squared_silhouette(
        _assign_prototype_clusters(spark, source), Z_COLUMNS
    )
    return scored.select("customer_id", "cluster_id", "neighbour_id", "silhouette")


def label_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cluster's business label, with the means and ranks used to derive it."""
    return segments.label_clusters(_assign_prototype_clusters(spark, source))


def segment_summary(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each segment's customer share, revenue share and churn rate."""
    return segment_reports.segment_summary(
        _assign_prototype_segments(read_customers(spark, source), source), churn_days
    )


def segment_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's recency, frequency and spend, scaled so that higher is better."""
    return segment_reports.segment_profiles(
        _assign_prototype_segments(read_customers(spark, source), source)
    )


def segment_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return scatter plot data of customer recency against spend, coloured by segment and sized by frequency."""
    return segment_reports.segment_scatter(
        _assign_prototype_segments(read_customers(spark, source), source)
    )


def segment_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's segment, value metrics and the segment's recommended action."""
    playbook = read_input(spark, source, "segment_playbook")
    return segment_reports.segment_actions(
        _assign_prototype_segments(read_customers(spark, source), source), playbook
    )


def segment_top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's top products by spend, compared with spend across all customers."""
    sales = read_sales(spark, source, *rfm.CUSTOMER_COLUMNS, "stock_code")
    return segment_reports.segment_top_products(
        sales, _assign_prototype_segments(rfm.build_rfm_table(sales), source)
    )
