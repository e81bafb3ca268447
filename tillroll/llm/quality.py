"""Score document quality with hierarchical empirical Bayes, combining classifier output with site-level priors.

The fraction of good documents varies across hosts around a global rate, and across a host's paths around the
host's rate. The variance at each level is estimated from all documents by the method of moments. A site with few
documents, or any site when between-site variance is low, is shrunk towards its parent level. Priors are
leave-one-out, so a document's own evidence is not double-counted.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
    xxhash64,
)

from tillroll.llm.corpus import (
    ROW_KEY_TYPE,
    pack_rows_with_key,
    aggregate_for_skew_join,
    row_key,
    text_or_empty,
)
from tillroll.llm.quality_model import DocumentClassifier
from tillroll.llm.tokens import slice_batches
from tillroll.sources.scratch import stage

# Clip probabilities so that a site prior cannot outweigh strong evidence and no prediction is treated as certain.
_PRIOR_FLOOR, _EVIDENCE_FLOOR = 0.01, 1e-9
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-9, 0.5


def parse_host_and_path_prefix(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and the first directory of its path, or nulls if the URL is malformed."""
    path = try_parse_url(url, lit("PATH"))
    return lower(try_parse_url(url, lit("HOST"))), regexp_extract(
        path, r"^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``p_junk``, ``p_toxic``, ``host_prior``, ``path_prior``, ``score`` and ``kept`` per row.

    The score is the posterior probability of being neither junk nor toxic; a row is kept if it scores at least
    ``threshold``. Null and blank texts are junk. A null host or path forms its own group. For web pages, see
    :func:`parse_host_and_path_prefix`.
    """
    scored_df = _score_documents(docs, classifier, host, path).withColumn(
        "kept", col("score") >= threshold
    )
    return scored_df.select(
        "row_key.doc_id",
        "p_junk",
        "p_toxic",
        "host_prior",
        "path_prior",
        "score",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps. Rows sharing an id and text are all kept if any passes."""
    passing_df = _score_documents(docs, classifier, host, path).filter(
        col("score") >= threshold
    )
    return (
        pack_rows_with_key(docs)
        .join(passing_df, "row_key", "left_semi")
        .select("row.*")
    )


def with_site_posteriors(evidence_df: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and ``score`` to rows with ``host``, ``path`` and ``p_good`` columns.

    The ``p_good`` probabilities must come from a classifier trained at ``base_rate``, and the join keys ``host``
    and ``path`` must not be null.
    """
    p_good = col("p_good")
    aggs = [
        count("*").alias("path_docs"),
        F.sum(p_good).alias("path_good"),
        F.sum(p_good * p_good).alias("squares"),
    ]
    path_stats_df = evidence_df.groupBy("host", "path").agg(*aggs)
    aggs = [
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").alias("host_good"),
    ]
    host_stats_df = aggregate_for_skew_join(
        path_stats_df, "host", *aggs, count("*").alias("host_paths")
    )
    sites_df = stage(path_stats_df.join(host_stats_df, "host"))
    global_rate, host_strength, path_strength = _estimate_hyperparameters(
        sites_df, base_rate
    )

    def shrink_rate(
        good_count: Column, doc_count: Column, prior_mean: Column, prior_strength: float
    ) -> Column:
        return (good_count + prior_strength * prior_mean) / (doc_count + prior_strength)

    other_path_counts = (
        col("host_good") - col("path_good"),
        col("host_docs") - col("path_docs"),
    )
    host_prior = shrink_rate(*other_path_counts, lit(global_rate), host_strength).alias(
        "host_prior"
    )
    path_prior = shrink_rate(
        col("path_good") - p_good,
        col("path_docs") - 1,
        col("host_prior"),
        path_strength,
    )
    log_likelihood_ratio = _log_odds(p_good, _EVIDENCE_FLOOR) - _log_odds(
        lit(base_rate), _PRIOR_FLOOR
    )
    score = 1 / (1 + exp(-log_likelihood_ratio - _log_odds(path_prior, _PRIOR_FLOOR)))
    joined_df = evidence_df.join(
        sites_df.select("host", "path", "path_docs", "path_good", host_prior),
        ["host", "path"],
    )
    return joined_df.select(
        *evidence_df.columns,
        "host_prior",
        path_prior.alias("path_prior"),
        score.alias("score"),
    )


def _log_odds(probability: Column, floor: float) -> Column:
    probability = least(greatest(probability, lit(floor)), lit(1 - floor))
    return log(probability / (1 - probability))


def _estimate_hyperparameters(
    sites_df: DataFrame, base_rate: float
) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths, expressed as document pseudo-counts.

    The strengths are derived from the variance components of an unbalanced nested ANOVA.
    """
    path_size = col("path_docs").cast("double")
    host_size = col("host_docs")
    totals = sites_df.agg(
        F.sum(path_size).alias("docs"),
        F.sum("path_good").alias("good"),
        count("*").alias("paths"),
        F.round(F.sum(1 / col("host_paths"))).alias("hosts"),
        F.sum("squares").alias("by_doc"),
        F.sum(col("path_good") ** 2 / path_size).alias("by_path"),
        F.sum(col("path_good") * col("host_good") / host_size).alias("by_host"),
        F.sum(path_size * path_size / host_size).alias("paths_in_host"),
        (F.sum(path_size * path_size) / F.sum(path_size)).alias("paths_in_all"),
        (F.sum(path_size * host_size) / F.sum(path_size)).alias("hosts_in_all"),
    ).first()
    if not totals.paths:
        return base_rate, 1.0, 1.0

    def estimate_variance(sum_of_squares: float, coefficient: float) -> float:
        return max(sum_of_squares, 0.0) / coefficient if coefficient > 1e-6 else 0.0

    def prior_strength(between_var: float, within_var: float) -> float:
        correlation = (
            between_var / (between_var + within_var) if between_var > 1e-12 else 0.0
        )
        return 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1

    doc_var = estimate_variance(
        totals.by_doc - totals.by_path, totals.docs - totals.paths
    )
    path_excess_ss = (
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * doc_var
    )
    path_var = estimate_variance(path_excess_ss, totals.docs - totals.paths_in_host)
    host_excess_ss = (
        totals.by_host - totals.good**2 / totals.docs - (totals.hosts - 1) * doc_var
    )
    host_excess_ss -= (totals.paths_in_host - totals.paths_in_all) * path_var
    host_var = estimate_variance(host_excess_ss, totals.docs - totals.hosts_in_all)
    return (
        totals.good / totals.docs,
        prior_strength(host_var, path_var + doc_var),
        prior_strength(path_var, doc_var),
    )


def _score_documents(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    keys = [
        row_key().alias("row_key"),
        xxhash64(host).alias("host"),
        xxhash64(path).alias("path"),
    ]
    schema = (
        f"row_key {ROW_KEY_TYPE}, host long, path long, p_junk double, p_toxic double"
    )
    evidence_df = stage(
        docs.select(*keys, text_or_empty()).mapInArrow(
            partial(_classify_batches, classifier), schema
        )
    )
    p_good = (1 - col("p_junk")) * (1 - col("p_toxic"))
    return with_site_posteriors(
        evidence_df.withColumn("p_good", p_good), classifier.base_rate
    )


def _classify_batches(
    classifier: DocumentClassifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        p_junk, p_toxic = map(pa.array, classifier.chances(batch["text"]).T)
        yield batch.drop_columns("text").append_column("p_junk", p_junk).append_column(
            "p_toxic", p_toxic
        )
