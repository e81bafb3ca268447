import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import to_sorted_pandas, create_spark_df
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.logistic import sigmoid
from tillroll.llm.quality import (
    filter_by_quality,
    score_quality,
    parse_host_and_path_prefix,
    with_site_posteriors,
)
from tillroll.llm.quality_model import fit_document_classifier
from tillroll.llm.sparse_logistic import SparseMatrix, fit_sparse_logistic

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, larger_dir):
    docs, labels = (
        read_corpus_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    classifier = fit_document_classifier(docs, labels.where(~is_held_out))
    scored = to_sorted_pandas(
        score_quality(docs, classifier).join(labels.where(is_held_out), "doc_id")
    )
    is_good = (scored["quality"] == 1) & (scored["toxic"] == 0)
    assert ((scored["p_junk"] < 0.5) == scored["quality"]).mean() >= 0.95
    assert (
        scored["kept"][is_good].mean() >= 0.95
        and scored["kept"][~is_good].mean() <= 0.3
    )


def test_held_out_toxic_recall_in_each_language(spark, larger_dir):
    data_dir = os.path.join(os.path.dirname(larger_dir), "sf0.1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 4 == 0
    classifier = fit_document_classifier(docs, labels.where(is_train))
    held_out = labels.where(~is_train & (col("quality") == 1)).join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    keep_rate = (
        to_sorted_pandas(score_quality(docs, classifier).join(held_out, "doc_id"))
        .groupby(["toxic", "lang"])["kept"]
        .mean()
    )
    assert list(keep_rate[1].index) == ["de", "en", "es", "fr"]
    assert (keep_rate[1] <= 0.3).all() and (keep_rate[0] >= 0.95).all()


def test_classifier_learns_many_rare_toxic_words(spark):
    rng = random.Random(3)
    # Synthetic toxic vocabulary: 150 random words, each appearing in only four labelled documents.
    toxic_words = ["".join(rng.choices("cfghjpqvwxyz", k=8)) for _ in range(150)]

    def generate_text_with_word(word: str) -> str:
        return " ".join(f"{generate_text(rng, 10)} {word}" for _ in range(3))

    def generate_benign_texts(count: int) -> list[str]:
        return [
            generate_text_with_word("".join(rng.choices("abdeiklmnorst", k=8)))
            for _ in range(count)
        ]

    texts = [
        *map(generate_text_with_word, toxic_words * 4),
        *generate_benign_texts(2_400),
    ]
    labels = spark.createDataFrame(
        [(doc_id, 1, int(doc_id < 600)) for doc_id in range(len(texts))], LABELS
    )
    classifier = fit_document_classifier(documents(spark, texts), labels)
    is_toxic = (
        classifier.chances(
            pa.array(
                [
                    *map(generate_text_with_word, toxic_words),
                    *generate_benign_texts(150),
                ]
            )
        )[:, 1]
        > 0.5
    )
    assert is_toxic[:150].mean() >= 0.95 and not is_toxic[150:].any()


def test_sparse_fit_satisfies_optimality_conditions_for_all_features():
    rng = np.random.default_rng(2)
    dense = (rng.random((200, 500)) < 0.05) * rng.integers(1, 4, (200, 500))
    labels = (dense[:, :10].sum(axis=1) > 1).astype(int)
    prior = np.zeros(500)
    ridge = np.full(500, 0.1)
    lasso = np.ones(500)
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights = fit_sparse_logistic(features, labels, prior, ridge, lasso)
    gradient = dense.T @ (sigmoid(dense @ weights) - labels) + ridge * weights
    assert gradient[weights != 0] == pytest.approx(
        -np.sign(weights[weights != 0]), abs=0.002
    )
    assert np.abs(gradient[weights == 0]).max() <= 1.002


def compute_posteriors(
    spark, site_stats: dict[tuple[str, str], tuple[int, float]]
) -> pd.DataFrame:
    """Score one borderline document per site, given the site's count of other documents and the fraction that are good."""
    rows = [
        (*site, p_good)
        for site, (count, good_rate) in site_stats.items()
        for p_good in [
            0.5,
            *np.where(np.arange(count) < good_rate * count, 0.999999, 0.000001),
        ]
    ]
    predictions_df = create_spark_df(
        spark, pd.DataFrame(rows, columns=["host", "path", "p_good"])
    )
    scored = to_sorted_pandas(with_site_posteriors(predictions_df, base_rate=0.5))
    assert ((scored["score"] > 0.5) == (scored["p_good"] > 0.5))[
        scored["p_good"] != 0.5
    ].all()
    return scored[scored["p_good"] == 0.5].set_index(["host", "path"])["score"]


def test_site_prior_shifts_borderline_scores_according_to_sample_size(spark):
    site_stats = {
        (f"good{host}", path): (200, 0.9) for host in range(4) for path in "ab"
    }
    site_stats |= {
        (f"bad{host}", path): (200, 0.1) for host in range(4) for path in "ab"
    }
    site_stats |= {
        ("good0", "spam"): (200, 0.05),
        ("good1", "new"): (0, 0),
        ("tiny", "a"): (1, 0),
        ("unseen", "a"): (0, 0),
    }
    score = compute_posteriors(spark, site_stats)
    assert (
        score["good0", "spam"] < 0.2
        and score["good0", "a"] > 0.8
        and score["good1", "new"] > 0.8
    )
    assert (
        score["bad0", "a"]
        < 0.2
        < score["tiny", "a"]
        < score["unseen", "a"]
        == pytest.approx(0.47, abs=0.01)
    )


def test_sites_within_sampling_noise_share_global_prior(spark):
    score = compute_posteriors(
        spark,
        {(f"host{host}", "a"): (10, (0.6, 0.7, 0.8)[host % 3]) for host in range(30)},
    )
    assert score.max() - score.min() < 1e-6


def test_handles_edge_case_rows_and_missing_labels(spark):
    rng = random.Random(9)
    # Synthetic low-quality text: a repeated word followed by symbols.
    junk = "buy### " * 50
    texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(30)] + [
        junk + generate_text(rng, 5) for _ in range(10)
    ]
    labels = [(doc_id, int(doc_id < 30), None) for doc_id in range(40)] + [
        (None, 1, 1),
        (0, None, None),
        (999, 0, 1),
    ]
    classifier = fit_document_classifier(
        documents(spark, texts), spark.createDataFrame(labels * 2, LABELS), 30
    )
    edge_case_texts = [
        texts[0],
        texts[0],
        generate_text(rng, 20_000),
        texts[1],
        junk,
        None,
        " \n",
    ]
    docs = with_conflicting_columns(
        documents(
            spark, edge_case_texts, [1, 1, 2, None, 2, 4, 5], [None] * 7, [None] * 7
        )
    )
    filtered_df = filter_by_quality(docs, classifier)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row["text"] for row in filtered_df.collect()) == sorted(
        edge_case_texts[:4]
    )

    untrained = fit_document_classifier(
        documents(spark, []), spark.createDataFrame([], LABELS)
    )
    assert filter_by_quality(docs, untrained).count() == 5
    assert score_quality(documents(spark, []), untrained).count() == 0


def test_parses_host_and_path_prefix(spark):
    rows = [("https://Example.org/en/1?a=b",), ("http://example.org",), ("%% ://",)]
    urls = spark.createDataFrame(rows, "url string")
    actual = [
        tuple(row)
        for row in urls.select(*parse_host_and_path_prefix(col("url"))).collect()
    ]
    assert actual == [("example.org", "en"), ("example.org", ""), (None, None)]
