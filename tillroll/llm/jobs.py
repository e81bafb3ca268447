"""Jobs that run each corpus operator on a directory of tables with its default settings.

Each job reports on every row of its input table. For operators that rewrite text, the report includes digests of
the output so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tillroll.llm.corpus import WORD_PATTERN, read_corpus_table
from tillroll.llm.decontamination import contamination_report
from tillroll.llm.embedding_dedup import embedding_components
from tillroll.llm.html_extraction import bootstrap_block_weights, extract_main_text
from tillroll.llm.line_dedup import line_removal_report
from tillroll.llm.mixing import plan_mixture
from tillroll.llm.near_dedup import near_duplicate_classes
from tillroll.llm.pii import bootstrap_tagger, find_personal_data
from tillroll.llm.pii_patterns import PATTERN_KINDS
from tillroll.llm.quality import score_quality
from tillroll.llm.quality_model import fit_document_classifier
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.suffix_dedup import remove_repeated_bytes


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text as a single line, with its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, bootstrap_block_weights(pages))
    texts = articles.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count and component, linking same-label vectors with cosine similarity >= 0.98."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing lines that appear in ten or more sources."""
    return line_removal_report(read_corpus_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and report the best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all 200-byte substrings that occur more than once."""
    span_lengths = transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(
            span_lengths, lit(0).cast("bigint"), lambda acc, length: acc + length
        ).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all word 13-grams that appear in an earlier document."""
    normalised_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    deduped_docs = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mixture 150% of the corpus size, with source weights 3, 1 and 2."""
    return plan_mixture(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is neither junk nor toxic from its text, source and language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        docs,
        fit_document_classifier(docs, read_corpus_table(spark, data_dir, "labels")),
    )
