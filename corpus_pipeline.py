"""Build a training mix from raw documents: filter, strip boilerplate, deduplicate, decontaminate and weight sources.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. ``DATA_DIR`` must contain the ``documents``,
``labels`` and ``benchmark`` tables. Each stage's output is written to Parquet and read back by the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll.llm.corpus import WORD_PATTERN, read_corpus_table
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.line_dedup import remove_cross_site_lines
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.quality import filter_by_quality
from tillroll.llm.quality_model import fit_document_classifier
from tillroll.session import build_session
from tillroll.sources.outputs import OutputFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality (including null or blank) and toxic documents using a classifier trained on ``labels``."""
    return filter_by_quality(
        docs, fit_document_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, ignoring full-document duplicates, and drop documents with no words left."""
    return _with_char_count(remove_cross_site_lines(docs, spare_copies=True)).filter(
        col("text").rlike(WORD_PATTERN)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, leaving all other rows unchanged."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with ``n_words``. Documents with no words are excluded."""
    return _with_char_count(mix_sources(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output by stage name to ``out_dir`` (default: scratch space)."""
    output_folder = OutputFolder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = output_folder.write(name, apply_stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    with build_session() as session:
        run(session, options.data_dir, options.out_dir)
