from collections import Counter

from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    rows = [
        (1, "a", "Menu\nfirst\n\nOurs\nPair", "first\n\nOurs\nPair"),
        (2, "a", "Ours\n\nOurs\nPair", "Ours\n\nOurs\nPair"),
        (3, "b", "  Menu\r\nmenu\n\nPair", "menu\n\nPair"),
        (4, "c", "Menu\n" * 20_000 + "\nend", "\nend"),
        (5, None, "Pair\nMenu", "Pair"),
        (6, "c", "Menu", ""),
        (6, "c", "Menu", ""),
        (6, "c", "same id\nMenu", "same id"),
        (None, "c", "Menu\nno id", "no id"),
        (7, "c", None, None),
        (8, "c", "", ""),
    ]
    ids, sources, texts, expected = map(list, zip(*rows))
    docs = with_conflicting_columns(documents(spark, texts, ids, sources))
    clean_df = remove_cross_site_lines(docs, min_sites=3)
    assert clean_df.dtypes == docs.dtypes
    assert Counter(map(tuple, clean_df.select("doc_id", "text").collect())) == Counter(
        zip(ids, expected)
    )
    assert remove_cross_site_lines(documents(spark, [])).count() == 0


def test_exact_counts_resolve_low_precision_sketch_estimates(spark):
    lines_df = spark.range(1, 800).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("site")
    )
    lines_df = lines_df.withColumn("site", xxhash64("line", "site"))
    actual_df = find_cross_site_lines(
        lines_df.union(lines_df), min_sites=300, sketch_bits=6
    )
    assert sorted(row["line"] for row in actual_df.collect()) == list(range(300, 800))


def test_job_matches_reference_sql(spark, larger_dir):
    assert_matches_corpus_sql(
        jobs.line_dedup(spark, larger_dir), larger_dir, "line_dedup"
    )
