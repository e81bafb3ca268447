"""Boilerplate removal by cross-site line deduplication, using only built-in DataFrame functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.corpus import pack_rows_with_key, row_key
from tillroll.sources.scratch import stage

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites, preserving all rows and columns of ``docs``.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are kept, as are lines repeated
    only within a single site. Documents with a null site do not contribute to site counts but are still cleaned.
    Null text stays null, and text consisting entirely of boilerplate becomes an empty string.

    With ``spare_copies``, identical texts count only towards the site of the copy with the smallest id. A document
    copied in full by many sites is then left for document-level deduplication, which keeps one copy.
    """
    cleaned = _clean_documents(docs, min_sites, site_col, sketch_bits, spare_copies)
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def line_removal_report(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` produced by :func:`remove_cross_site_lines`."""
    cleaned = _clean_documents(
        docs.select("doc_id", "text", col(site_col).alias("site")),
        min_sites,
        "site",
        sketch_bits,
    )
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the ``line`` values that occur with at least ``min_sites`` distinct ``site`` values.

    Each task builds a HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, so even a line on every page
    shuffles only one row per task. Estimates within six standard errors of the threshold are recounted exactly.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    estimates = stage(
        lines.groupBy("line")
        .agg(approx_site_count)
        .filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") >= min_sites + margin
    borderline_lines = stage(
        lines.select("line", "site").join(
            estimates.filter(~is_above_margin), "line", "left_semi"
        )
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        count_distinct("site").alias("sites")
    )
    return (
        estimates.filter(is_above_margin)
        .unionByName(exact_counts.filter(col("sites") >= min_sites))
        .select("line")
    )


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _select_lines_from_distinct_texts(lines: DataFrame) -> DataFrame:
    """Select ``line`` and ``site`` from one copy of each text: the lowest-id copy with a non-null site."""
    first_copy = F.min(struct(col("row_key.doc_id").isNull(), "row_key", "site")).alias(
        "first"
    )
    first_copies = (
        lines.filter(col("site").isNotNull()).groupBy("row_key.variant").agg(first_copy)
    )
    deduplicated = lines.join(
        first_copies.select("first.row_key", "first.site"),
        ["row_key", "site"],
        "left_semi",
    )
    return stage(deduplicated.select("line", "site"))


def _clean_documents(
    docs: DataFrame,
    min_sites: int,
    site_col: str,
    sketch_bits: int,
    spare_copies: bool = False,
) -> DataFrame:
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col))
    keyed_docs = docs.select(
        row_key().alias("row_key"), site_hash.alias("site"), "text"
    )
    trimmed_line = btrim("line", lit(_WHITESPACE_CHARS))
    lines = stage(
        keyed_docs.select(
            "row_key", "site", posexplode(_split_lines("text")).alias("place", "line")
        )
        .filter(trimmed_line != "")
        .withColumn("line", unhex(md5(trimmed_line)))
    )
    cross_site_lines = find_cross_site_lines(
        _select_lines_from_distinct_texts(lines) if spare_copies else lines,
        min_sites,
        sketch_bits,
    )
    boilerplate = lines.join(cross_site_lines, "line", "left_semi")
    removed_positions = boilerplate.groupBy("row_key").agg(
        collect_set("place").alias("places")
    )

    split_docs = (
        pack_rows_with_key(docs)
        .join(removed_positions, "row_key", "left")
        .select("row", "places", _split_lines("row.text").alias("lines"))
    )
    retained_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "places"
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: col("lines")[pos]), "\n"
    )
    return split_docs.select(
        "row",
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("places")).cast("bigint").alias("n_removed"),
        when(col("places").isNull(), col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )
