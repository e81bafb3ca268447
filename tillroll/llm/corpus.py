"""Helpers for reading, keying, sampling and deduplicating corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id:bigint,variant:bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_variant_key() -> Column:
    """Return a hash of the text, to distinguish rows with the same id but different texts."""
    return xxhash64(text_or_empty()).alias("variant")


def row_key() -> Column:
    """Return a key for joining results back to their source rows, even if the id is null or duplicated."""
    return struct(col("doc_id").cast("bigint").alias("doc_id"), text_variant_key())


def pack_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct next to its ``row_key`` to avoid name collisions with temporary columns."""
    return docs_df.select(row_key().alias("row_key"), struct("*").alias("row"))


def deduplicate_by_id(
    df: DataFrame, id_col: str, tiebreaker: Column, *columns: Column
) -> DataFrame:
    """Return ``id`` and ``columns`` for each non-null id, keeping the row with the smallest ``tiebreaker``."""
    keyed_df = df.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("bigint").alias("id"), tiebreaker.alias("_variant"), *columns
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("_variant"))
    return (
        keyed_df.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_variant", "_place")
    )


def texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``id`` and ``text``, partitioned by id so that joins on it reuse a single shuffle."""
    return deduplicate_by_id(docs_df, "doc_id", text_variant_key(), text_or_empty())


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``.

    Rows are prefiltered to a small multiple of ``max_rows``, so task output does not grow with the table size.
    """
    hash_fraction = xxhash64(*keys) / 2.0**64 + 0.5
    return (
        df.filter(hash_fraction <= (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to rows that may be skewed on it.

    Spark splits a skewed join only if both sides come directly from a shuffle. Re-deriving the join key forces
    Spark to shuffle this small side again instead of reusing the aggregation's partitioning.
    """
    derived_key = when(count("*") > 0, col(key)).alias("_key")
    return (
        df.groupBy(key)
        .agg(derived_key, *aggregates)
        .drop(key)
        .withColumnRenamed("_key", key)
    )


def find_duplicates_by_digest(df: DataFrame) -> DataFrame:
    """Return each duplicate's ``id`` with ``first_id``, the smallest id that has the same ``digest``."""
    groups_df = aggregate_for_skew_join(
        df, "digest", F.min("id").alias("first_id"), count("*").alias("copies")
    )
    members_df = df.join(groups_df.filter(col("copies") > 1), "digest")
    return members_df.filter(col("id") != col("first_id")).select("id", "first_id")


def find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Return each exact duplicate's ``id`` with ``first_id``, the smallest id that has the same text."""
    return find_duplicates_by_digest(
        texts_df.select("id", unhex(sha2("text", 256)).alias("digest"))
    )
