"""Aggregation helpers shared by several reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def build_struct(**fields: Column | str | float) -> Column:
    """Build a struct from named fields, treating non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def aggregate_to_rows(
    data: DataFrame | GroupedData, agg_structs: Iterable[Column]
) -> DataFrame:
    """Compute several structs of aggregates in one pass and explode them into one row per struct and group."""
    return (
        data.agg(array(*agg_structs).alias("_records"))
        .select("*", inline("_records"))
        .drop("_records")
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to a struct holding the most frequent non-null value; ties go to the smallest value."""
    sort_key = build_struct(
        rarity=-col(count_col), value=col(value_col), uses=col(count_col)
    )
    return F.min(when(col(value_col).isNotNull(), sort_key))
