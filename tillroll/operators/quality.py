"""Profiles of raw tables, before any cleaning. NaN counts as missing throughout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import percent, sum_or_zero
from tillroll.functions.sketches import distinct_sketch, sketch_key
from tillroll.sources.tables import create_small_dataframe

# Values of all columns share one long table, each in the slot of its own type, so that none loses precision.
_SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


def _nan_to_null(field: StructField) -> Column:
    value = col(field.name)
    return (
        when(~isnan(value), value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value
    )


def _get_type_slot(field: StructField) -> str:
    for kind, slot in (
        (IntegralType, "whole"),
        (NumericType, "real"),
        (TimestampNTZType, "moment"),
    ):
        if isinstance(field.dataType, kind):
            return slot
    return "text"


def _to_value_struct(position: int, field: StructField) -> Column:
    slots = [
        (_nan_to_null(field) if slot == _get_type_slot(field) else lit(None))
        .cast(data_type)
        .alias(slot)
        for slot, data_type in _SLOT_TYPES.items()
    ]
    return struct(lit(position).alias("position"), *slots)


def quality_report(table: DataFrame) -> DataFrame:
    """One row per column: type, missing values, exact distinct values and range, from a single scan."""
    fields = table.schema.fields
    values = (
        table.select(
            inline(
                array(
                    *[
                        _to_value_struct(position, field)
                        for position, field in enumerate(fields)
                    ]
                )
            )
        )
        .groupBy("position", *_SLOT_TYPES)
        .agg(count("*").alias("rows"))
        .withColumn("number", coalesce(col("whole").cast("double"), "real"))
        .withColumn(
            "text",
            coalesce("text", substring_index(col("moment").cast("string"), ".", 1)),
        )
    )
    missing = col("number").isNull() & col("text").isNull()
    null_count = sum_or_zero(when(missing, col("rows")))
    profiles = values.groupBy("position").agg(
        null_count.alias("null_count"),
        bround(percent(null_count, F.sum("rows")), 2).alias("null_pct"),
        count_if(~missing).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    columns = create_small_dataframe(
        table.sparkSession,
        [
            (position, field.name, field.dataType.simpleString())
            for position, field in enumerate(fields)
        ],
        "position int, column_name string, data_type string",
    )
    report = columns.join(profiles, "position", "left").drop("position")
    return report.fillna(0, ["null_count", "distinct_count"])


def monthly_quality(lines: DataFrame) -> DataFrame:
    """Per month and column: exact row and null counts and estimated distinct values; only sketches move."""
    profiles = [
        build_struct(
            column_name=name,
            row_count=count("*"),
            null_count=count("*") - count(name),
            distinct_estimate=hll_sketch_estimate(distinct_sketch(name)),
        )
        for name in lines.columns
    ]
    keys = struct(
        month_start(),
        *[sketch_key(_nan_to_null(field)).alias(field.name) for field in lines.schema]
    )
    # Sketch aggregates interpret their inputs; behind a generator the hashing stays compiled, four times faster.
    return aggregate_to_rows(
        lines.select(inline(array(keys))).groupBy("month_start"), profiles
    )


def source_summary(lines: DataFrame, source_name: str) -> DataFrame:
    """One row: the size, time span, customers and invoices of a table of invoice lines."""
    purchases = lines.groupBy("invoice_no", "customer_id").agg(
        count("*").alias("rows"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
    )
    return purchases.agg(
        lit(source_name).alias("source_name"),
        sum_or_zero("rows").alias("row_count"),
        F.min("first").alias("first_invoice_date"),
        F.max("last").alias("last_invoice_date"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("invoice_no").alias("invoices"),
    )
