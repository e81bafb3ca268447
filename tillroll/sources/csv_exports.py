"""CSV I/O for invoice lines: strict parsing of raw exports and lossless writing of cleaned sales.

Exports are read as text lines and then parsed, because Spark's CSV reader neither keeps the raw text of
every malformed record nor reports why it failed, and it accepts numbers and dates that the export format
does not allow.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    lit,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.sources import files
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import (
    LINE_COLUMNS,
    LINE_SCHEMA,
    REQUIRED_COLUMNS,
    SALES_SCHEMA,
)

SALES_EXPORT_NAME = "clean_sales_csv"
HEADER_PREFIX = "InvoiceNo,"
LOADED = "loaded"
INVALID = "invalid"
SKIPPED = "skipped"

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_COLUMNS) - 1}}}\z"
)

# The accepted format of each non-string field; the first capture group holds the value.
_VALUE_PATTERNS = {
    "quantity": r"(-?\d+)",
    "invoice_date": r"(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)",
    "unit_price": r"(-?\d+(?:\.\d+)?)",
    "customer_id": r"(\d+)(?:\.0)?",
}

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

Reader = DataFrameReader | DataStreamReader


def read_export_lines(reader: Reader, folder: str) -> DataFrame:
    """Read the files under ``folder`` as ``file_name`` and ``line_text`` rows, in batch or streaming mode."""
    text = reader.text(folder, recursiveFileLookup=True)
    return text.select("_metadata.file_name", col("value").alias("line_text"))


def _parse_field(name: str) -> Column:
    """Cast a field to its declared type, returning null if it is empty, malformed or out of range."""
    text = col("fields")[name]
    if name in _VALUE_PATTERNS:
        text = regexp_extract(text, rf"\A{_VALUE_PATTERNS[name]}\z", 1)
    return nullif(text, lit("")).try_cast(LINE_SCHEMA[name].dataType)


def _first_failed_check() -> Column:
    reason = when(col("fields").isNull(), "field_count")
    for name in REQUIRED_COLUMNS:
        reason = reason.when(col(name).isNull(), name)
    has_customer_id = ~col("fields.customer_id").isin("", "NaN")
    return reason.when(has_customer_id & col("customer_id").isNull(), "customer_id")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the eight typed invoice line columns, a ``status`` and a ``reason``.

    Empty lines and headers are marked as skipped. An invalid record's reason is ``field_count`` or the first field
    that fails to parse. Whitespace is not trimmed, and malformed records never fail the job.
    """
    text = col("line_text")
    string_schema = ", ".join(f"{name} string" for name in LINE_COLUMNS)
    fields = when(
        text.rlike(_RECORD_PATTERN), from_csv(text, string_schema, _CSV_OPTIONS)
    )
    is_skipped = (text == "") | text.startswith(HEADER_PREFIX)
    status = (
        when(is_skipped, SKIPPED)
        .when(col("reason").isNull(), LOADED)
        .otherwise(INVALID)
    )
    return (
        # Explode a one-element array to parse each line once; a plain column would be inlined into every filter.
        lines.withColumn("fields", explode(array(fields)))
        .withColumns({name: _parse_field(name) for name in LINE_COLUMNS})
        .withColumn("reason", when(~is_skipped, _first_failed_check()))
        .withColumn("status", status)
        .drop("fields")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records as typed invoice lines, without deduplicating them."""
    return parsed.filter(col("status") == LOADED).select(*LINE_COLUMNS)


def invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their source, raw text and failure reason."""
    return parsed.filter(col("status") == INVALID).drop("status", *LINE_COLUMNS)


def write_sales_csv(sales: DataFrame, out: OutputFolder) -> str:
    """Write cleaned sales as CSV with a header, preserving whitespace, quotes and nulls, and return the path."""
    # Casting to string matches the exports' timestamp format and includes fractional seconds only if present.
    rows = sales.select(*SALES_SCHEMA.names).withColumn(
        "invoice_date", col("invoice_date").cast("string")
    )
    files.replacing(rows, out.path(SALES_EXPORT_NAME), "csv").options(
        **_CSV_OPTIONS, header=True
    ).save()
    return out.path(SALES_EXPORT_NAME)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales CSV written by ``write_sales_csv``."""
    # With a null marker that never occurs, an unquoted empty field is null but a quoted one stays an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue="\0",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    )
    return reader.csv(path, SALES_SCHEMA, header=True, multiLine=True, mode="FAILFAST")
