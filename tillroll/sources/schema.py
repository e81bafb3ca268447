"""Schema definitions and schema validation for the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_TYPES = {
    "invoice_no": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoice_date": TimestampNTZType(),
    "unit_price": DoubleType(),
    "customer_id": LongType(),
    "country": StringType(),
}

LINE_COLUMNS = tuple(_LINE_TYPES)
REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
)
LINE_SCHEMA = _build_schema(**_LINE_TYPES)
SALES_SCHEMA = _build_schema(**_LINE_TYPES, line_revenue=DoubleType())

TABLE_SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_csv": _build_schema(
        record_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "invoice_feed": _build_schema(
        message_id=LongType(), received_at=TimestampNTZType(), **_LINE_TYPES
    ),
    "campaign_contacts": _build_schema(
        contact_id=LongType(),
        campaign=StringType(),
        customer_id=LongType(),
        offer=StringType(),
        sent_at=TimestampNTZType(),
    ),
    "rfm_prototypes": _build_schema(
        cluster_id=LongType(),
        recency=DoubleType(),
        frequency=DoubleType(),
        monetary=DoubleType(),
    ),
    "segment_playbook": _build_schema(
        segment=StringType(), next_action=StringType(), channel=StringType()
    ),
}

# Stored types that the Parquet reader can losslessly convert to the declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every missing column and type mismatch; extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
