"""Mergeable distinct-count sketches for columns of any type."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of 0.8% and exact counts at low cardinality.
_LOG_REGISTERS = 14


def sketch_key(value: Column) -> Column:
    """Hash non-null values, since HLL sketches do not accept doubles or timestamps and ignore empty strings."""
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(key: Column | str) -> Column:
    """Aggregate non-null integers, such as ids or a ``sketch_key``, into a HyperLogLog sketch."""
    return hll_sketch_agg(key, _LOG_REGISTERS)
