"""Data sources and sinks: declared schemas, Parquet tables, CSV exports and output folders."""
