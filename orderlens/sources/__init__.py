"""Declared schemas, typed Parquet scans and partitioned database reads."""
