"""Sinks: managed Parquet tables in the Spark catalog, with load, merge and delete operations."""
