"""Data sources: incoming CSV and JSON files, archives of those files, and landed Parquet tables."""
