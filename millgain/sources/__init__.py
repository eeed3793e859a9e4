"""Data sources and sinks: Parquet folders, published tables and SQL databases."""
