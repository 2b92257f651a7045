"""Data sources and sinks: Parquet, CSV, text files and SQL databases."""
