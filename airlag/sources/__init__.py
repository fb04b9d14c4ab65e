"""Data sources and sinks: CSV files, Parquet tables, feeds and stored results."""
