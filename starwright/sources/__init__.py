"""I/O for Parquet tables, CSV files, SQL databases and shared scratch storage."""
