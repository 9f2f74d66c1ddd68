"""Readers and writers: Parquet tables, text, tab-separated landing files,
JDBC, multi-collection scans and topic-shaped record streams."""
