"""Readers and writers: Parquet tables, delivered CSV lines, ZIP archives."""
