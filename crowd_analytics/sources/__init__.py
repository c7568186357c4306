"""Readers and writers: Parquet tables, delimited text and landing export lines."""
