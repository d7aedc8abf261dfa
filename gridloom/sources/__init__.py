"""Readers and writers for text formats, Parquet tables, and state persisted between runs."""
