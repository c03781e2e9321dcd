"""Readers: Parquet tables by name, fixed-length extract records, JDBC metadata."""
