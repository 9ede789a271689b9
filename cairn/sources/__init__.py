"""Readers: Parquet tables, text lines, delimited records, JSON, catalog tables and JDBC."""
