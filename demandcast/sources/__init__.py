"""Readers: Parquet tables, delimited text lines, JDBC sources and named views."""
