"""Readers: Parquet tables, text lines, CSV exports, fixed-width feeds, JDBC, workbooks."""
