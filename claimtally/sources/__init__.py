"""Readers for Parquet tables, delimited files, workbooks and ZIP archives."""
