"""Readers and writers: Parquet tables, CSV, workbooks and the run store."""
