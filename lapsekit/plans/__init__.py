"""Whole jobs: read the input tables from a folder and return a result.

Each job function takes ``(spark, folder)`` where ``folder`` holds one
Parquet dataset per input table, and returns a lazy DataFrame.
"""
