"""Input tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``{folder}/{name}.parquet`` lazily; filters and projections push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
