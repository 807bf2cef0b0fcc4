"""Jobs over uploaded files (``uploads`` and ``upload_lines``).

The intake and validation jobs also record a session per upload, as the
application's session store would: accepted files get status ``uploaded``,
validated ones ``configured`` with their validation record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import features as fx, uploads as up
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import job_folder


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_lines")


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The column playing each role in every upload."""
    return up.map_columns(read_table(spark, folder, "uploads"))


def detect_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Detected type of every column of every upload."""
    uploads, lines = _inputs(spark, folder)
    return up.detect_column_types(spark, uploads, lines)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, columns and a five-line preview per upload."""
    uploads, lines = _inputs(spark, folder)
    return up.table_overview(uploads, lines, 5)


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer, date, amount and product of every line of mapped uploads."""
    uploads, lines = _inputs(spark, folder)
    return up.coerce_types(spark, uploads, lines).drop("file_name", "has_product")


def upload_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions of every accepted, fully mapped upload."""
    uploads, lines = _inputs(spark, folder)
    return up.upload_cleaning(spark, uploads, lines).drop("has_product")


def upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Registers uploads and stores a session for each accepted one."""
    uploads, lines = _inputs(spark, folder)
    intake = up.upload_intake(spark, uploads, lines)
    sessions = intake.where("accepted").select(
        "upload_id", "file_name", F.lit("uploaded").alias("status"), "row_count", "column_count", "column_types"
    )
    sessions.write.mode("overwrite").parquet(f"{job_folder(spark, 'sessions')}/uploaded")
    return intake


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validates every upload and stores the record with status ``configured``."""
    uploads, lines = _inputs(spark, folder)
    validation = up.upload_validation(uploads, lines)
    validation.withColumn("status", F.lit("configured")).write.mode("overwrite").parquet(
        f"{job_folder(spark, 'sessions')}/configured"
    )
    return validation


def upload_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 features per upload and customer, each upload on its own."""
    uploads, lines = _inputs(spark, folder)
    tx = up.upload_cleaning(spark, uploads, lines)
    matrix = fx.feature_matrix(tx.drop("line_no"), scope=["upload_id"])
    has_product = tx.groupBy("upload_id").agg(F.max("has_product").alias("_has_product"))
    out = matrix.join(has_product, "upload_id")
    return out.withColumn(
        "product_diversity", F.when(F.col("_has_product"), F.col("product_diversity"))
    ).drop("_has_product")
