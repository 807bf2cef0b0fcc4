"""Export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators.cleaning import usable_rows
from lapsekit.sources import csv as csv_io
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import job_folder


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean purchases as CSV with a header and reads them back."""
    raw = read_table(spark, folder, "purchases")
    rows = raw.where(usable_rows(F.col("customer_id"), F.col("transaction_date"), F.col("amount"))).select(
        "transaction_id", "customer_id", "transaction_date", "amount", "product_name"
    )
    path = job_folder(spark, "export_transactions_csv")
    csv_io.write_csv(rows, path)
    return csv_io.read_transactions_export(spark, path)
