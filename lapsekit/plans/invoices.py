"""Jobs over raw wholesale invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.operators import cleaning, features as fx
from lapsekit.sources import csv as csv_io
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import job_folder

IMPORT_ROWS = 50_000


def normalize_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines as purchase transactions with an amount and a text id."""
    return cleaning.normalize_invoice_lines(read_table(spark, folder, "invoice_lines"))


def invoice_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(normalize_invoice_lines(spark, folder))


def invoice_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 features and the 60-day churn label per invoice customer."""
    tx = invoice_transactions(spark, folder)
    return fx.training_table(fx.feature_matrix(tx), fx.churn_labels(tx, 60))


def invoice_import(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized invoice lines, a seeded sample of at most 50,000, as CSV.

    The sample is written with a header and read back with its schema.
    """
    sample = cleaning.sample_rows(normalize_invoice_lines(spark, folder), IMPORT_ROWS, seed=42)
    path = job_folder(spark, "invoice_import")
    csv_io.write_csv(sample, path)
    return csv_io.read_transactions_export(spark, path)
