"""Quality, profiling and threshold jobs over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import cleaning, features as fx, profiling
from lapsekit.plans.customers import clean_purchases
from lapsekit.sources.tables import read_table


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Fitness score of the raw purchase table before cleaning."""
    raw = read_table(spark, folder, "purchases")
    return profiling.validate_transactions(raw, "customer_id", "transaction_date", "amount")


def profile_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Size, customers, date range and amount statistics of clean purchases."""
    return profiling.profile_transactions(clean_purchases(spark, folder))


def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Average purchases per customer, one-time and repeat buyers."""
    return profiling.profile_customers(clean_purchases(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most bought products and the number of distinct products."""
    return profiling.top_products(clean_purchases(spark, folder), 10)


def recommend_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Churn threshold recommended from the exact distribution of gaps."""
    return profiling.recommend_threshold(fx.purchase_gaps(clean_purchases(spark, folder)))


def approx_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched gap percentiles and the recommended threshold."""
    return profiling.approx_gap_percentiles(fx.purchase_gaps(clean_purchases(spark, folder)))


def churn_rate_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate at each candidate inactivity threshold."""
    return profiling.churn_rate_by_threshold(fx.churn_labels(clean_purchases(spark, folder)))


def approx_spend_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched spend quartile edges over all customers."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    totals = agg.select(F.col("total_dec").cast("double").alias("total_spend"))
    return profiling.approx_spend_quartiles(totals)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per calendar month."""
    return profiling.approx_monthly_active_customers(clean_purchases(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched ten most bought products."""
    return profiling.approx_top_products(clean_purchases(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of 100 clean purchase rows."""
    return cleaning.sample_rows(clean_purchases(spark, folder), 100, seed=42)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly acquisition cohorts and the share of each still buying later."""
    return profiling.cohort_retention(clean_purchases(spark, folder))
