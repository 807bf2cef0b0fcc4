"""Customer feature, label and value jobs over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.functions import days_between
from lapsekit.operators import churn_flow, cleaning, features as fx
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import checkpoint_root, job_folder


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Usable purchase rows as canonical ``customer_id, date, amount, product``."""
    return cleaning.clean_transactions(read_table(spark, folder, "purchases"))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The clean purchase rows, repeated rows and zero amounts kept."""
    return clean_purchases(spark, folder)


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary features per customer."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", *fx.rfm_columns(agg))


def _with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    tx = clean_purchases(spark, folder)
    return fx.purchase_aggregates(tx).join(fx.gap_statistics(tx), "customer_id", "left")


def gap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation and extremes of the whole-day gaps between purchases."""
    cols = fx.gap_columns()
    return _with_gaps(spark, folder).select("customer_id", *cols[:4])


def purchase_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Regularity of the gaps between a customer's purchases."""
    return _with_gaps(spark, folder).select("customer_id", fx.gap_columns()[4])


def purchase_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per month of each customer's active span."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", fx.velocity_column())


def purchase_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases in the last 90 days against the 90 days before."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", *fx.trend_columns())


def weekend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's purchases made on a weekend."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", fx.weekend_column())


def favorite_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month with the most purchases per customer, ties to the earliest."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", F.col("favorite_month").cast("int"))


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products and favourite product per customer."""
    agg = fx.row_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", "product_diversity", "favorite_product")


def estimated_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Two-year lifetime value from each customer's spend rate."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", fx.clv_column())


def _customer_totals(spark: SparkSession, folder: str, *more: Column) -> DataFrame:
    """Spend per customer, checkpointed: ranks and quartiles read it several times."""
    checkpoint_root(spark)
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", "total_dec", *more).checkpoint()


def spend_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile of total spend among customers, ties averaged."""
    ranked = fx.spend_percentile(_customer_totals(spark, folder))
    return ranked.select(
        "customer_id", F.col("total_dec").cast("double").alias("total_spend"), "spend_percentile"
    )


def value_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Spend quartile per customer: bronze, silver, gold or platinum."""
    tiers = fx.value_tiers(_customer_totals(spark, folder))
    return tiers.select(
        "customer_id",
        F.col("total_dec").cast("double").alias("total_spend"),
        "value_tier",
        fx.tier_name(F.col("value_tier")).alias("value_tier_name"),
    )


def spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend in the last 90 days against all earlier spend."""
    agg = fx.purchase_aggregates(clean_purchases(spark, folder))
    return agg.select("customer_id", *fx.spend_trend_columns())


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-feature matrix, written as a table with column descriptions.

    The table goes to a fresh folder under the shared checkpoint root and the
    returned DataFrame reads it back, so later steps start from the stored
    table rather than from the raw purchases.
    """
    matrix = fx.feature_matrix(clean_purchases(spark, folder))
    path = job_folder(spark, "feature_matrix")
    matrix.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Churn label at 60 days of inactivity before the latest purchase."""
    return fx.churn_labels(clean_purchases(spark, folder), 60)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Features joined to churn labels; fails when no customer has both."""
    tx = clean_purchases(spark, folder)
    table = fx.training_table(fx.feature_matrix(tx), fx.churn_labels(tx, 60))
    if table.isEmpty():
        raise ValueError("training table is empty: no customer has both features and a label")
    return table


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean purchase with the previous purchase date and the gap."""
    gaps = fx.purchase_gaps(clean_purchases(spark, folder))
    return gaps.select("customer_id", F.col("date").alias("transaction_date"), "previous_date", "gap_days")


def lapsed_high_value(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The lapsed customers (churned at 60 days) with the highest lifetime value."""
    tx = clean_purchases(spark, folder)
    agg = fx.purchase_aggregates(tx)
    customers = agg.select(
        "customer_id",
        days_between(F.col("last"), F.col("R")).alias("days_since_last_purchase"),
        F.col("total_dec").cast("double").alias("total_spend"),
        fx.clv_column(),
    ).where(F.col("days_since_last_purchase") > 60)
    top = customers.orderBy(F.desc("estimated_clv"), "customer_id").limit(limit)
    order = Window.orderBy(F.desc("estimated_clv"), "customer_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *customers.columns)


def churn_by_value_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate and mean lifetime value per spend tier."""
    churned = (days_between(F.col("last"), F.col("R")) > 60).cast("int").alias("is_churned")
    base = fx.value_tiers(_customer_totals(spark, folder, fx.clv_column(), churned))
    return base.groupBy("value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_churned").cast("long").alias("churned"),
        (F.sum("is_churned") / F.count(F.lit(1))).alias("churn_rate"),
        F.avg("estimated_clv").alias("avg_clv"),
    )


def category_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate by the catalog category of each customer's favourite product.

    Names are matched after trimming blanks and ignoring case.
    """
    tx = clean_purchases(spark, folder)
    agg = fx.row_aggregates(tx).select(
        "customer_id",
        "favorite_product",
        (days_between(F.col("last"), F.col("R")) > 60).cast("int").alias("is_churned"),
    )
    catalog = read_table(spark, folder, "product_catalog").select(
        F.lower(F.trim("product_name")).alias("_key"), "category"
    )
    joined = agg.join(catalog, F.lower(F.trim(F.col("favorite_product"))) == F.col("_key"), "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_churned").cast("long").alias("churned"),
        (F.sum("is_churned") / F.count(F.lit(1))).alias("churn_rate"),
    )


def monthly_churn_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Customers gained, churned (60 days) and won back per month."""
    return churn_flow.monthly_churn_flow(clean_purchases(spark, folder))
