"""Pages of the predictions that runs have stored, most at-risk customers first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators.positions import with_positions
from lapsekit.reports.insights import prediction_pages
from lapsekit.sources.runstore import read_run
from lapsekit.sources.versions import VersionedStore


def number_pages(predictions: DataFrame, page_size: int = 100, min_clv: float | None = None) -> DataFrame:
    """Position and page of every customer in its run, and in its risk tier of the run.

    Customers are ordered by falling churn probability, then by id. ``min_clv``
    leaves out customers with a lower lifetime value before they are numbered.
    """
    rows = predictions if min_clv is None else predictions.where(F.col("estimated_clv") >= min_clv)
    rows = rows.withColumn("_falling", -F.col("churn_probability"))
    order = ["_falling", "customer_id"]
    rows = with_positions(with_positions(rows, ["run_id"], order), ["run_id", "risk_tier"], order, "tier_position")
    page = lambda position: (F.floor(F.col(position) / page_size) + 1).cast("long")
    return rows.select(
        "run_id", "customer_id", "churn_probability", "risk_tier", "estimated_clv", "days_since_last_purchase",
        (F.col("position") + 1).alias("position"), page("position").alias("page"),
        (F.col("tier_position") + 1).alias("tier_position"), page("tier_position").alias("tier_page"),
    )


def all_pages(spark: SparkSession, root: str, name: str = "predictions", page_size: int = 100, min_clv: float | None = None) -> DataFrame:
    """:func:`number_pages` of every run stored under ``root``."""
    return number_pages(VersionedStore(spark, root).read(name), page_size, min_clv)


def stored_page(
    spark: SparkSession, root: str, run_id: str, page: int = 1, tier: str | None = None,
    min_clv: float | None = None, page_size: int = 100, name: str = "predictions",
) -> DataFrame:
    """One page of one run, read without opening other runs."""
    return prediction_pages(read_run(spark, root, name, run_id), tier, min_clv, page_size, (page - 1) * page_size)
