"""Risk tiers and per-customer action plans.

Two boundary rules exist on purpose. Reports put a probability of exactly
0.4 in *low* and exactly 0.7 in *medium* (right-closed bins, with 0 in low);
customer-facing levels and actions move those two values up a level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEDIUM_FROM = 0.4
HIGH_FROM = 0.7
TIERS = ("low", "medium", "high")


def risk_tier(p: Column) -> Column:
    """low for p <= 0.4 (0 included), medium for 0.4 < p <= 0.7, high above."""
    return F.when(p > HIGH_FROM, "high").when(p > MEDIUM_FROM, "medium").otherwise("low")


def risk_level(p: Column) -> Column:
    """HIGH from 0.7, MEDIUM from 0.4, else LOW (boundaries go up a level)."""
    return F.when(p >= HIGH_FROM, "HIGH").when(p >= MEDIUM_FROM, "MEDIUM").otherwise("LOW")


def with_risk_tier(scored: DataFrame) -> DataFrame:
    return scored.withColumn("risk_tier", risk_tier(F.col("churn_probability")))


def customer_actions(scored: DataFrame, absence_days: int = 60) -> DataFrame:
    """Action and discount per customer, and whether the absence is long."""
    p = F.col("churn_probability")
    return scored.select(
        "customer_id",
        "churn_probability",
        F.when(p >= HIGH_FROM, "immediate").when(p >= MEDIUM_FROM, "prevention").otherwise("healthy").alias("action"),
        F.when(p >= HIGH_FROM, 20.0).when(p >= MEDIUM_FROM, 10.0).otherwise(0.0).alias("discount_percent"),
        (F.col("days_since_last_purchase") > absence_days).alias("long_absence"),
    )
