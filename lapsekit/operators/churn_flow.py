"""Customers gained, lost and won back in each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.features import purchase_gaps
from lapsekit.sources.workdir import checkpoint_root


def monthly_churn_flow(tx: DataFrame, threshold: int = 60) -> DataFrame:
    """One row per calendar month from the first purchase to the last.

    A customer is new with the first purchase, churns once ``threshold`` + 1
    whole days have passed without another one, and is won back by the next.
    ``active_customers`` counts those active at the month's end, in the last
    month at the latest purchase; ``churn_rate`` is the share of the previous
    month's active customers that churned. No purchases give no rows.

    Purchases are reduced to distinct times per customer, and only those that
    change a customer's state go on to the monthly counts. The running total
    is over months, of which there are few however many purchases there are.
    """
    checkpoint_root(tx.sparkSession)
    visits = tx.select("customer_id", "date").distinct().checkpoint()
    lapse = F.make_dt_interval(F.lit(threshold + 1))
    latest = visits.select(F.max("date")).scalar()

    changes = purchase_gaps(visits).where(F.col("previous_date").isNull() | (F.col("gap_days") > threshold))
    first = F.col("previous_date").isNull()
    events = changes.select(
        F.explode(
            F.array(
                F.struct(F.when(first, "new").otherwise("won_back").alias("event"), F.col("date").alias("at")),
                F.struct(F.when(~first, "churned").alias("event"), (F.col("previous_date") + lapse).alias("at")),
            )
        ).alias("e")
    ).select("e.event", "e.at")
    last = visits.groupBy("customer_id").agg((F.max("date") + lapse).alias("at"))
    lost = last.where(F.col("at") <= latest).select(F.lit("churned").alias("event"), "at")
    counts = (
        events.where("event is not null")
        .unionByName(lost)
        .groupBy(F.trunc(F.to_date("at"), "month").alias("month"))
        .agg(*[F.count_if(F.col("event") == e).alias(e) for e in ("new", "churned", "won_back")])
    )

    span = visits.agg(F.trunc(F.to_date(F.min("date")), "month").alias("a"), F.trunc(F.to_date(F.max("date")), "month").alias("b"))
    months = span.select(F.explode(F.sequence("a", "b", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month"))
    in_order = Window.orderBy("month")
    flow = months.join(counts, "month", "left").na.fill(0)
    flow = flow.withColumn("active_customers", F.sum(F.col("new") + F.col("won_back") - F.col("churned")).over(in_order))
    return flow.select(
        "month",
        F.col("new").alias("new_customers"),
        "churned",
        "won_back",
        "active_customers",
        F.try_divide("churned", F.lag("active_customers").over(in_order)).alias("churn_rate"),
    )
