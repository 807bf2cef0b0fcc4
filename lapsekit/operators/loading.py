"""Purchases loaded into a store that holds each one once.

Rows that are equal in everything but their load time are copies of one
purchase. Unusable purchases go to a quarantine with the reason. Both tables
are kept in parts, one for each month of purchase, and a load rewrites only
the months that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions import is_finite
from lapsekit.sources.versions import VersionedStore
from lapsekit.sources.workdir import checkpoint_root

#: What tells purchases apart. Null equals null, NaN equals NaN and -0 equals 0.
IDENTITY = ["transaction_id", "customer_id", "transaction_date", "amount", "product_name", "category"]


def reject_reason() -> Column:
    """First reason that makes a purchase unusable, or null."""
    return (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("transaction_date").isNull(), "missing_date")
        .when(~is_finite(F.col("amount")), "invalid_amount")
        .when(F.col("amount") < 0, "negative_amount")
    )


def distinct_purchases(rows: DataFrame) -> DataFrame:
    """One row per purchase, with its first load time and number of copies."""
    return rows.groupBy(*IDENTITY).agg(F.min("ingested_at").alias("first_ingested_at"), F.count("*").alias("copies"))


def load_purchases(store: VersionedStore, batch: str, rows: DataFrame) -> bool:
    """Adds rows of a purchase table to ``store``; False if the batch was loaded before.

    Purchases that the store holds already only get more ``copies``. The tables
    ``purchases`` and ``quarantine`` change together.
    """
    if batch in store.batches():
        return False
    checkpoint_root(rows.sparkSession)
    month = F.coalesce(F.year("transaction_date") * 12 + F.month("transaction_date"), F.lit(0))
    added = distinct_purchases(rows).withColumn("month", month).checkpoint()
    touched = [str(r[0]) for r in added.select("month").distinct().collect()]
    held = [store.read(t, touched).withColumn("month", month) for t in ("purchases", "quarantine") if store.parts(t)]
    merged = added
    if held:
        for table in held:
            merged = merged.unionByName(table.drop("reject_reason"))
        merged = merged.groupBy(*IDENTITY, "month").agg(
            F.min("first_ingested_at").alias("first_ingested_at"), F.sum("copies").alias("copies")
        )
    merged = merged.withColumn("reject_reason", reject_reason()).checkpoint()
    usable = F.col("reject_reason").isNull()
    tables = {"purchases": merged.where(usable), "quarantine": merged.where(~usable)}
    store.commit(batch, [p for name, df in tables.items() for p in store.write(name, df, batch, by="month")])
    return True
