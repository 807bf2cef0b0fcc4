"""Streaming versions of the RFM feature job, the run-status job and the churn events.

Each job reads its table as a file stream and keeps per-key aggregates in
Spark's checkpointed state store. A micro-batch writes only the keys that it
changed, under its own number: a batch replayed after a failure adds nothing,
so rows are neither lost nor counted twice, and a restarted query resumes from
its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import days_between, exact_money
from lapsekit.operators import runs
from lapsekit.operators.cleaning import clean_transactions
from lapsekit.sources.workdir import checkpoint_root
from lapsekit.streaming.churn_events import active_spells, churn_events
from lapsekit.streaming.results import LatestRows

#: Bytes of waiting files that one batch reads.
BATCH_SIZE = 1 << 30


def run_to_end(stream: DataFrame, results: LatestRows, checkpoint: str) -> DataFrame:
    """Applies all rows that wait in the stream; returns the current row of every key."""
    query = stream.writeStream.outputMode("update").foreachBatch(results.write).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return results.read()


def _file_stream(spark: SparkSession, folder: str, name: str, batch_size: int) -> DataFrame:
    """The table ``name``, one file or a folder of files, as a stream whose batches take files of about that size together.

    Every batch loads and saves state in all partitions, so its cost hardly
    depends on its rows, and a batch for each small file would take hours.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_size)
    # The pattern fits this path only; without one, a stream takes folders alone.
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def _follow(spark: SparkSession, job: str, folder: str, state: DataFrame, key: str) -> DataFrame:
    """Current rows of a job, whose result and checkpoint stay in a folder for its input, so that a later call resumes."""
    root = f"{checkpoint_root(spark)}/lapsekit/streams/{job}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}"
    return run_to_end(state, LatestRows(spark, f"{root}/results", [key]), f"{root}/checkpoint")


def rfm_state(purchases: DataFrame) -> DataFrame:
    """Order-free per-customer aggregates that a stream can maintain."""
    tx = clean_transactions(purchases)
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact_money(F.col("amount"))).alias("total_dec"),
        F.stddev_samp("amount").alias("amount_std"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )


def rfm_from_state(state: DataFrame) -> DataFrame:
    """RFM features from the state; ``R`` is the latest purchase of any customer."""
    r = state.select(F.max("last")).scalar()
    total = F.col("total_dec").cast("double")
    return state.select(
        "customer_id",
        F.col("n").alias("purchase_count"),
        total.alias("total_spend"),
        (total / F.col("n")).alias("avg_order_value"),
        F.coalesce(F.col("amount_std"), F.lit(0.0)).alias("std_order_value"),
        F.col("amount_min").alias("min_order_value"),
        F.col("amount_max").alias("max_order_value"),
        days_between(F.col("last"), r).alias("days_since_last_purchase"),
        days_between(F.col("first"), r).alias("days_since_first_purchase"),
        days_between(F.col("first"), r).alias("customer_age_days"),
    )


def streaming_customer_features(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """RFM features maintained from the purchase files read as a stream."""
    stream = _file_stream(spark, folder, "purchases", batch_size)
    return rfm_from_state(_follow(spark, "customer_features", folder, rfm_state(stream), "customer_id"))


def streaming_run_status(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Current run status per upload maintained from status events read as a stream."""
    stream = _file_stream(spark, folder, "run_events", batch_size)
    state = stream.groupBy("upload_id").agg(*runs.status_aggregates())
    return _follow(spark, "run_status", folder, state, "upload_id").select(*runs.status_columns())


def streaming_churn_events(spark: SparkSession, folder: str, batch_size: int = BATCH_SIZE, threshold: int = 60) -> DataFrame:
    """Customers gained, lost and won back so far, from the purchase files read as a stream.

    Late purchases correct earlier events, and repeated ones add none.
    """
    stream = _file_stream(spark, folder, "purchases", batch_size)
    spells = _follow(spark, f"customer_spells_{threshold}", folder, active_spells(stream, threshold), "customer_id")
    return churn_events(spells, threshold)
