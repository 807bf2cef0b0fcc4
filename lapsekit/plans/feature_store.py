"""The stored customer feature table, kept current from the ``purchases`` table."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import cleaning
from lapsekit.operators.feature_state import apply_purchases
from lapsekit.sources.tables import read_table
from lapsekit.sources.versions import VersionedStore
from lapsekit.sources.workdir import checkpoint_root


def follow_purchases(store: VersionedStore, purchases: DataFrame, single_days: int = 3) -> list[str]:
    """Applies the days of ``ingested_at`` that the store hasn't seen, in order, and returns its new batches.

    A batch is named after its last day. The newest ``single_days`` days are
    batches of their own; older ones, of which there are many when a store is
    new or was left behind, are caught up with in one batch. Days up to the
    last batch are taken as applied.
    """
    day = F.to_date("ingested_at")
    applied = store.batches()
    waiting = purchases.where(day > F.lit(applied[-1]).cast("date")) if applied else purchases
    days = sorted(r[0] for r in waiting.select(day).distinct().collect())
    ends = days[-single_days - 1 :] if single_days else days[-1:]
    start = None
    for end in ends:
        rows = waiting.where(F.col("ingested_at") < F.lit(end + datetime.timedelta(days=1)).cast("timestamp_ntz"))
        if start is not None:
            rows = rows.where(F.col("ingested_at") >= F.lit(start).cast("timestamp_ntz"))
        apply_purchases(store, end.isoformat(), cleaning.clean_transactions(rows))
        start = end + datetime.timedelta(days=1)
    return [end.isoformat() for end in ends]


def feature_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table after all purchases of the folder; a later call applies only new days."""
    key = hashlib.sha1(folder.encode()).hexdigest()[:16]
    store = VersionedStore(spark, f"{checkpoint_root(spark)}/lapsekit/feature_store/{key}")
    follow_purchases(store, read_table(spark, folder, "purchases"))
    return store.read("features")
