"""Run-status jobs over ``run_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import hashlib
import uuid

from lapsekit.operators import runs
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import checkpoint_root, exists


def _latest_version(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and path of the current version, or 0 and nothing for a new store."""
    if not exists(spark, f"{store}/_commits"):
        return 0, None
    commits = spark.read.schema("n long, path string").json(f"{store}/_commits")
    last = commits.orderBy("n", ascending=False).first()
    return (last["n"], last["path"]) if last else (0, None)


def upsert_status(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    """Merges ``events`` into the status store at ``store`` and returns the statuses.

    The store keeps per-upload merge state in versioned folders; a version
    becomes current only when its commit record is written, so a stopped job
    leaves the previous version intact and the next run merges again from
    it. Merging is idempotent, so re-applied events change nothing.
    """
    n, current = _latest_version(spark, store)
    fresh = runs.event_states(events)
    merged = runs.merge_states(spark.read.parquet(current), fresh) if current else fresh
    version = f"{store}/v-{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(version)
    spark.createDataFrame([(n + 1, version)], "n long, path string").coalesce(1).write.mode("append").json(f"{store}/_commits")
    return spark.read.parquet(version).select(*runs.status_columns())


def run_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per upload, upserted by upload id into a stored status table."""
    key = hashlib.sha1(folder.encode()).hexdigest()[:16]
    store = f"{checkpoint_root(spark)}/lapsekit/run_status/{key}"
    return upsert_status(spark, read_table(spark, folder, "run_events"), store)
