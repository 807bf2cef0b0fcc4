"""Current status of analysis runs from their status events.

The current event of an upload is the greatest by (event time, received
time, status order, progress with null lowest). Taking a maximum is
commutative and idempotent, so duplicated, late and re-applied events give
the same answer in any order; it is also a partial aggregate, so the same
expression serves the batch job and the streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status order used to break ties between events with equal times.
STATUS_ORDER = ("uploaded", "configured", "running", "failed", "completed")


def _status_rank(status: Column) -> Column:
    expr = F.lit(-1)
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def status_aggregates() -> list[Column]:
    latest = F.max(
        F.struct(
            F.col("event_time"),
            F.col("received_at"),
            _status_rank(F.col("status")).alias("rank"),
            F.coalesce(F.col("progress"), F.lit(-1)).alias("p"),
            F.col("status"),
            F.col("progress"),
            F.col("current_step"),
            F.col("error"),
        )
    ).alias("_latest")
    loads = F.collect_set(F.when(F.col("current_step") == "loading_data", F.col("event_time"))).alias("_loads")
    return [latest, loads]


def status_columns() -> list[Column]:
    return [
        F.col("upload_id"),
        F.col("_latest.status").alias("status"),
        F.col("_latest.progress").alias("progress"),
        F.col("_latest.current_step").alias("current_step"),
        F.col("_latest.error").alias("error"),
        F.col("_latest.event_time").alias("last_event_time"),
        F.size("_loads").cast("long").alias("attempts"),
    ]


def run_status(events: DataFrame) -> DataFrame:
    """One row per upload with its current status and number of load attempts."""
    return events.groupBy("upload_id").agg(*status_aggregates()).select(*status_columns())


def merge_states(*states: DataFrame) -> DataFrame:
    """Combines stored and new per-upload states; idempotent and order-free.

    A state row holds the greatest event so far (``_latest``) and the set of
    load-attempt times (``_loads``); merging takes the greater event and the
    union of the sets, so applying the same events twice changes nothing.
    """
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy("upload_id").agg(
        F.max("_latest").alias("_latest"),
        F.array_distinct(F.flatten(F.collect_list("_loads"))).alias("_loads"),
    )


def event_states(events: DataFrame) -> DataFrame:
    return events.groupBy("upload_id").agg(*status_aggregates())
