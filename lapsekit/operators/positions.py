"""Exact positions of rows in a sorted order, for any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.sources.workdir import checkpoint_root


def with_positions(rows: DataFrame, groups: Sequence[str], order: Sequence[str], position: str = "position", size: str | None = None) -> DataFrame:
    """Adds the 0-based ``position`` of each row in its group by ``order``, and optionally the group's ``size``.

    Rows are dealt out by ranges of the sort key, so a group may span any number
    of tasks; each range is numbered on its own and adds the rows before it.
    Rows that are equal in ``order`` get consecutive positions.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*groups)
    ranges = dealt.groupBy(*groups, "_range").agg(F.count("*").alias("_n")).select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        F.col("_range").alias("__range"),
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(group).alias("_size"),
    )
    same = F.col("_range") == F.col("__range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    place = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order)) - 1 + F.col("_before")
    found = dealt.join(ranges, same).withColumn(position, place)
    if size:
        found = found.withColumn(size, F.col("_size"))
    return found.select(*rows.columns, position, *([size] if size else []))
