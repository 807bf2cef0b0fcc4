"""Exact ranks and quantiles without a single-task sort.

A global rank needs every value's position among all others. A window with
no partition would pull the whole column into one task, and Spark's exact
``percentile`` keeps every distinct value in one buffer. Instead:

1. Equal values are counted first (``groupBy(value).count()``, combined map
   side), so a value shared by a third of all rows is one record.
2. Each distinct value falls in an order-preserving bucket: the sign and the
   first eight bits of its binary logarithm. Buckets split the value axis
   into narrow relative ranges, so no bucket holds more than a bounded slice
   of the distinct values, and there are at most about a million buckets
   over all doubles (a few thousand in practice).
3. A window per bucket gives the running count inside the bucket, and a
   window over the bucket totals (one small partition per scope) gives each
   bucket's offset.

Scope columns compute independent ranks per group (for example per uploaded
file) in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_OCTAVE = 256
_MAGNITUDE_OFFSET = 600_000


def order_bucket(x: Column) -> Column:
    """A long that never decreases as the double ``x`` increases."""
    magnitude = F.lit(_MAGNITUDE_OFFSET) + F.floor(F.log2(F.abs(x)) * _BUCKETS_PER_OCTAVE)
    return (
        F.when(x > 0, magnitude).when(x < 0, -magnitude).otherwise(F.lit(0)).cast("long")
    )


def value_positions(
    df: DataFrame, value: str, scope: Sequence[str] = (), weight: str | None = None, count: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their count and the number of smaller values.

    Returns ``(values, buckets)``: ``values`` has the scope columns,
    ``value``, ``_bucket``, ``_count`` (rows equal to it), ``_below`` (rows
    smaller than it) and ``_n`` (rows in the scope); ``buckets`` has the
    scope columns, ``_bucket``, ``_offset``, ``_bucket_rows`` and ``_n``.
    Null values are ignored. With ``weight``, ``values`` also has
    ``_weight`` (the weight summed over rows equal to the value) and
    ``_below_weight`` (summed over smaller values), for prefix sums. ``count``
    names a column that says for how many equal rows each row stands.
    """
    scope = list(scope)
    w = F.col(weight).cast("double") if weight else F.lit(0.0)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*scope, value)
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("_count"), F.sum(w).alias("_weight"))
        .withColumn("_bucket", order_bucket(F.col(value).cast("double")))
    )
    in_bucket = Window.partitionBy(*scope, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("_before", F.coalesce(F.sum("_count").over(in_bucket), F.lit(0))).withColumn(
        "_before_weight", F.coalesce(F.sum("_weight").over(in_bucket), F.lit(0.0))
    )

    bucket_rows = counts.groupBy(*scope, "_bucket").agg(
        F.sum("_count").alias("_bucket_rows"), F.sum("_weight").alias("_bucket_weight")
    )
    earlier = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*scope)
    buckets = (
        bucket_rows.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)))
        .withColumn("_offset_weight", F.coalesce(F.sum("_bucket_weight").over(earlier), F.lit(0.0)))
        .withColumn("_n", F.sum("_bucket_rows").over(whole))
    )

    values = counts.join(
        buckets.select(*scope, "_bucket", "_offset", "_offset_weight", "_n"), [*scope, "_bucket"]
    ).select(
        *scope,
        value,
        "_bucket",
        "_count",
        (F.col("_offset") + F.col("_before")).alias("_below"),
        "_n",
        "_weight",
        (F.col("_offset_weight") + F.col("_before_weight")).alias("_below_weight"),
    )
    return values, buckets


def with_average_rank(
    df: DataFrame, value: str, scope: Sequence[str] = (), prefix: str = "", positions=None
) -> DataFrame:
    """Adds ``{prefix}avg_rank`` (1-based, ties averaged) and ``{prefix}n``.

    Rows are joined back to their value's position on the value itself; AQE
    splits the join if one value is shared by very many rows. ``positions``
    reuses the output of :func:`value_positions`.
    """
    scope = list(scope)
    values, _ = positions or value_positions(df, value, scope)
    ranks = values.select(
        *scope,
        value,
        (F.col("_below") + (F.col("_count") + F.lit(1)) / F.lit(2.0)).alias(f"{prefix}avg_rank"),
        F.col("_n").alias(f"{prefix}n"),
    )
    return df.join(ranks, [*scope, value], "left")


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    scope: Sequence[str] = (),
    positions=None,
) -> DataFrame:
    """One row per scope with the exact, linearly interpolated quantiles.

    The quantile ``q`` sits at 0-based position ``q * (n - 1)`` of the sorted
    values; between two order statistics it is interpolated linearly. Only
    the buckets holding the wanted positions are read back from the values.
    """
    scope = list(scope)
    values, buckets = positions or value_positions(df, value, scope)
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"))
            for i, q in enumerate(quantiles)
        ]
    )
    pos = F.col("w.q") * (F.col("_n") - F.lit(1)).cast("double")
    targets = (
        buckets.select(*scope, "_n").distinct()
        .withColumn("w", F.explode(wanted))
        .withColumn("_pos", pos)
        .withColumn("_end", F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))))
        .select(*scope, F.col("w.qi").alias("qi"), "_pos", F.col("_end").cast("long").alias("_k"))
        .distinct()
    )
    picked = locate_positions(values, buckets, targets, value, scope)
    lo = F.min_by(F.col(value).cast("double"), F.col("_k"))
    hi = F.max_by(F.col(value).cast("double"), F.col("_k"))
    per_q = picked.groupBy(*scope, "qi").agg(
        lo.alias("_lo"), hi.alias("_hi"), F.first("_pos").alias("_pos")
    ).withColumn(
        "_q",
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos")),
    )
    return per_q.groupBy(*scope).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )


def locate_positions(
    values: DataFrame, buckets: DataFrame, targets: DataFrame, value: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Finds, for each target row with a 0-based position ``_k``, the value there.

    ``targets`` holds the scope columns, ``_k`` and any payload columns; the
    result adds ``value`` and the located value's ``_below``, ``_count``,
    ``_weight`` and ``_below_weight``. The bucket is found by a range join
    against the bucket table (small: at most one row per bucket), then the
    value by an equi-join on the bucket.
    """
    scope = list(scope)
    inside = (F.col("t._k") >= F.col("b._offset")) & (F.col("t._k") < F.col("b._offset") + F.col("b._bucket_rows"))
    for c in scope:
        inside = inside & (F.col(f"t.{c}") == F.col(f"b.{c}"))
    located = targets.alias("t").join(buckets.select(*scope, "_bucket", "_offset", "_bucket_rows").alias("b"), inside)
    located = located.select("t.*", F.col("b._bucket").alias("_bucket"))
    picked = located.join(values, [*scope, "_bucket"]).where(
        (F.col("_k") >= F.col("_below")) & (F.col("_k") < F.col("_below") + F.col("_count"))
    )
    return picked.drop("_bucket")
