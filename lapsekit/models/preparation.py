"""Hold-out split, oversampling, folds and class weights.

Every random choice is a hash of the seed and the customer id (or, for
synthetic rows, of the seed and the synthetic row's index), so results do not
depend on row order, partitioning or task retries. Per-class ranks of those
hashes use the bucketed ranks of :mod:`lapsekit.operators.ranking`, so a
class holding most rows is never sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.models.nearest import nearest_rows
from lapsekit.operators.ranking import value_positions
from lapsekit.sources.workdir import checkpoint_root

LABEL = "is_churned"
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
SMOTE_NEIGHBOURS = 5
# Labelled rows that models are fitted on at most; all customers are scored.
FIT_ROWS = 200_000


def _uniform(*cols: Column) -> Column:
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def hash_ranks(df: DataFrame, key: Column, seed: int, scope: Sequence[str] = ()) -> DataFrame:
    """Adds ``_rank`` (0-based) of each row's seeded hash, within the scope."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), key))
    values, _ = value_positions(hashed, "_h", scope)
    return hashed.join(values.select(*scope, "_h", "_below"), [*scope, "_h"]).withColumnRenamed("_below", "_rank").drop("_h")


def stratified_split(table: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split``: exactly ``ceil(test_share * N)`` rows become 'test'.

    Test rows are allotted to the classes in proportion to their sizes, so
    each class's share is kept within one row; with a class of fewer than two
    rows the split ignores the class.
    """
    counts = {int(r[LABEL]): int(r["n"]) for r in table.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    test_total = math.ceil(test_share * n)
    key = F.col("customer_id")
    if len(counts) == 2 and min(counts.values()) >= 2:
        pos = counts[1]
        test_pos = min(pos, max(0, round(test_total * pos / n)))
        quota = {1: test_pos, 0: test_total - test_pos}
        ranked = hash_ranks(table, key, seed, [LABEL])
        limit = F.when(F.col(LABEL) == 1, F.lit(quota[1])).otherwise(F.lit(quota[0]))
    else:
        ranked = hash_ranks(table, key, seed)
        limit = F.lit(test_total)
    return ranked.withColumn("split", F.when(F.col("_rank") < limit, "test").otherwise("train")).drop("_rank")


def fit_sample(rows: DataFrame, limit: int = FIT_ROWS, seed: int = SEED) -> DataFrame:
    """``rows``, or a seeded sample of about ``limit`` rows that keeps the share of each class."""
    counts = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, limit / max(sum(counts.values()), 1))
    quota = F.coalesce(*(F.when(F.col(LABEL) == label, F.lit(math.ceil(n * share))) for label, n in counts.items()), F.lit(0))
    return hash_ranks(rows, F.col("customer_id"), seed + 1, [LABEL]).where(F.col("_rank") < quota).drop("_rank")


def class_weights(rows: DataFrame) -> DataFrame:
    """``is_churned, rows, weight``: weight = N / (2 x rows of the class)."""
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("weight", total.cast("double") / (F.lit(2.0) * F.col("rows").cast("double")))


def with_class_weight(rows: DataFrame, weight: str = "weight") -> DataFrame:
    """Adds the balanced class weight of each row (a two-row broadcast join)."""
    weights = class_weights(rows).select(LABEL, F.col("weight").alias(weight))
    return rows.join(F.broadcast(weights), LABEL)


def assign_folds(rows: DataFrame, key: Column, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold``: seeded rank within the class modulo ``folds``."""
    ranked = hash_ranks(rows, key, seed, [LABEL])
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank")


def smote(train: DataFrame, features: str = "features", seed: int = SEED, k: int = SMOTE_NEIGHBOURS) -> DataFrame:
    """Oversamples the minority class to the majority's size (SMOTE).

    Applies when the positive share is below 0.3 or above 0.7 and the
    minority has at least 6 rows. Each synthetic row is ``x + u (y - x)``
    with ``x`` a minority row, ``y`` one of its ``min(k, m - 1)`` nearest
    minority rows and ``u`` in [0, 1]. Neighbours are exact, however many rows
    the minority has. Input: ``customer_id``, ``is_churned``, ``features``
    (array<double>); output adds ``synthetic`` and ``row_key``, which no two
    customers or synthetic rows share.
    """
    counts = {int(r[LABEL]): int(r["n"]) for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select("customer_id", LABEL, F.lit(False).alias("synthetic"), features, F.col("customer_id").alias("row_key"))
    if len(counts) < 2:
        return base
    n = sum(counts.values())
    share = counts.get(1, 0) / n
    minority_label = 1 if counts[1] < counts[0] else 0
    m, majority = counts[minority_label], counts[1 - minority_label]
    if not ((share < 0.3 or share > 0.7) and m >= 6):
        return base
    kk = min(k, m - 1)
    spark = train.sparkSession
    checkpoint_root(spark)
    minority = hash_ranks(train.where(F.col(LABEL) == minority_label), F.col("customer_id"), seed).withColumnRenamed(
        "_rank", "_idx"
    ).select("_idx", features)
    minority = minority.checkpoint()
    nbrs = nearest_rows(minority.select(F.col("_idx").alias("id"), F.col(features).alias("features")), kk).toDF("_idx", "_nbrs")
    draws = spark.range(majority - m).select(
        F.col("id").alias("_s"),
    ).withColumn("_x", F.floor(_uniform(F.lit(seed), F.col("_s"), F.lit(1)) * m).cast("long")).withColumn(
        "_j", F.floor(_uniform(F.lit(seed), F.col("_s"), F.lit(2)) * kk).cast("int")
    ).withColumn("_u", _uniform(F.lit(seed), F.col("_s"), F.lit(3)))
    with_x = draws.join(minority.withColumnRenamed("_idx", "_x").withColumnRenamed(features, "_xf"), "_x").join(
        nbrs.withColumnRenamed("_idx", "_x"), "_x"
    )
    with_y = with_x.withColumn("_y", F.element_at("_nbrs", F.col("_j") + 1)).join(
        minority.withColumnRenamed("_idx", "_y").withColumnRenamed(features, "_yf"), "_y"
    )
    synthetic = with_y.select(
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(minority_label).cast("int").alias(LABEL),
        F.lit(True).alias("synthetic"),
        F.zip_with("_xf", "_yf", lambda a, b: a + F.col("_u") * (b - a)).alias(features),
        F.format_string("synthetic-%d", "_s").alias("row_key"),
    )
    return base.unionByName(synthetic)
