"""How far the customers of two stored runs have moved apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators.features import FEATURES
from lapsekit.operators.ranking import value_positions
from lapsekit.sources.runstore import read_run

#: Decimals that values keep before their distributions are compared.
DECIMALS = 6


def largest_distance(values: DataFrame, scope: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance per scope between rows (scope, value, current) with ``current`` 0 and 1.

    Equal values are counted first; the shares of each side up to every distinct value come from running counts.
    """
    counted = values.groupBy(*scope, "value").agg(F.count("*").alias("rows"), F.sum("current").alias("of_current"))
    positions, _ = value_positions(counted, "value", scope, weight="of_current", count="rows")
    totals = values.groupBy(*scope).agg(F.sum("current").alias("n_current"), F.sum(1 - F.col("current")).alias("n_baseline"))
    current = F.col("_below_weight") + F.col("_weight")
    baseline = F.col("_below") + F.col("_count") - current
    distance = F.abs(current / F.col("n_current") - baseline / F.col("n_baseline"))
    return positions.join(totals, scope).groupBy(*scope).agg(F.max(distance).alias("ks_statistic"))


def drift_report(baseline: DataFrame, current: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per metric over the customers that both tables hold: means, population deviations and distance.

    Without common customers there are no rows.
    """
    side = lambda df, name: df.select("customer_id", F.array(*[F.col(m).cast("double") for m in metrics]).alias(name))
    both = side(baseline, "before").join(side(current, "now"), "customer_id")
    names = F.array(*[F.lit(m) for m in metrics])
    pairs = both.select(F.explode(F.arrays_zip(names.alias("metric"), "before", "now")).alias("p")).select("p.*")
    moments = pairs.groupBy("metric").agg(
        F.count("*").alias("customers"),
        F.avg("before").alias("baseline_mean"), F.avg("now").alias("current_mean"),
        F.stddev_pop("before").alias("baseline_std"), F.stddev_pop("now").alias("current_std"),
    )
    sides = F.array(F.struct(F.col("before").alias("value"), F.lit(0).alias("current")), F.struct(F.col("now").alias("value"), F.lit(1).alias("current")))
    values = pairs.select("metric", F.explode(sides).alias("s")).select("metric", F.round("s.value", DECIMALS).alias("value"), "s.current")
    return moments.join(largest_distance(values, ["metric"]), "metric")


def run_drift(spark: SparkSession, root: str, baseline: str, current: str) -> DataFrame:
    """:func:`drift_report` of the features and churn scores that two runs stored in ``customers``."""
    runs = [read_run(spark, root, "customers", run_id) for run_id in (baseline, current)]
    return drift_report(*runs, [*FEATURES, "churn_probability"])
