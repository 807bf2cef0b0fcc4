"""Standardisation with frozen training statistics.

Means and *population* deviations are computed on the fitted rows in one
aggregate; a constant feature (deviation 0) is divided by 1. Spark's
``StandardScaler`` uses the sample deviation, so the statistics are kept in
a one-row table and applied with plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row with ``m_<f>`` and ``s_<f>`` for every feature."""
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        sd = F.stddev_pop(v)
        aggs += [F.avg(v).alias(f"m_{f}"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"s_{f}")]
    return rows.agg(*aggs)


def scaler_values(stats: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """The statistics as ``{feature: (mean, deviation)}`` (one small row)."""
    row = stats.first()
    return {f: (float(row[f"m_{f}"] or 0.0), float(row[f"s_{f}"] or 1.0)) for f in features}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], features: Sequence[str]) -> DataFrame:
    """Replaces each feature by its z-score under ``stats``."""
    return df.withColumns(
        {f: (F.col(f).cast("double") - F.lit(stats[f][0])) / F.lit(stats[f][1]) for f in features}
    )


def standardize_long(df: DataFrame, fitted: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per customer and feature with the raw and the scaled value."""
    stats = scaler_values(fit_scaler(fitted, features), features)
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                ((F.col(f).cast("double") - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias("scaled"),
            )
            for f in features
        ]
    )
    return df.select("customer_id", F.explode(pairs).alias("p")).select("customer_id", "p.feature", "p.value", "p.scaled")
