"""Per-customer explanations: strongest factors, rule-based fallbacks, risk summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import format_percentage
from lapsekit.operators.features import FEATURES
from lapsekit.operators.ranking import exact_quantiles
from lapsekit.reports.insights import importance_rows
from lapsekit.reports.tiers import risk_level

FEATURE_POSITION = {f: i for i, f in enumerate(FEATURES)}


def top_factors(attributions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` factors with the largest absolute impact per customer.

    ``attributions`` is long: ``customer_id, factor, value, impact``. Ties go
    to the feature's position in the model input. Spark plans the per-group
    limit as a ``WindowGroupLimit`` before the shuffle, so each task keeps at
    most ``n`` rows per customer.
    """
    position = F.coalesce(
        F.element_at(F.create_map(*[x for f, i in FEATURE_POSITION.items() for x in (F.lit(f), F.lit(i))]), F.col("factor")),
        F.lit(len(FEATURES)),
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc(F.abs(F.col("impact"))), position)
    ranked = attributions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "customer_id",
        F.col("rank").cast("int").alias("rank"),
        "factor",
        "value",
        "impact",
        F.when(F.col("impact") > 0, "increases").otherwise("decreases").alias("direction"),
    )


def heuristic_direction(factor, value):
    """'increases' for long absence, few purchases or low spend; else 'decreases'."""
    rule = (
        (factor.contains("days_since") & (value > 30))
        | (factor.contains("purchase_count") & (value < 5))
        | (factor.contains("spend") & (value < 50))
    )
    return F.when(rule, "increases").otherwise("decreases")


def heuristic_factors(features: DataFrame, importance: DataFrame, n: int = 5) -> DataFrame:
    """The global top ``n`` features for every customer, with value rules."""
    top = importance_rows(importance, n)
    pairs = F.array(
        *[
            F.struct(
                F.lit(r).cast("int").alias("rank"),
                F.lit(f).alias("factor"),
                F.col(f).cast("double").alias("value"),
                F.lit(imp).alias("impact"),
            )
            for r, f, imp in top
        ]
    )
    long = features.select("customer_id", F.explode(pairs).alias("p")).select("customer_id", "p.*")
    return long.withColumn("direction", heuristic_direction(F.col("factor"), F.col("value")))


def decision_rules(features: DataFrame, importance: DataFrame, n: int = 5) -> DataFrame:
    """A fixed rule for each top feature and the number of customers it flags.

    All rule counts come from one aggregate; the order-value rule compares
    with the exact median over customers.
    """
    median = exact_quantiles(features, "avg_order_value", [0.5], ["m"]).select("m").scalar()
    counts = features.agg(
        F.count_if(F.col("days_since_last_purchase") > 60).alias("r_recency"),
        F.count_if(F.col("purchase_count") < 5).alias("r_count"),
        F.count_if(F.col("purchase_velocity") < 0.5).alias("r_velocity"),
        F.count_if(F.col("is_declining") == 1).alias("r_declining"),
        F.count_if(F.col("avg_order_value") < median).alias("r_order_value"),
    )
    top = importance_rows(importance, n)
    rows = F.array(
        *[
            F.struct(F.lit(r).cast("int").alias("rank"), F.lit(f).alias("feature"), F.lit(imp).alias("importance"))
            for r, f, imp in top
        ]
    )
    out = counts.select(F.explode(rows).alias("t"), "*").select("t.*", *[c for c in counts.columns])
    name = F.col("feature")
    tests = [
        ("days_since_last_purchase", "high", "r_recency"),
        ("purchase_count", "high", "r_count"),
        ("purchase_velocity", "high", "r_velocity"),
        ("is_declining", "high", "r_declining"),
        ("avg_order_value", "moderate", "r_order_value"),
    ]
    level = F.lit(None).cast("string")
    matched = F.lit(None).cast("long")
    for key, lvl, col in reversed(tests):
        level = F.when(name.contains(key), F.lit(lvl)).otherwise(level)
        matched = F.when(name.contains(key), F.col(col)).otherwise(matched)
    return out.select("rank", "feature", "importance", level.alias("risk_level"), matched.alias("matched_customers"))


def risk_summary(scored: DataFrame, factors: DataFrame, top: int = 3) -> DataFrame:
    """Risk level, top factors, risk-raising factors and a summary line."""
    picked = factors.where(F.col("rank") <= top).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "factor", "direction"))).alias("_f")
    )
    joined = scored.select("customer_id", "churn_probability").join(picked, "customer_id", "left")
    level = risk_level(F.col("churn_probability"))
    empty = F.array().cast("array<string>")
    names = F.coalesce(F.transform(F.col("_f"), lambda x: x["factor"]), empty)
    raising = F.coalesce(
        F.transform(F.filter(F.col("_f"), lambda x: x["direction"] == "increases"), lambda x: x["factor"]), empty
    )
    summary = F.format_string(
        "%s churn risk (probability %s); main factors: %s",
        level,
        format_percentage(F.col("churn_probability")),
        F.array_join(names, ", "),
    )
    return joined.select(
        "customer_id", "churn_probability", level.alias("risk_level"), names.alias("top_factors"),
        raising.alias("raising_factors"), summary.alias("summary"),
    )
