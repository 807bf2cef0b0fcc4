"""Per-customer features for churn models.

Input is canonical transactions (``customer_id``, ``date``, ``amount``,
``product``), optionally with *scope* columns; every feature is then computed
independently within each scope (for example one uploaded file), including
the reference date ``R``, the latest date of the scope.

Plan shape, for a table far larger than memory:

* row aggregates (counts, sums, extremes, modes, windowed counts) are one
  ``groupBy`` with map-side partial aggregation, so a customer holding a third
  of all rows is combined in every task before the shuffle;
* gaps between consecutive purchases need order. Rows are windowed per
  customer *and hour bucket*, which spreads a huge customer over thousands of
  tasks; the gap across each bucket boundary comes from a second window over
  the per-bucket first and last dates, which has at most one row per bucket;
* spend percentiles and quartiles use :mod:`lapsekit.operators.ranking`, never
  an unpartitioned window;
* ``R`` is a scalar subquery (one row), or a per-scope aggregate joined back.

Money totals are summed as exact decimals so ties in spend do not depend on
summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import days_between, exact_money, finite_or_zero, is_weekend, minus_days
from lapsekit.operators.ranking import exact_quantiles, value_positions, with_average_rank
from lapsekit.sources.workdir import checkpoint_root

GAP_BUCKET_MICROS = 3_600_000_000
RECENT_DAYS = 90
PRIOR_DAYS = 180
DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25
CLV_YEARS = 2

# Model input columns in order, with the description stored in each column's metadata.
FEATURE_DESCRIPTIONS = {
    "purchase_count": "Number of clean purchase rows of the customer",
    "total_spend": "Sum of purchase amounts",
    "avg_order_value": "Mean purchase amount",
    "std_order_value": "Sample standard deviation of purchase amounts, 0 for one purchase",
    "min_order_value": "Smallest purchase amount",
    "max_order_value": "Largest purchase amount",
    "days_since_last_purchase": "Whole days from the last purchase to the reference date",
    "days_since_first_purchase": "Whole days from the first purchase to the reference date",
    "customer_age_days": "Customer tenure in whole days, equal to days since first purchase",
    "avg_days_between_purchases": "Mean whole-day gap between consecutive purchases",
    "std_days_between_purchases": "Sample standard deviation of the gaps, 0 for fewer than two",
    "max_gap_days": "Longest whole-day gap between consecutive purchases",
    "min_gap_days": "Shortest whole-day gap between consecutive purchases",
    "purchase_velocity": "Purchases per 30.44-day month of the active span",
    "recent_3m_purchases": "Purchases in the 90 days up to the reference date",
    "purchase_trend": "Purchases in the last 90 days minus those in the 90 days before",
    "is_declining": "1 when the purchase trend is negative",
    "weekend_purchase_ratio": "Share of purchases made on a Saturday or Sunday",
    "favorite_month": "Calendar month with the most purchases, ties to the earliest",
    "purchase_consistency": "Regularity of gaps, 1 / (1 + std / mean)",
    "product_diversity": "Number of distinct products bought",
    "estimated_clv": "Two-year lifetime value from the spend rate over the active span",
    "spend_percentile": "Percentile of total spend among customers, ties averaged",
    "value_tier": "Spend quartile: 1 bronze, 2 silver, 3 gold, 4 platinum",
    "spend_trend_ratio": "Spend in the last 90 days over one plus all earlier spend",
}
FEATURES = list(FEATURE_DESCRIPTIONS)

VALUE_TIER_NAMES = {1: "bronze", 2: "silver", 3: "gold", 4: "platinum"}

_INT_FEATURES = {
    "purchase_count": "long",
    "days_since_last_purchase": "long",
    "days_since_first_purchase": "long",
    "customer_age_days": "long",
    "max_gap_days": "long",
    "min_gap_days": "long",
    "recent_3m_purchases": "long",
    "purchase_trend": "long",
    "is_declining": "int",
    "favorite_month": "int",
    "product_diversity": "long",
    "value_tier": "int",
}


def _keys(scope: Sequence[str]) -> list[str]:
    return [*scope, "customer_id"]


def with_reference_date(tx: DataFrame, scope: Sequence[str] = (), as_of: Column | None = None) -> DataFrame:
    """Adds ``R``: ``as_of`` when given, else the latest date of the scope."""
    scope = list(scope)
    if as_of is not None:
        return tx.withColumn("R", as_of)
    if not scope:
        return tx.withColumn("R", tx.select(F.max("date")).scalar())
    latest = tx.groupBy(*scope).agg(F.max("date").alias("R"))
    return tx.join(latest, scope)


def purchase_aggregates(tx: DataFrame, scope: Sequence[str] = (), as_of: Column | None = None) -> DataFrame:
    """Order-free per-customer aggregates of dates and amounts.

    Output columns: keys, ``R``, ``n``, ``total_dec``, ``amount_std``,
    ``amount_min``, ``amount_max``, ``first``, ``last``, ``recent_n``,
    ``prior_n``, ``weekend_n``, ``recent_dec``, ``older_dec``,
    ``favorite_month``.

    It is one hash aggregate of fixed-width buffers (the modal month comes
    from twelve conditional counts), combined map side.
    """
    keys = _keys(scope)
    dated = with_reference_date(tx, scope, as_of)
    recent = F.col("date") >= minus_days(F.col("R"), RECENT_DAYS)
    prior = (F.col("date") >= minus_days(F.col("R"), PRIOR_DAYS)) & ~recent
    money = exact_money(F.col("amount"))
    zero = F.lit(0).cast("decimal(38,6)")
    month = F.month("date")
    main = dated.groupBy(*keys).agg(
        F.max("R").alias("R"),
        F.count(F.lit(1)).alias("n"),
        F.sum(money).alias("total_dec"),
        F.stddev_samp("amount").alias("amount_std"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count_if(recent).alias("recent_n"),
        F.count_if(prior).alias("prior_n"),
        F.count_if(is_weekend(F.col("date"))).alias("weekend_n"),
        F.sum(F.when(recent, money).otherwise(zero)).alias("recent_dec"),
        F.sum(F.when(~recent, money).otherwise(zero)).alias("older_dec"),
        *[F.count_if(month == m).alias(f"_m{m}") for m in range(1, 13)],
    )
    # Largest count first, then the smallest month number.
    best = F.greatest(*[F.struct(F.col(f"_m{m}").alias("c"), F.lit(-m).alias("neg")) for m in range(1, 13)])
    return main.withColumn("favorite_month", (-best["neg"]).cast("int")).drop(*[f"_m{m}" for m in range(1, 13)])


def row_aggregates(tx: DataFrame, scope: Sequence[str] = (), as_of: Column | None = None) -> DataFrame:
    """:func:`purchase_aggregates` with ``product_diversity`` and ``favorite_product``.

    The product columns come from a second, partially aggregated count per
    customer and product, so a customer's distinct products are never gathered
    into one buffer.
    """
    keys = _keys(scope)
    main = purchase_aggregates(tx, scope, as_of)
    products = (
        tx.where(F.col("product").isNotNull())
        .groupBy(*keys, "product")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("product_diversity"),
            F.min(F.struct((-F.col("_c")).alias("c"), F.col("product").alias("p"))).alias("_fav"),
        )
        .select(*keys, "product_diversity", F.col("_fav.p").alias("favorite_product"))
    )
    return main.join(products, keys, "left").withColumn(
        "product_diversity", F.coalesce(F.col("product_diversity"), F.lit(0)).cast("long")
    )


def purchase_gaps(tx: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Every row with its customer's previous purchase date and the gap.

    ``previous_date`` is null on a customer's first row; ``gap_days`` is the
    whole-day difference, 0 for equal dates or dates within 24 hours. Rows are
    windowed per customer and hour bucket; the first row of a bucket takes the
    last date of the customer's previous non-empty bucket.
    """
    keys = _keys(scope)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("date"))
    rows = tx.select(*keys, "date").withColumn(
        "_bucket", F.floor(micros / F.lit(GAP_BUCKET_MICROS)).cast("long")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("date")
    rows = rows.withColumn("_prev", F.lag("date").over(within))

    bounds = rows.drop("_prev").groupBy(*keys, "_bucket").agg(F.max("date").alias("_bucket_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    bounds = bounds.select(*keys, "_bucket", F.lag("_bucket_last").over(across).alias("_carry"))

    return (
        rows.join(bounds, [*keys, "_bucket"])
        .select(*keys, "date", F.coalesce("_prev", "_carry").alias("previous_date"))
        .withColumn("gap_days", days_between(F.col("previous_date"), F.col("date")))
    )


def gap_sums(tx: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per-customer gap count, sum, sum of squares and extremes.

    One scan and one row shuffle: rows are windowed per customer and hour
    bucket, and the per-bucket gap sums and first/last dates are aggregated
    on the same partitioning (no further exchange). A second window over the
    bucket rows (at most one per bucket) adds the gap across each bucket
    boundary. Gaps are whole days, so their sums and sums of squares are
    exact integers. Only customers with at least one gap appear.
    """
    keys = _keys(scope)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("date"))
    rows = tx.select(*keys, "date").withColumn(
        "_bucket", F.floor(micros / F.lit(GAP_BUCKET_MICROS)).cast("long")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("date")
    gap = days_between(F.lag("date").over(within), F.col("date"))
    windowed = rows.withColumn("_gap", gap)
    buckets = windowed.groupBy(*keys, "_bucket").agg(
        F.count("_gap").alias("_n"),
        F.sum("_gap").alias("_s"),
        F.sum(F.col("_gap") * F.col("_gap")).alias("_ss"),
        F.min("_gap").alias("_min"),
        F.max("_gap").alias("_max"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edge = days_between(F.lag("_last").over(across), F.col("_first"))
    buckets = buckets.withColumn("_edge", edge)
    return buckets.groupBy(*keys).agg(
        (F.sum("_n") + F.count("_edge")).alias("gap_n"),
        (F.coalesce(F.sum("_s"), F.lit(0)) + F.coalesce(F.sum("_edge"), F.lit(0))).alias("gap_sum"),
        (F.coalesce(F.sum("_ss"), F.lit(0)) + F.coalesce(F.sum(F.col("_edge") * F.col("_edge")), F.lit(0))).alias("gap_squares"),
        F.least(F.min("_min"), F.min("_edge")).alias("gap_min"),
        F.greatest(F.max("_max"), F.max("_edge")).alias("gap_max"),
    ).where(F.col("gap_n") > 0)


def gap_moments() -> list[Column]:
    """Mean and sample deviation of the gaps from the columns of :func:`gap_sums`, computed exactly."""
    n, s, ss = (F.col(c).cast("decimal(38,0)") for c in ("gap_n", "gap_sum", "gap_squares"))
    pairs = F.col("gap_n").cast("double") * (F.col("gap_n") - F.lit(1)).cast("double")
    variance = F.when(F.col("gap_n") > 1, (n * ss - s * s).cast("double") / pairs)
    return [
        F.try_divide("gap_sum", "gap_n").alias("gap_mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("gap_std"),
    ]


def gap_statistics(tx: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per-customer gap count, mean, sample deviation and extremes; callers fill in customers without gaps."""
    return gap_sums(tx, scope).select(*_keys(scope), "gap_n", *gap_moments(), "gap_max", "gap_min")


def rfm_columns(agg: DataFrame) -> list[Column]:
    """Recency, frequency and monetary features from :func:`row_aggregates`."""
    total = F.col("total_dec").cast("double")
    return [
        F.col("n").alias("purchase_count"),
        total.alias("total_spend"),
        (total / F.col("n")).alias("avg_order_value"),
        F.coalesce(F.col("amount_std"), F.lit(0.0)).alias("std_order_value"),
        F.col("amount_min").alias("min_order_value"),
        F.col("amount_max").alias("max_order_value"),
        days_between(F.col("last"), F.col("R")).alias("days_since_last_purchase"),
        days_between(F.col("first"), F.col("R")).alias("days_since_first_purchase"),
        days_between(F.col("first"), F.col("R")).alias("customer_age_days"),
    ]


def gap_columns() -> list[Column]:
    """Gap features from the columns of :func:`gap_statistics` (may be null)."""
    n = F.coalesce(F.col("gap_n"), F.lit(0))
    mean = F.col("gap_mean")
    std = F.col("gap_std")
    consistency = (
        F.when((n == 0) | (mean == 0), F.lit(1.0))
        .when(n == 1, F.lit(0.0))
        .otherwise(F.lit(1.0) / (F.lit(1.0) + std / mean))
    )
    return [
        F.coalesce(mean, F.lit(0.0)).alias("avg_days_between_purchases"),
        F.when(n >= 2, std).otherwise(F.lit(0.0)).alias("std_days_between_purchases"),
        F.coalesce(F.col("gap_max"), F.lit(0)).cast("long").alias("max_gap_days"),
        F.coalesce(F.col("gap_min"), F.lit(0)).cast("long").alias("min_gap_days"),
        consistency.alias("purchase_consistency"),
    ]


def span_days() -> Column:
    return days_between(F.col("first"), F.col("last"))


def velocity_column() -> Column:
    return (F.col("n") / (span_days() / F.lit(DAYS_PER_MONTH) + F.lit(1.0))).alias("purchase_velocity")


def trend_columns() -> list[Column]:
    trend = F.col("recent_n") - F.col("prior_n")
    return [
        F.col("recent_n").alias("recent_3m_purchases"),
        trend.alias("purchase_trend"),
        (trend < 0).cast("int").alias("is_declining"),
    ]


def weekend_column() -> Column:
    return (F.col("weekend_n") / F.col("n")).alias("weekend_purchase_ratio")


def clv_column() -> Column:
    avg = F.col("total_dec").cast("double") / F.col("n")
    years = span_days() / F.lit(DAYS_PER_YEAR) + F.lit(0.1)
    return (avg * F.col("n") / years * F.lit(float(CLV_YEARS))).alias("estimated_clv")


def spend_trend_columns() -> list[Column]:
    recent = F.col("recent_dec").cast("double")
    older = F.col("older_dec").cast("double")
    return [
        recent.alias("recent_spend"),
        older.alias("older_spend"),
        (recent / (F.lit(1.0) + older)).alias("spend_trend_ratio"),
    ]


def spend_percentile(totals: DataFrame, scope: Sequence[str] = (), positions=None) -> DataFrame:
    """Adds ``spend_percentile`` = 100 x average rank of ``total_dec`` / customers."""
    ranked = with_average_rank(totals, "total_dec", scope, prefix="_sp_", positions=positions)
    return ranked.withColumn(
        "spend_percentile", F.lit(100.0) * F.col("_sp_avg_rank") / F.col("_sp_n")
    ).drop("_sp_avg_rank", "_sp_n")


def spend_quartile_edges(totals: DataFrame, scope: Sequence[str] = (), positions=None) -> DataFrame:
    """Exact interpolated 0, .25, .5, .75 and 1 quantiles of ``total_dec``."""
    return exact_quantiles(
        totals, "total_dec", [0.0, 0.25, 0.5, 0.75, 1.0], ["e0", "e1", "e2", "e3", "e4"], scope, positions
    )


def tier_from_edges(total: Column) -> Column:
    """Value tier 1-4 from edge columns ``e0``..``e4``.

    With five distinct edges the bins are right-closed quartiles; when any two
    edges coincide the quartile bins are ill-defined and customers at or above
    the median become gold (3), the rest bronze (1).
    """
    e = [F.col(f"e{i}") for i in range(5)]
    distinct = F.size(F.array_distinct(F.array(*e))) == 5
    quartile = F.when(total <= e[1], 1).when(total <= e[2], 2).when(total <= e[3], 3).otherwise(4)
    fallback = F.when(total >= e[2], 3).otherwise(1)
    return F.when(distinct, quartile).otherwise(fallback).cast("int")


def value_tiers(totals: DataFrame, scope: Sequence[str] = (), edges: DataFrame | None = None) -> DataFrame:
    """Adds ``value_tier`` from exact (or the given) quartile edges of the scope."""
    scope = list(scope)
    edges = edges if edges is not None else spend_quartile_edges(totals, scope)
    names = ["e0", "e1", "e2", "e3", "e4"]
    if scope:
        joined = totals.join(edges.select(*scope, *names), scope, "left")
    else:
        packed = edges.select(F.struct(*names).alias("_edges")).scalar()
        joined = totals.withColumn("_edges", packed).select("*", *[F.col(f"_edges.{e}").alias(e) for e in names])
        joined = joined.drop("_edges")
    return joined.withColumn("value_tier", tier_from_edges(F.col("total_dec").cast("double"))).drop(*names)


def tier_name(tier: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k in sorted(VALUE_TIER_NAMES, reverse=True):
        expr = F.when(tier == k, F.lit(VALUE_TIER_NAMES[k])).otherwise(expr)
    return expr


def feature_matrix(
    tx: DataFrame,
    scope: Sequence[str] = (),
    as_of: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The 25 model features per customer, in model input order.

    Remaining null, NaN and infinite values become 0, and each feature column
    carries its description in the column metadata. ``extra`` names
    intermediate columns to keep (``favorite_product``, ``R``).
    """
    scope = list(scope)
    keys = _keys(scope)
    agg = row_aggregates(tx, scope, as_of)
    gaps = gap_statistics(tx, scope)
    # The customer table is read by the rank and quartile branches below;
    # checkpointing it once keeps those branches from re-reading the rows.
    checkpoint_root(tx.sparkSession)
    return matrix_columns(agg.join(gaps, keys, "left").checkpoint(eager=True), scope, extra)


def matrix_columns(base: DataFrame, scope: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """The model features from the columns of :func:`row_aggregates` and :func:`gap_statistics`.

    ``base`` has one row per customer and is read several times.
    """
    scope = list(scope)
    keys = _keys(scope)
    positions = value_positions(base.select(*keys, "total_dec"), "total_dec", scope)
    base = spend_percentile(base, scope, positions)
    base = value_tiers(base, scope, spend_quartile_edges(base, scope, positions))
    selected = base.select(
        *keys,
        *rfm_columns(base),
        *gap_columns(),
        velocity_column(),
        *trend_columns(),
        weekend_column(),
        F.col("favorite_month").cast("int").alias("favorite_month"),
        F.col("product_diversity"),
        clv_column(),
        F.col("spend_percentile"),
        F.col("value_tier"),
        *spend_trend_columns(),
        *[F.col(c) for c in extra],
    )
    out = []
    for name in FEATURES:
        value = finite_or_zero(F.col(name))
        if name in _INT_FEATURES:
            value = value.cast(_INT_FEATURES[name])
        else:
            value = value.cast("double")
        out.append(value.alias(name, metadata={"description": FEATURE_DESCRIPTIONS[name]}))
    return selected.select(*keys, *out, *[F.col(c) for c in extra])


def churn_labels(tx: DataFrame, threshold: int = 60, scope: Sequence[str] = (), as_of: Column | None = None) -> DataFrame:
    """``is_churned`` = 1 when the customer's recency is strictly above ``threshold`` days."""
    keys = _keys(scope)
    dated = with_reference_date(tx, scope, as_of)
    last = dated.groupBy(*keys).agg(F.max("date").alias("last"), F.max("R").alias("R"))
    recency = days_between(F.col("last"), F.col("R"))
    return last.select(
        *keys,
        recency.alias("days_since_last_purchase"),
        (recency > F.lit(threshold)).cast("int").alias("is_churned"),
    )


def training_table(features: DataFrame, labels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Features and labels aligned on the customers present in both."""
    keys = _keys(scope)
    return features.join(labels.select(*keys, "is_churned"), keys, "inner")
