"""Customer features kept current from batches of purchases.

Each customer has one state row of totals that merge: counts, exact spend, the
moments of the amounts, first and last date, and the sums of the gaps. A batch
whose purchases follow the customer's last one only adds its own totals and one
gap between the two. Where purchases arrive late, gaps are split, so these
customers' gaps are summed anew from the stored purchase times.

Beside the states the store keeps what later batches need: per customer the
purchase times with their counts and spend, and the distinct products. Both
only grow. The features that look back 90 and 180 days read the recent times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions import days_between, exact_money, is_weekend, minus_days
from lapsekit.operators import features as fx
from lapsekit.sources.versions import VersionedStore


def purchase_times(tx: DataFrame) -> DataFrame:
    """Number and spend of each customer's purchases at each time."""
    return tx.groupBy("customer_id", "date").agg(F.count("*").alias("n"), F.sum(exact_money(F.col("amount"))).alias("spend"))


def gaps_of_times(times: DataFrame) -> DataFrame:
    """:func:`features.gap_sums` of purchases that are counted by time; purchases at the same time have gaps of 0."""
    visits = times.groupBy("customer_id", "date").agg(F.sum("n").alias("n"))
    repeats = visits.groupBy("customer_id").agg(F.sum(F.col("n") - 1).alias("repeats"))
    found = repeats.join(fx.gap_sums(visits), "customer_id", "left")
    return found.select(
        "customer_id",
        (F.coalesce("gap_n", F.lit(0)) + F.col("repeats")).alias("gap_n"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gap_sum", "gap_squares")],
        F.when(F.col("repeats") > 0, 0).otherwise(F.col("gap_min")).cast("long").alias("gap_min"),
        F.coalesce("gap_max", F.when(F.col("repeats") > 0, 0)).cast("long").alias("gap_max"),
    )


def customer_states(tx: DataFrame, times: DataFrame) -> DataFrame:
    """State row of each customer from the purchases of one batch and their :func:`purchase_times`."""
    month = F.month("date")
    totals = tx.groupBy("customer_id").agg(
        F.count("*").alias("n"),
        F.sum(exact_money(F.col("amount"))).alias("spend"),
        F.avg("amount").alias("mean"),
        (F.var_pop("amount") * F.count("*")).alias("squares"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count_if(is_weekend(F.col("date"))).alias("weekend_n"),
        F.array(*[F.count_if(month == m) for m in range(1, 13)]).alias("months"),
    )
    return totals.join(gaps_of_times(times), "customer_id")


def _joined_gaps(a: Column, b: Column) -> dict[str, Column]:
    """Gap sums of purchases ``a`` followed by purchases ``b``."""
    edge = days_between(a["last"], b["first"])
    return {
        "gap_n": a["gap_n"] + b["gap_n"] + 1,
        "gap_sum": a["gap_sum"] + b["gap_sum"] + edge,
        "gap_squares": a["gap_squares"] + b["gap_squares"] + edge * edge,
        "gap_min": F.least(a["gap_min"], b["gap_min"], edge),
        "gap_max": F.greatest(a["gap_max"], b["gap_max"], edge),
    }


def merge_states(old: DataFrame, new: DataFrame, late_gaps: DataFrame) -> DataFrame:
    """One state per customer of either side; ``late_gaps`` holds the gap sums of those whose purchases came late."""
    sides = [df.select("customer_id", F.struct(*new.columns[1:]).alias(name)) for df, name in ((old, "a"), (new, "b"))]
    late = late_gaps.select("customer_id", F.struct(*late_gaps.columns[1:]).alias("g"))
    a, b, g = F.col("a"), F.col("b"), F.col("g")
    n = a["n"] + b["n"]
    step = b["mean"] - a["mean"]
    merged = {
        "n": n,
        "spend": (a["spend"] + b["spend"]).cast("decimal(38,6)"),
        "mean": a["mean"] + step * b["n"] / n,
        "squares": a["squares"] + b["squares"] + step * step * a["n"] * b["n"] / n,
        "amount_min": F.least(a["amount_min"], b["amount_min"]),
        "amount_max": F.greatest(a["amount_max"], b["amount_max"]),
        "first": F.least(a["first"], b["first"]),
        "last": F.greatest(a["last"], b["last"]),
        "weekend_n": a["weekend_n"] + b["weekend_n"],
        "months": F.zip_with(a["months"], b["months"], lambda x, y: x + y),
        "products": a["products"] + b["products"],
    } | {c: F.when(g.isNotNull(), g[c]).otherwise(x) for c, x in _joined_gaps(a, b).items()}
    both = a.isNotNull() & b.isNotNull()
    return sides[0].join(sides[1], "customer_id", "full").join(late, "customer_id", "left").select(
        "customer_id", *[F.when(both, merged[c]).otherwise(F.coalesce(a[c], b[c])).alias(c) for c in new.columns[1:]]
    )


def features_of_states(states: DataFrame, times: DataFrame) -> DataFrame:
    """The feature matrix as of the latest purchase, from states and at least the purchase times of the last 180 days."""
    latest = states.select(F.max("last")).scalar()
    recent = F.col("date") >= minus_days(latest, fx.RECENT_DAYS)
    looking_back = (
        times.where(F.col("date") >= minus_days(latest, fx.PRIOR_DAYS))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("recent_n"),
            F.sum(F.when(~recent, F.col("n")).otherwise(0)).alias("prior_n"),
            F.sum(F.when(recent, F.col("spend"))).alias("recent_dec"),
        )
    )
    spent = F.coalesce("recent_dec", F.lit(0).cast("decimal(38,6)"))
    base = states.join(looking_back, "customer_id", "left").select(
        "customer_id", "n", F.col("spend").alias("total_dec"), "amount_min", "amount_max", "first", "last", "weekend_n",
        latest.alias("R"),
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("amount_std"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recent_n", "prior_n")],
        spent.alias("recent_dec"),
        (F.col("spend") - spent).alias("older_dec"),
        F.array_position("months", F.array_max("months")).cast("int").alias("favorite_month"),
        F.col("products").alias("product_diversity"),
        F.when(F.col("gap_n") > 0, F.col("gap_n")).alias("gap_n"),
        *fx.gap_moments(),
        "gap_min", "gap_max",
    )
    return fx.matrix_columns(base.checkpoint())


def apply_purchases(store: VersionedStore, batch: str, tx: DataFrame) -> bool:
    """Merges clean purchases into the feature table of ``store``; False if the batch was applied before.

    Afterwards the table ``features`` equals the feature matrix of all
    purchases applied so far. All tables change together, when the batch is
    noted as applied.
    """
    if batch in store.batches():
        return False
    known = bool(store.parts("states"))
    times = store.write("times", purchase_times(tx), batch)
    new_times = store.read("times", [batch], times)

    bought = tx.where(F.col("product").isNotNull()).select("customer_id", "product").distinct()
    if known:
        bought = bought.join(store.read("products"), ["customer_id", "product"], "left_anti")
    products = store.write("products", bought, batch)
    counts = store.read("products", [batch], products).groupBy("customer_id").agg(F.count("*").alias("products"))
    states = customer_states(tx, new_times).join(counts, "customer_id", "left").na.fill(0, ["products"])
    if known:
        old = store.read("states")
        late = new_times.groupBy("customer_id").agg(F.min("date").alias("from")).join(old.select("customer_id", "last"), "customer_id")
        late = late.where(F.col("from") < F.col("last")).select("customer_id")
        states = merge_states(old, states, gaps_of_times(store.read("times", added=times).join(late, "customer_id", "left_semi")))
    written = store.write("states", states)
    features = features_of_states(store.read("states", added=written), store.read("times", added=times))
    store.commit(batch, [*times, *products, *written, *store.write("features", features)])
    return True
