"""Made-up purchases of customers with different habits, for scale tests.

Each customer is a function of the seed and a customer number, and each
purchase of the customer and a counter, so the same seed gives the same rows
on any cluster and no row is shuffled to find its customer. Customers,
purchases per customer and the last date are those of a real purchase table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.functions import padded_id
from lapsekit.sources.tables import read_table

#: Habit, share of customers, purchases compared with the average customer.
HABITS = (("steady", 0.35, 1.5), ("seasonal", 0.2, 0.8), ("fading", 0.2, 0.9), ("rising", 0.1, 1.4), ("single", 0.15, 0.0))
YEARS = 2
#: Part of the year at which seasonal customers buy, and how long their season lasts.
SEASON, SEASON_LENGTH = 0.88, 0.12


def _draw(seed: int, purpose: str, *keys: str) -> Column:
    """A uniform number above 0 and below 1."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *keys), F.lit(1 << 40)) + 0.5) / float(1 << 40)


def _by_habit(values: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(F.col("profile") == name, value) for name, value in values.items()))


def generate_transactions(
    spark: SparkSession, customers: int, mean_purchases: float, end: Column, catalog: DataFrame, seed: int = 42
) -> DataFrame:
    """Purchases of ``customers`` customers over the ``YEARS`` before ``end``.

    Fading customers buy ever less often and stop, rising ones buy ever more
    often, seasonal ones buy in one part of the year and single ones once.
    Every customer prefers a few neighbouring products of the catalog.
    """
    shares = [sum(h[1] for h in HABITS[: k + 1]) for k in range(len(HABITS))]
    draw = _draw(seed, "habit", "customer")
    people = spark.range(customers).withColumnRenamed("id", "customer").withColumn(
        "profile", F.coalesce(*(F.when(draw < limit, F.lit(h[0])) for h, limit in zip(HABITS, shares)), F.lit(HABITS[-1][0]))
    )
    rate = _by_habit({name: F.lit(rate * mean_purchases) for name, _, rate in HABITS})
    bought = people.withColumn("purchases", (1 - F.log(_draw(seed, "purchases", "customer")) * rate).cast("int"))
    bought = bought.select("*", F.explode(F.sequence(F.lit(1), "purchases")).alias("number"))

    # Time runs from 0, the first day, to 1, the last one.
    even = (F.col("number") - _draw(seed, "time", "customer", "number")) / F.col("purchases")
    season = (F.floor(even * YEARS) + SEASON + (F.pmod(even * YEARS, F.lit(1.0)) - 0.5) * SEASON_LENGTH) / YEARS
    time = _by_habit({"steady": even, "seasonal": season, "fading": 0.7 * even * even, "rising": F.sqrt(even), "single": even})

    numbered = catalog.select(
        "product_name", "category", "list_price", (F.row_number().over(Window.orderBy("product_name")) - 1).alias("product")
    )
    products = max(catalog.count(), 1)
    favourite = _draw(seed, "favourite", "customer") * products
    near = F.pow(_draw(seed, "product", "customer", "number"), F.lit(3.0)) * products
    pieces = F.ceil(_draw(seed, "pieces", "customer", "number") * 3)
    return (
        bought.withColumn("product", F.pmod(F.floor(favourite + near), F.lit(products)).cast("int"))
        .join(numbered, "product")
        .select(
            F.concat_ws("-", padded_id("TXN", F.col("customer"), 12), F.col("number")).alias("transaction_id"),
            padded_id("CUST", F.col("customer"), 9).alias("customer_id"),
            F.date_sub(F.to_date(end), F.floor((1 - time) * 365 * YEARS).cast("int")).cast("timestamp_ntz").alias("transaction_date"),
            F.round(F.col("list_price") * pieces, 2).alias("amount"),
            "product_name",
            "category",
            "profile",
        )
    )


def generate_like(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many customers as the folder's purchases have, buying as often, up to the last date."""
    purchases = read_table(spark, folder, "purchases")
    sizes = purchases.agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n")).first()
    end = purchases.select(F.max("transaction_date")).scalar()
    return generate_transactions(spark, sizes.c, sizes.n / max(sizes.c, 1), end, read_table(spark, folder, "product_catalog"), seed)
