"""The generator: equal rows for equal seeds, and habits that differ."""

import datetime

from pyspark.sql import functions as F

from lapsekit.plans.generate import HABITS, YEARS, generate_transactions


def _rows(spark, seed=42, parts=8):
    catalog = spark.createDataFrame([(f"item {k:02}", "home", 2.0 + k) for k in range(40)], "product_name string, category string, list_price double")
    end = F.lit(datetime.datetime(2025, 6, 30))
    return generate_transactions(spark, 2000, 10.0, end, catalog.repartition(parts), seed)


def test_seed_decides_every_row(spark):
    first = _rows(spark)
    assert first.exceptAll(_rows(spark, parts=3)).count() == 0
    assert first.exceptAll(_rows(spark, seed=7)).count() > 0


def test_habits_differ(spark):
    age = F.date_diff(F.lit("2025-06-30").cast("date"), F.to_date("transaction_date"))
    found = {
        r.profile: r
        for r in _rows(spark).groupBy("profile").agg(
            F.count("*").alias("n"), F.count_distinct("customer_id").alias("customers"), F.avg(age).alias("age"), F.min(age).alias("last"), F.max(age).alias("first")
        ).collect()
    }
    assert set(found) == {h[0] for h in HABITS}
    assert found["single"].n == found["single"].customers
    assert found["steady"].n / found["steady"].customers > 1.3 * found["seasonal"].n / found["seasonal"].customers
    assert found["fading"].last > 200 and found["rising"].age < found["steady"].age < found["fading"].age
    assert all(0 <= r.last and r.first <= 365 * YEARS for r in found.values())
