"""Stored runs, statuses and streams: text ids, restarts and lost stores."""

import datetime

import pytest
from pyspark.sql import functions as F

from lapsekit.functions.values import parse_number
from lapsekit.models import preparation as prep
from lapsekit.plans import runs
from lapsekit.streaming.jobs import streaming_customer_features


def test_number_with_line_break_is_text(spark):
    cells = spark.createDataFrame([("12\n",), ("12",)], "cell string")
    assert [r[0] for r in cells.select(parse_number(F.col("cell"))).collect()] == [None, 12.0]


def test_damaged_status_store_is_an_error(spark, tmp_path):
    event = (1, datetime.datetime(2025, 7, 1), "running", 10, "load", None, datetime.datetime(2025, 7, 1))
    events = spark.createDataFrame(
        [event], "upload_id long, event_time timestamp_ntz, status string, progress int, current_step string, error string, received_at timestamp_ntz"
    )
    store = str(tmp_path / "status")
    assert runs.upsert_status(spark, events, store).count() == 1
    assert runs.upsert_status(spark, events.limit(0), store).count() == 1
    spark.createDataFrame([(9, f"{store}/gone")], "n long, path string").write.mode("append").json(f"{store}/_commits")
    with pytest.raises(Exception, match="gone"):
        runs.upsert_status(spark, events, store)


def test_stream_reads_part_files_and_resumes(spark, tmp_path):
    def add(number, customer):
        row = (f"t{number}", customer, datetime.datetime(2025, 1, number), 5.0, "tea", "food", datetime.datetime(2025, 2, 1))
        spark.createDataFrame(
            [row],
            "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, product_name string, category string, ingested_at timestamp_ntz",
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "purchases.parquet"))

    counts = lambda: {r.customer_id: r.purchase_count for r in streaming_customer_features(spark, str(tmp_path)).collect()}
    add(1, "a")
    add(2, "b")
    assert counts() == {"a": 1, "b": 1}
    add(3, "a")
    assert counts() == {"a": 2, "b": 1}
    assert counts() == {"a": 2, "b": 1}


def test_synthetic_rows_lie_between_near_neighbours(spark):
    points = [(f"m{k}", 1, [float(k % 4), float(k * k % 7)]) for k in range(12)]
    rows = spark.createDataFrame(points + [(f"o{k}", 0, [50.0, float(k)]) for k in range(60)], "customer_id string, is_churned int, features array<double>")
    out = prep.smote(rows).where("synthetic").collect()
    assert len(out) == 48 and len({r.row_key for r in out}) == 48

    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5
    found = [p for _, _, p in points]
    pairs = []
    for k, p in enumerate(found):
        limit = sorted(distance(p, q) for j, q in enumerate(found) if j != k)[4]
        pairs += [(p, q) for j, q in enumerate(found) if j != k and distance(p, q) <= limit]
    for r in out:
        assert any(abs(distance(p, r.features) + distance(r.features, q) - distance(p, q)) < 1e-9 for p, q in pairs)


def test_fit_sample_keeps_class_shares(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"), (F.col("id") % 4 == 0).cast("int").alias("is_churned"))
    counts = {r.is_churned: r["count"] for r in prep.fit_sample(rows, 100).groupBy("is_churned").count().collect()}
    assert counts == {0: 75, 1: 25}
    assert prep.fit_sample(rows).count() == 1000
