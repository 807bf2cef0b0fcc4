"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lapsekit.operators import runs
from lapsekit.streaming import churn_events as churn_events_module, jobs
from lapsekit.streaming.churn_events import active_spells, churn_events
from lapsekit.streaming.results import LatestRows


def test_stream_state_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "customer_id string, transaction_date timestamp_ntz, amount double, product_name string"
    # Made-up purchases and run events for the test.
    first = spark.createDataFrame([("a", datetime(2024, 1, 1), 10.0, "x"), ("b", datetime(2024, 1, 5), 5.0, "y")], schema)
    first.write.parquet(os.path.join(src, "batch=1"))

    def run_once():
        stream = spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(src)
        return jobs.run_to_end(jobs.rfm_state(stream), LatestRows(spark, f"{out}/table", ["customer_id"]), f"{out}/checkpoint")

    run_once()
    second = spark.createDataFrame([("a", datetime(2024, 1, 3), 2.0, "x")], schema)
    second.write.parquet(os.path.join(src, "batch=2"))
    run_once()
    state = {r["customer_id"]: r for r in run_once().collect()}
    assert state["a"]["n"] == 2 and float(state["a"]["total_dec"]) == 12.0
    assert state["b"]["n"] == 1


def test_late_purchases_correct_churn_events(spark):
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    schema = "customer_id string, transaction_date timestamp_ntz, amount double, product_name string"
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)

    def after(number, *visits):
        """Events by customer once these made-up purchases have arrived too."""
        rows = spark.createDataFrame([(c, day(n), 1.0, "x") for c, n in visits], schema)
        rows.write.parquet(f"{src}/batch={number}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        spells = jobs.run_to_end(active_spells(stream), LatestRows(spark, f"{out}/table", ["customer_id"]), f"{out}/checkpoint")
        found = {}
        for r in churn_events(spells).orderBy("event_time", "event").collect():
            found.setdefault(r.customer_id, []).append((r.event, (r.event_time - day(0)).days, r.last_purchase and (r.last_purchase - day(0)).days))
        return found

    assert after(1, ("a", 0), ("a", 30), ("b", 90)) == {"a": [("new", 0, None)], "b": [("new", 90, None)]}
    # "a" is lost once the clock passes day 91, though only "b" buys.
    assert after(2, ("b", 91)) == {"a": [("new", 0, None), ("churned", 91, 30)], "b": [("new", 90, None)]}
    # Bought again at that very moment: lost and won back. A repeated purchase adds nothing.
    assert after(3, ("a", 91), ("a", 30))["a"] == [("new", 0, None), ("churned", 91, 30), ("won_back", 91, 30)]
    # A late purchase shows that the customer had never left, and an earlier one moves the start.
    assert after(4, ("a", 60), ("a", -5))["a"] == [("new", -5, None)]


def test_customers_share_the_state_of_their_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(churn_events_module, "GROUPS", 3)
    schema = "customer_id string, transaction_date timestamp_ntz, amount double, product_name string"
    for batch in range(2):
        # Made-up purchases for the test: every customer buys at the start, every second one again after 100 days.
        rows = [(f"c{n}", datetime(2024, 1, 1) + timedelta(days=100 * batch), 1.0, "x") for n in range(0, 40, batch + 1)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/batch={batch}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        spells = jobs.run_to_end(active_spells(stream), LatestRows(spark, f"{tmp_path}/table", ["customer_id"]), f"{tmp_path}/checkpoint")
    assert {r.customer_id: len(r.firsts) for r in spells.collect()} == {f"c{n}": 2 - n % 2 for n in range(40)}
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 3


def test_run_status_ignores_order_and_duplicates(spark):
    rows = [
        (1, datetime(2025, 1, 1, 10), "running", 0, "loading_data", None, datetime(2025, 1, 1, 10)),
        (1, datetime(2025, 1, 1, 11), "failed", None, "failed", "boom", datetime(2025, 1, 1, 11)),
        (1, datetime(2025, 1, 1, 12), "running", 0, "loading_data", None, datetime(2025, 1, 1, 12)),
        (1, datetime(2025, 1, 1, 13), "completed", 100, "completed", None, datetime(2025, 1, 1, 15)),
        (1, datetime(2025, 1, 1, 13), "completed", 100, "completed", None, datetime(2025, 1, 1, 15)),
        (2, datetime(2025, 1, 2, 9), "uploaded", 0, "upload_received", None, datetime(2025, 1, 2, 9)),
    ]
    schema = "upload_id long, event_time timestamp_ntz, status string, progress int, current_step string, error string, received_at timestamp_ntz"
    events = spark.createDataFrame(rows, schema)
    a = {r["upload_id"]: tuple(r) for r in runs.run_status(events).collect()}
    b = {r["upload_id"]: tuple(r) for r in runs.run_status(events.orderBy(F.desc("received_at")).repartition(3)).collect()}
    assert a == b
    assert a[1][1] == "completed" and a[1][6] == 2
    assert a[2][1] == "uploaded" and a[2][6] == 0


def test_status_upsert_is_idempotent_and_incremental(spark, tmp_path):
    from lapsekit.plans.runs import upsert_status

    schema = "upload_id long, event_time timestamp_ntz, status string, progress int, current_step string, error string, received_at timestamp_ntz"
    # Made-up run events for the test.
    early = spark.createDataFrame(
        [(1, datetime(2025, 1, 1, 10), "running", 0, "loading_data", None, datetime(2025, 1, 1, 10))], schema
    )
    late = spark.createDataFrame(
        [(1, datetime(2025, 1, 1, 12), "completed", 100, "completed", None, datetime(2025, 1, 1, 12))], schema
    )
    store = f"file://{tmp_path}/status"
    upsert_status(spark, early, store)
    once = [tuple(r) for r in upsert_status(spark, late, store).collect()]
    twice = [tuple(r) for r in upsert_status(spark, late.unionByName(early), store).collect()]
    assert once == twice
    assert once[0][1] == "completed" and once[0][6] == 1
