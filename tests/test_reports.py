"""Tiers, ROI, scenarios, metrics and AUC on small hand-made scored tables."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lapsekit.models import metrics
from lapsekit.reports import  tiers

# Made-up scored customers for the test.
SCORED = [
    ("1", 0.0, 100.0, 0, 0),
    ("2", 0.4, 200.0, 0, 0),
    ("3", 0.5, 300.0, 1, 0),
    ("4", 0.7, 400.0, 0, 1),
    ("5", 0.71, 600.0, 1, 1),
    ("6", 0.9, 800.0, 1, 1),
    ("7", 1.0, 1000.0, 1, 1),
]
SCHEMA = "customer_id string, churn_probability double, estimated_clv double, is_churned int, prediction int"


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORED, SCHEMA).withColumn("days_since_last_purchase", F.lit(61))
    return tiers.with_risk_tier(df)


def test_report_and_action_boundaries(scored):
    got = {r["customer_id"]: r["risk_tier"] for r in scored.collect()}
    assert got == {"1": "low", "2": "low", "3": "medium", "4": "medium", "5": "high", "6": "high", "7": "high"}
    levels = {r["customer_id"]: r["l"] for r in scored.select("customer_id", tiers.risk_level(F.col("churn_probability")).alias("l")).collect()}
    assert levels == {"1": "LOW", "2": "MEDIUM", "3": "MEDIUM", "4": "HIGH", "5": "HIGH", "6": "HIGH", "7": "HIGH"}


def test_metrics_and_auc(spark):
    pred = spark.createDataFrame(SCORED, SCHEMA).withColumnRenamed("churn_probability", "probability")
    m = metrics.classification_metrics(pred).first()
    assert m["accuracy"] == pytest.approx(5 / 7)
    assert m["precision"] == pytest.approx(0.75) and m["recall"] == pytest.approx(0.75) and m["f1_score"] == pytest.approx(0.75)
    auc = metrics.roc_auc(pred).first()
    assert auc["roc_auc"] == pytest.approx(11 / 12) and auc["fallback"] is False


def test_auc_matches_pairs_with_ties(spark):
    rows = [(str(i), p, 0.0, y, 0) for i, (p, y) in enumerate([(0.1, 0), (0.1, 1), (0.3, 1), (0.3, 0), (0.3, 1), (0.8, 1), (0.2, 0)])]
    pred = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("churn_probability", "probability")
    pos = [p for _, p, _, y, _ in rows if y == 1]
    neg = [p for _, p, _, y, _ in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert metrics.roc_auc(pred).first()["roc_auc"] == pytest.approx(brute)


def test_auc_falls_back_to_f1_with_one_class(spark):
    rows = [("a", 0.9, 0.0, 1, 1), ("b", 0.2, 0.0, 1, 0)]
    pred = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("churn_probability", "probability")
    row = metrics.roc_auc(pred).first()
    assert row["fallback"] is True and row["roc_auc"] == pytest.approx(2 / 3)
