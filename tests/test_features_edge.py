"""Feature formulas on a hand-made table with boundary cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from lapsekit.operators import features as fx
from lapsekit.operators.churn_flow import monthly_churn_flow
from lapsekit.operators.cleaning import clean_transactions

SCHEMA = "customer_id string, transaction_date timestamp_ntz, amount double, product_name string"


def _rows():
    # Made-up purchases for the test, with boundary dates and unusable rows.
    d = datetime
    return [
        ("A", d(2024, 12, 31), 100.0, "Lamp"),
        ("B", d(2024, 10, 2), 50.0, "Lamp"),
        ("B", d(2024, 11, 1), 50.0, "Phone"),
        ("C", d(2024, 7, 4), 10.0, "Phone"),
        ("C", d(2024, 8, 3), 20.0, "Phone"),
        ("C", d(2024, 10, 31), 30.0, None),
        ("D", d(2024, 1, 6, 23), 0.0, "Jeans"),
        ("D", d(2024, 1, 7, 1), 400.0, "Jeans"),
        (None, d(2024, 5, 1), 10.0, "Lamp"),
        ("E", None, 10.0, "Lamp"),
        ("E", d(2024, 5, 1), -5.0, "Lamp"),
        ("E", d(2024, 5, 1), float("nan"), "Lamp"),
        ("E", d(2024, 5, 1), None, "Lamp"),
    ]


EXPECTED = {
    "total_spend": {"A": 100, "B": 100, "C": 60, "D": 400},
    "days_since_last_purchase": {"A": 0, "B": 60, "C": 61, "D": 358},
    "avg_days_between_purchases": {"A": 0, "B": 30, "C": 59.5, "D": 0},
    "std_days_between_purchases": {"A": 0, "B": 0, "C": 41.7193, "D": 0},
    "purchase_velocity": {"A": 1, "B": 1.0073, "C": 0.6111, "D": 2},
    "recent_3m_purchases": {"A": 1, "B": 2, "C": 1, "D": 0},
    "purchase_trend": {"A": 1, "B": 2, "C": -1, "D": 0},
    "weekend_purchase_ratio": {"A": 0, "B": 0, "C": 0.3333, "D": 1},
    "favorite_month": {"A": 12, "B": 10, "C": 7, "D": 1},
    "purchase_consistency": {"A": 1, "B": 0, "C": 0.5878, "D": 1},
    "product_diversity": {"A": 1, "B": 2, "C": 1, "D": 1},
    "estimated_clv": {"A": 2000, "B": 1098.0834, "C": 281.8196, "D": 8000},
    "spend_percentile": {"A": 62.5, "B": 62.5, "C": 25, "D": 100},
    "value_tier": {"A": 2, "B": 2, "C": 1, "D": 4},
    "spend_trend_ratio": {"A": 100, "B": 100, "C": 0.9677, "D": 0},
}


@pytest.fixture(scope="module")
def matrix(spark):
    tx = clean_transactions(spark.createDataFrame(_rows(), SCHEMA))
    return {r["customer_id"]: r for r in fx.feature_matrix(tx).collect()}


def test_cleaning_drops_unusable_rows(spark):
    tx = clean_transactions(spark.createDataFrame(_rows(), SCHEMA))
    assert tx.count() == 8
    assert sorted({r["customer_id"] for r in tx.collect()}) == ["A", "B", "C", "D"]


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_feature_values(matrix, feature):
    for customer, value in EXPECTED[feature].items():
        assert matrix[customer][feature] == pytest.approx(value, abs=1e-4), (customer, feature)


def test_churn_labels_strictly_above_threshold(spark):
    tx = clean_transactions(spark.createDataFrame(_rows(), SCHEMA))
    labels = {r["customer_id"]: r["is_churned"] for r in fx.churn_labels(tx, 60).collect()}
    assert labels == {"A": 0, "B": 0, "C": 1, "D": 1}


def test_feature_descriptions_in_metadata(spark):
    tx = clean_transactions(spark.createDataFrame(_rows(), SCHEMA))
    schema = fx.feature_matrix(tx).schema
    for name in fx.FEATURES:
        assert schema[name].metadata["description"] == fx.FEATURE_DESCRIPTIONS[name]


def test_value_tier_fallback_when_edges_coincide(spark):
    rows = [(f"c{i}", datetime(2024, 1, 1), float(v), None) for i, v in enumerate([1, 1, 1, 1, 2, 3])]
    tx = clean_transactions(spark.createDataFrame(rows, SCHEMA))
    tiers = {r["value_tier"] for r in fx.feature_matrix(tx).collect()}
    assert tiers == {3}


def test_scoped_features_match_separate_runs(spark):
    rows = _rows()[:8]
    scoped = [(1, *r) for r in rows] + [(2, *r) for r in rows[:3]]
    df = spark.createDataFrame(scoped, "upload_id long, " + SCHEMA)
    tx = clean_transactions(df, keep=("upload_id",))
    per_scope = fx.feature_matrix(tx, scope=["upload_id"])
    one = {r["customer_id"]: r for r in per_scope.where("upload_id = 1").collect()}
    assert one["C"]["purchase_consistency"] == pytest.approx(0.5878, abs=1e-4)
    two = {r["customer_id"]: r for r in per_scope.where("upload_id = 2").collect()}
    assert set(two) == {"A", "B"}
    assert two["B"]["days_since_last_purchase"] == 60


def test_monthly_churn_flow_counts_exact_moments(spark):
    d = datetime
    # Made up for the test: A returns at the very moment of churning, B is never seen again, C lapses after the end.
    rows = [
        ("A", d(2024, 1, 1), 1.0, "Lamp"),
        ("A", d(2024, 1, 1), 2.0, "Lamp"),
        ("A", d(2024, 3, 2), 1.0, "Lamp"),
        ("B", d(2024, 1, 31), 1.0, "Lamp"),
        ("C", d(2024, 5, 1), 1.0, "Lamp"),
        ("C", d(2024, 5, 31), 1.0, "Lamp"),
    ]
    got = monthly_churn_flow(clean_transactions(spark.createDataFrame(rows, SCHEMA))).orderBy("month").collect()
    assert [tuple(r)[1:5] for r in got] == [(2, 0, 0, 2), (0, 0, 0, 2), (0, 1, 1, 2), (0, 1, 0, 1), (1, 1, 0, 1)]
    assert [r.churn_rate for r in got] == [None, 0.0, 0.5, 0.5, 1.0]
    assert monthly_churn_flow(clean_transactions(spark.createDataFrame([], SCHEMA))).count() == 0
