"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lapsekit.plans import profiles
from lapsekit.plans.customers import clean_purchases, purchase_gaps, spend_percentile

from .conftest import duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    n = len(values)
    return (values <= v).sum() >= (q - 0.01) * n and (values < v).sum() <= (q + 0.01) * n


def test_monthly_active_within_five_percent(spark, folder):
    got = {r["month"]: r for r in profiles.approx_monthly_active_customers(spark, folder).collect()}
    exact = duck(folder, """
        SELECT date_trunc('month', transaction_date)::DATE AS month, count(DISTINCT customer_id) AS c, count(*) AS n
        FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
          AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0 GROUP BY 1""")
    assert len(got) == len(exact)
    for row in exact.itertuples():
        g = got[row.month.date() if hasattr(row.month, "date") else row.month]
        assert g["rows"] == row.n
        assert abs(g["active_customers"] - row.c) <= 0.05 * row.c


def test_spend_quartiles_rank_error(spark, folder):
    edges = profiles.approx_spend_quartiles(spark, folder).first()
    totals = np.array([r[0] for r in spend_percentile(spark, folder).select("total_spend").collect()])
    assert edges["e0"] == totals.min() and edges["e4"] == totals.max()
    for name, q in (("e1", 0.25), ("e2", 0.5), ("e3", 0.75)):
        assert edges[name] in set(totals)
        assert _rank_ok(totals, edges[name], q)


def test_gap_percentiles_rank_error(spark, folder):
    got = profiles.approx_gap_percentiles(spark, folder).first()
    gaps = np.array([r[0] for r in purchase_gaps(spark, folder).where("gap_days IS NOT NULL").select("gap_days").collect()])
    for name, q in (("p50", 0.5), ("p75", 0.75), ("p80", 0.8), ("p90", 0.9), ("p95", 0.95)):
        assert _rank_ok(gaps, got[name], q)
    assert got["recommended_days"] == min(180, max(30, int(got["p80"])))


def test_top_products_counts_close(spark, folder):
    got = profiles.approx_top_products(spark, folder).collect()
    tx = clean_purchases(spark, folder).where("product IS NOT NULL")
    n = tx.count()
    exact = {r["product"]: r["count"] for r in tx.groupBy("product").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["approx_count"] - exact[r["product"]]) <= 0.001 * n
        assert exact[r["product"]] >= tenth - 0.002 * n
