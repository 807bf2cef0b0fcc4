"""Drift between stored runs and pages of stored predictions, against plain Python."""

import random

import pytest

from lapsekit.operators.features import FEATURES
from lapsekit.operators.positions import with_positions
from lapsekit.reports import drift, pages


def _share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_drift_equals_brute_force(spark):
    draw = random.Random(1)
    rows = lambda shift, ids: [(f"c{k}", draw.choice([-1.5, 0.0, -0.0, 2.0, draw.gauss(shift, 1)]), draw.gauss(0, 1e-7)) for k in ids]
    before, now = rows(0, range(80)), rows(1, range(20, 110))
    tables = [spark.createDataFrame(t, "customer_id string, x double, y double") for t in (before, now)]
    found = {r.metric: r for r in drift.drift_report(*tables, ["x", "y"]).collect()}
    common = {r[0] for r in before} & {r[0] for r in now}
    for place, metric in ((1, "x"), (2, "y")):
        a, b = ([round(r[place], 6) for r in t if r[0] in common] for t in (before, now))
        assert found[metric].customers == len(common)
        assert found[metric].ks_statistic == pytest.approx(max(abs(_share(a, x) - _share(b, x)) for x in a + b))
        raw = [r[place] for r in now if r[0] in common]
        mean = sum(raw) / len(raw)
        assert found[metric].current_mean == pytest.approx(mean)
        assert found[metric].current_std == pytest.approx((sum((v - mean) ** 2 for v in raw) / len(raw)) ** 0.5)
    same = drift.drift_report(tables[0], tables[0], ["x", "y"]).collect()
    assert {r.ks_statistic for r in same} == {0.0}
    assert drift.drift_report(tables[0], tables[1].limit(0), ["x"]).count() == 0


def test_positions_of_ties_and_null_groups(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", None, "b"]), draw.randrange(5), k) for k in range(500)]
    found = with_positions(spark.createDataFrame(rows, "g string, x long, k long").repartition(7), ["g"], ["x", "k"], size="n").collect()
    expected = {}
    for g, x, k in sorted(rows, key=lambda r: r[1:]):
        expected.setdefault(g, []).append(k)
    assert {(r.g, r.k): (r.position, r.n) for r in found} == {(g, k): (p, len(ks)) for g, ks in expected.items() for p, k in enumerate(ks)}
