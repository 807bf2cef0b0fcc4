"""Exact neighbours against comparing every pair."""

import numpy as np
import pytest

from lapsekit.models.nearest import nearest_rows


@pytest.mark.parametrize("block", [4000, 40])
def test_neighbours_equal_brute_force(spark, block):
    draw = np.random.default_rng(3)
    points = np.round(np.concatenate([draw.normal(c, 1, (100, 3)) for c in (0, 5, 20)]), 1)
    points[250:] = points[250]
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, features array<double>")
    found = {r.id: r.neighbours for r in nearest_rows(table, 5, block).collect()}
    for k, p in enumerate(points):
        distance = np.sqrt(((points - p) ** 2).sum(axis=1))
        assert found[k] == sorted((i for i in range(300) if i != k), key=lambda i: (distance[i], i))[:5]


def test_few_rows(spark):
    table = lambda n: spark.createDataFrame([(k, [float(k)]) for k in range(n)], "id long, features array<double>")
    assert {r.id: r.neighbours for r in nearest_rows(table(3), 5).collect()} == {0: [1, 2], 1: [0, 2], 2: [1, 0]}
    assert nearest_rows(table(1), 5).count() == nearest_rows(table(0), 5).count() == 0
