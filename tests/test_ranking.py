"""Bucketed exact ranks and quantiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from lapsekit.operators.ranking import exact_quantiles, order_bucket, with_average_rank


def test_average_rank_matches_pandas(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(-50, 50, 400).astype(float), [0.0] * 50, rng.normal(0, 1e6, 50)])
    pdf = pd.DataFrame({"id": range(len(values)), "v": values})
    df = spark.createDataFrame(pdf).repartition(7)
    got = with_average_rank(df, "v").toPandas().sort_values("id")
    expected = pdf["v"].rank(method="average").to_numpy()
    assert np.allclose(got["avg_rank"].to_numpy(), expected)
    assert (got["n"] == len(values)).all()


def test_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.lognormal(3, 1.5, 1000), 2)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    qs = [0.0, 0.1, 0.25, 0.5, 0.8, 0.95, 1.0]
    got = exact_quantiles(df, "v", qs, [f"q{i}" for i in range(len(qs))]).first()
    for i, q in enumerate(qs):
        assert got[f"q{i}"] == np.quantile(values, q, method="linear")


def test_quantiles_per_scope(spark):
    pdf = pd.DataFrame({"g": [1] * 4 + [2] * 3, "v": [1.0, 2.0, 3.0, 4.0, 10.0, 10.0, 30.0]})
    got = {r["g"]: r["m"] for r in exact_quantiles(spark.createDataFrame(pdf), "v", [0.5], ["m"], ["g"]).collect()}
    assert got == {1: 2.5, 2: 10.0}


def test_order_bucket_expression_monotone(spark):
    values = [-1e300, -5.5, -1e-300, 0.0, 1e-300, 0.3, 1.0, 2.0, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ks = [r[0] for r in df.orderBy("v").select(order_bucket(df["v"])).collect()]
    assert ks == sorted(ks)
