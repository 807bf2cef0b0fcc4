"""Split, folds, SMOTE, weights and model invariants on made-up customers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsekit.models import preparation as prep, selection
from lapsekit.models.training import FAMILIES, FamilySettings, FittedFamily, fit_family

FEATURES = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(11)
    n = 240
    y = (rng.random(n) < 0.15).astype(int)
    x = rng.normal(0, 1, (n, 3)) + y[:, None] * 1.5
    pdf = pd.DataFrame({"customer_id": [f"c{i:04d}" for i in range(n)], "f1": x[:, 0], "f2": x[:, 1], "f3": x[:, 2], "is_churned": y})
    return spark.createDataFrame(pdf).repartition(4)


def test_split_is_exact_stratified_and_partition_free(spark, table):
    split = prep.stratified_split(table).toPandas()
    n = len(split)
    test = split[split["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for label in (0, 1):
        share = (split["is_churned"] == label).mean()
        assert abs((test["is_churned"] == label).sum() - math.ceil(0.2 * n) * share) <= 1
    again = prep.stratified_split(table.repartition(9)).toPandas()
    assert set(test["customer_id"]) == set(again[again["split"] == "test"]["customer_id"])


def test_folds_balanced_within_class(table):
    folds = prep.assign_folds(table, F.col("customer_id")).toPandas()
    for _, grp in folds.groupby("is_churned"):
        sizes = grp["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5


def test_class_weights_balance(table):
    w = {r["is_churned"]: r for r in prep.class_weights(table).collect()}
    n = w[0]["rows"] + w[1]["rows"]
    for label in (0, 1):
        assert w[label]["weight"] == pytest.approx(n / (2 * w[label]["rows"]))


def test_smote_balances_with_points_between_neighbours(spark, table):
    rows = table.select("customer_id", "is_churned", F.array(*FEATURES).alias("features"))
    out = prep.smote(rows).toPandas()
    counts = out.groupby("is_churned").size()
    assert counts[0] == counts[1]
    minority = np.vstack(out[(~out["synthetic"]) & (out["is_churned"] == 1)]["features"].to_numpy())
    synth = np.vstack(out[out["synthetic"]]["features"].to_numpy())
    assert out[out["synthetic"]]["customer_id"].isna().all()
    lo, hi = minority.min(axis=0), minority.max(axis=0)
    assert (synth >= lo - 1e-9).all() and (synth <= hi + 1e-9).all()


def test_smote_skipped_when_balanced(spark):
    rows = spark.createDataFrame(
        [(f"c{i}", i % 2, [float(i), 1.0]) for i in range(20)], "customer_id string, is_churned int, features array<double>"
    )
    assert prep.smote(rows).where("synthetic").count() == 0


def test_single_class_is_refused(spark, table):
    with pytest.raises(ValueError, match="single class"):
        selection.prepare(table.where("is_churned = 0"), FEATURES)


@pytest.fixture(scope="module")
def prepared(spark, table, tmp_path_factory):
    """Prepared rows, read from files so that fits start from a short plan."""
    found, path = selection.prepare(table, FEATURES), tmp_path_factory.mktemp("prepared")
    for name in ("train", "test"):
        getattr(found, name).coalesce(1).write.parquet(f"{path}/{name}")
        setattr(found, name, spark.read.parquet(f"{path}/{name}").cache())
    return found


@pytest.mark.parametrize("family", FAMILIES)
def test_family_probabilities_and_roundtrip(spark, prepared, family, tmp_path):
    small = FamilySettings(
        forest_trees=10, forest_depth=4, fourier_components=20, svm_iterations=20, boosting_rounds=5, boosting_depth=2, balanced_boosting_depth=3
    )
    model = fit_family(family, prepared.train, FEATURES, small)
    scored = model.score(prepared.test).toPandas()
    assert scored["probability"].between(0, 1).all()
    # The positives were moved by 1.5 deviations in every feature.
    means = scored.groupby("is_churned")["probability"].mean()
    assert means[1] > means[0] + 0.2
    path = f"file://{tmp_path}/m"
    model.save(path)
    again = FittedFamily.load(spark, path).score(prepared.test).toPandas()
    assert np.allclose(scored.sort_values("customer_id")["probability"], again.sort_values("customer_id")["probability"])
    imp = selection.feature_importance(model, spark).toPandas()
    assert imp["importance"].sum() == pytest.approx(1.0) and sorted(imp["rank"]) == [1, 2, 3]
