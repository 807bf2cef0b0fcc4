"""Boosted trees against MLlib's own, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from lapsekit.models import boosting


@pytest.mark.parametrize("rows_per_node", [50_000, 300])
def test_boosted_trees_equal_those_of_mllib_in_few_jobs(spark, monkeypatch, rows_per_node):
    monkeypatch.setattr(boosting, "ROWS_PER_NODE", rows_per_node)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 250)
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, (1_200, 3)).astype(float)
    y = x[:, 0] + x[:, 1] / 2 + rng.normal(0, 4, 1_200) > 14
    # The second fit doesn't see every third row.
    data = [(r.tolist(), float(l), [0.7 if l else 1.9, float(i % 3 > 0)]) for i, (r, l) in enumerate(zip(x, y))]
    rows = spark.createDataFrame(data, "features array<double>, label double, weights array<double>").cache()
    vectors = rows.withColumn("features", array_to_vector("features"))

    spark.sparkContext.setJobGroup(f"boosting {rows_per_node}", "two fits")
    found = boosting.fit_boosted_trees(rows, 3, [3, 2], 12, 0.1, 64)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting {rows_per_node}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 12 * 4 + 30  # a job for each level of each fit would make more than 84

    scores = lambda model: [r[0] for r in model.transform(vectors).select(vector_to_array("probability")[1]).collect()]
    for i, depth in enumerate([3, 2]):
        seen = vectors.withColumn("weight", F.col("weights")[i]).where("weight > 0")
        expected = GBTClassifier(maxIter=12, maxDepth=depth, maxBins=64, weightCol="weight").fit(seen)
        assert np.allclose(scores(found[i]), scores(expected), atol=1e-12)
        assert np.allclose(found[i].featureImportances.toArray(), expected.featureImportances.toArray())


def test_small_fits_take_no_more_jobs_for_more_rounds(spark):
    data = [([float(i % 7), float(i % 11)], float(i % 7 > i % 11), [1.0, float(i % 5 > 0)]) for i in range(400)]
    rows = spark.createDataFrame(data, "features array<double>, label double, weights array<double>").cache()

    def jobs(rounds: int) -> int:
        spark.sparkContext.setJobGroup(f"{rounds} rounds", "two fits")
        models = boosting.fit_boosted_trees(rows, 2, [3, 2], rounds, 0.1, 64)
        assert [m.getNumTrees for m in models] == [rounds, rounds]
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{rounds} rounds"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found

    assert jobs(30) < jobs(3) + 5


def test_bins_of_summaries_hold_like_numbers_of_rows(monkeypatch):
    monkeypatch.setattr(boosting, "SUMMARY", 2_000)
    limits = lambda *parts: boosting.bin_limits([boosting.value_weights(p, np.ones(len(p))) for p in parts], 64)
    values = np.random.default_rng(3).lognormal(size=50_000)
    sizes = np.bincount(np.searchsorted(limits(*np.split(values, 2)), values))
    assert len(sizes) == 64 and sizes.min() > 700 and sizes.max() < 860
    assert limits(np.array([1.0, 3.0, 3.0, 4.0])).tolist() == [2.0, 3.5]
    assert len(limits(np.ones(5))) == 0


def test_bins_of_continuous_features_equal_those_of_mllib(spark):
    rng = np.random.default_rng(4)
    x = np.stack([rng.exponential(40, 3_000).round(), rng.normal(size=3_000)], axis=1)
    y = (x[:, 0] > 60) ^ (rng.random(3_000) < 0.1)
    data = [(r.tolist(), float(l), [1.7 if l else 0.8]) for r, l in zip(x, y)]
    rows = spark.createDataFrame(data, "features array<double>, label double, weights array<double>")
    vectors = rows.select(array_to_vector("features").alias("features"), "label", F.col("weights")[0].alias("weight")).cache()
    models = boosting.fit_boosted_trees(rows, 2, [3], 3, 0.1, 64)[0], GBTClassifier(maxIter=3, maxDepth=3, maxBins=64, weightCol="weight").fit(vectors)
    found, expected = ([r[0] for r in m.transform(vectors).select(vector_to_array("probability")[1]).collect()] for m in models)
    assert np.allclose(found, expected, atol=1e-12)
