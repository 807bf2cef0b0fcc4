"""Training, champion, scoring and whole runs, with small models on made-up purchases."""

import datetime
import random
import threading
import uuid

import pytest

from lapsekit.models import selection
from lapsekit.models.training import FamilySettings
from lapsekit.operators import features as fx
from lapsekit.operators.cleaning import ColumnMapping, clean_transactions
from lapsekit.plans import  modeling, scoring

SMALL = FamilySettings(
    logistic_iterations=20, forest_trees=5, forest_depth=3, boosting_rounds=2, boosting_depth=2, balanced_boosting_depth=2,
    fourier_components=10, svm_iterations=5,
)
SCHEMA = "buyer string, at timestamp_ntz, paid double, item string"
MAPPING = ColumnMapping("buyer", "at", "paid", "item")


@pytest.fixture(scope="module")
def purchases(spark):
    """Regular customers, and others that stop buying at some time."""
    draw = random.Random(6)
    start = datetime.datetime(2025, 1, 1)
    rows = []
    for k in range(90):
        until = 360 if k % 3 else draw.randrange(60, 300)
        day = draw.randrange(30)
        while day < until:
            rows.append((f"c{k:02d}", start + datetime.timedelta(days=day, hours=draw.randrange(24)), float(draw.randrange(5, 90)), draw.choice("xyz")))
            day += draw.randrange(5, 40)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_folds_are_fitted_while_the_final_models_are(spark, monkeypatch):
    folds_began = threading.Event()

    class Run(modeling.TrainedRun):
        def prepared(self):
            return None

        def models(self):
            return folds_began.wait(20)

        def cross_validation(self):
            folds_began.set()

    monkeypatch.setattr(selection, "leaderboard", lambda prepared, models, cv: spark.createDataFrame([(models,)], "together boolean"))
    assert Run(spark, f"together-{uuid.uuid4().hex}").leaderboard().first().together


def test_predictions_reuse_the_stored_features(spark, purchases, monkeypatch):
    built = []

    def table(*_):
        built.append(1)
        tx = clean_transactions(purchases, MAPPING)
        return fx.training_table(fx.feature_matrix(tx), fx.churn_labels(tx, 60))

    run = modeling.TrainedRun(spark, f"reused-{uuid.uuid4().hex}", table, settings=SMALL)
    monkeypatch.setattr(modeling, "training_table", table)
    monkeypatch.setattr(modeling, "trained_run", lambda *_: run)
    rows = modeling.train_logistic(spark, "unused").collect()
    assert len(rows) == 90 and {r.split for r in rows} == {"train", "test"} and len(built) == 1
