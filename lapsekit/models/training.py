"""Model families, fitting, scoring and persistence.

Features are standardized columns in model input order; they are assembled
into a vector once, and every family is an MLlib model on that vector:

* ``logistic_regression``: L2 logistic regression, balanced class weights;
* ``random_forest``: 200 trees, depth 15, square-root feature sampling;
* ``svm``: a Gaussian-kernel support vector machine approximated with random
  Fourier features (Rahimi and Recht, 2007) feeding ``LinearSVC``, with
  probabilities from Platt scaling of its margins;
* ``gradient_boosting``: 200 rounds of depth-6 boosted trees, unweighted;
* ``gradient_boosting_balanced``: 200 rounds of depth-10 trees, weighted.

Fitted families are saved with MLlib's own writers plus a small JSON file
(family name, feature order, Fourier parameters), so they can be reloaded
in another session to score new data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models.boosting import fit_boosted_trees

FAMILIES = ("logistic_regression", "random_forest", "svm", "gradient_boosting", "gradient_boosting_balanced")
BOOSTED = ("gradient_boosting", "gradient_boosting_balanced")
LABEL = "is_churned"


@dataclass(frozen=True)
class FamilySettings:
    """Hyper-parameters of the five families."""

    logistic_iterations: int = 1000
    forest_trees: int = 200
    forest_depth: int = 15
    forest_min_split: int = 5
    boosting_rounds: int = 200
    boosting_depth: int = 6
    balanced_boosting_depth: int = 10
    learning_rate: float = 0.1
    fourier_components: int = 200
    svm_iterations: int = 100
    max_bins: int = 64
    seed: int = 42
    checkpoint_interval: int = 10


@dataclass
class FittedFamily:
    """One fitted family: MLlib models plus what is needed to apply them."""

    name: str
    features: list[str]
    models: dict = field(default_factory=dict)
    fourier: dict | None = None

    def _vectors(self, df: DataFrame) -> DataFrame:
        if "features" in df.columns and dict(df.dtypes)["features"] == "array<double>":
            return df.withColumn("features", array_to_vector("features"))
        return VectorAssembler(inputCols=self.features, outputCol="features").transform(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Adds ``probability`` (positive class) and ``prediction`` (0/1)."""
        data = self._vectors(df)
        keep = [c for c in df.columns if c != "features"]
        if self.name == "svm":
            data = fourier_features(data, self.fourier)
            margin = self.models["svc"].transform(data).withColumn("margin", vector_to_array("rawPrediction")[1])
            margin = VectorAssembler(inputCols=["margin"], outputCol="calibration").transform(margin.select(*keep, "margin"))
            out = self.models["platt"].transform(margin)
        else:
            out = self.models["model"].transform(data)
        prob = vector_to_array("probability")[1]
        return out.select(
            *keep, prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction")
        )

    def importances(self) -> list[float]:
        """Raw importance per feature: trees, absolute coefficients, or equal."""
        if self.name in ("random_forest", "gradient_boosting", "gradient_boosting_balanced"):
            return [float(v) for v in self.models["model"].featureImportances.toArray()]
        if self.name == "logistic_regression":
            return [abs(float(v)) for v in self.models["model"].coefficients.toArray()]
        return [1.0] * len(self.features)

    def save(self, path: str) -> None:
        for key, model in self.models.items():
            model.write().overwrite().save(f"{path}/{key}")
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        meta = json.dumps({"name": self.name, "features": self.features, "fourier": self.fourier, "models": list(self.models)})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedFamily":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        loaders = {
            "logistic_regression": {"model": LogisticRegressionModel},
            "random_forest": {"model": RandomForestClassificationModel},
            "gradient_boosting": {"model": GBTClassificationModel},
            "gradient_boosting_balanced": {"model": GBTClassificationModel},
            "svm": {"svc": LinearSVCModel, "platt": LogisticRegressionModel},
        }[meta["name"]]
        models = {k: cls.load(f"{path}/{k}") for k, cls in loaders.items()}
        return FittedFamily(meta["name"], meta["features"], models, meta["fourier"])


def fourier_parameters(dim: int, gamma: float, components: int, seed: int) -> dict:
    """Random Fourier frequencies ``W ~ N(0, 2 gamma)`` and phases ``b ~ U(0, 2 pi)``."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, dim))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return {"w": w.tolist(), "b": b.tolist()}


def fourier_features(df: DataFrame, params: dict) -> DataFrame:
    """Replaces ``features`` by ``sqrt(2/D) cos(W x + b)``.

    The projection is a dense matrix product, which Spark SQL has no
    operator for; it runs as a vectorised Pandas UDF on Arrow batches.
    """
    w = np.asarray(params["w"], dtype=float)
    b = np.asarray(params["b"], dtype=float)
    scale = float(np.sqrt(2.0 / len(b)))

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.vstack(x.to_numpy()).astype(float)
        z = scale * np.cos(m @ w.T + b)
        return pd.Series(list(z))

    return df.withColumn("features", array_to_vector(project(vector_to_array("features"))))


def fit_boosted(
    train: DataFrame, features: list[str], fits: list[tuple[str, Column]], settings: FamilySettings = FamilySettings()
) -> list[FittedFamily]:
    """Fits several boosted families together, each with a weight of its own for every row, 0 for rows it must not see."""
    s = settings
    rows = FittedFamily("", list(features))._vectors(train).select(
        vector_to_array("features").alias("features"), F.col(LABEL).cast("double").alias("label"),
        F.array(*[weight.cast("double") for _, weight in fits]).alias("weights"),
    )
    depths = [s.balanced_boosting_depth if name.endswith("balanced") else s.boosting_depth for name, _ in fits]
    models = fit_boosted_trees(rows, len(features), depths, s.boosting_rounds, s.learning_rate, s.max_bins, s.checkpoint_interval)
    return [FittedFamily(name, list(features), {"model": model}) for (name, _), model in zip(fits, models)]


def fit_family(name: str, train: DataFrame, features: list[str], settings: FamilySettings = FamilySettings()) -> FittedFamily:
    """Fits one family on ``train`` (scaled features, label, ``weight``)."""
    fam = FittedFamily(name, list(features))
    data = fam._vectors(train)
    label = F.col(LABEL).cast("double")
    data = data.withColumn("label", label)
    s = settings
    if name == "logistic_regression":
        total = data.select(F.sum("weight")).first()[0] or 1.0
        est = LogisticRegression(
            maxIter=s.logistic_iterations, regParam=1.0 / total, elasticNetParam=0.0,
            standardization=False, weightCol="weight", labelCol="label",
        )
        fam.models["model"] = est.fit(data)
    elif name == "random_forest":
        est = RandomForestClassifier(
            numTrees=s.forest_trees, maxDepth=s.forest_depth, minInstancesPerNode=-(-s.forest_min_split // 2),
            featureSubsetStrategy="sqrt", weightCol="weight", labelCol="label", seed=s.seed, maxBins=s.max_bins,
        )
        fam.models["model"] = est.fit(data)
    elif name in BOOSTED:
        weight = F.col("weight") if name.endswith("balanced") else F.lit(1.0)
        return fit_boosted(train, features, [(name, weight)], s)[0]
    elif name == "svm":
        arr = vector_to_array("features")
        dim = len(features)
        stats = data.select(F.posexplode(arr).alias("j", "v")).agg(F.var_pop("v")).first()[0] or 1.0
        gamma = 1.0 / (dim * stats) if stats > 0 else 1.0 / dim
        fam.fourier = fourier_parameters(dim, gamma, s.fourier_components, s.seed)
        mapped = fourier_features(data, fam.fourier).select("features", "label", "weight").cache()
        total = data.select(F.sum("weight")).first()[0] or 1.0
        svc = LinearSVC(maxIter=s.svm_iterations, regParam=1.0 / total, weightCol="weight", labelCol="label", standardization=False)
        fam.models["svc"] = svc.fit(mapped)
        margins = fam.models["svc"].transform(mapped).withColumn("margin", vector_to_array("rawPrediction")[1])
        margins = VectorAssembler(inputCols=["margin"], outputCol="calibration").transform(margins.select("label", "margin", "weight"))
        platt = LogisticRegression(featuresCol="calibration", labelCol="label", maxIter=100, regParam=0.0)
        fam.models["platt"] = platt.fit(margins)
        mapped.unpersist()
    else:
        raise ValueError(f"unknown model family {name}")
    return fam
