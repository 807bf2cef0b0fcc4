"""Model jobs over the ``purchases`` table: split, scale, oversample, train,
validate, select a champion, score, explain and persist.

Training all five families with cross-validation is the expensive part, so
a trained run is stored under the shared checkpoint root by its run id, a
fingerprint of the input unless the caller names one. Later jobs over the same
input reuse the stored models, and other jobs find them by that id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models import preparation as prep, scaling, selection
from lapsekit.models.training import FAMILIES, FamilySettings, FittedFamily, fit_family
from lapsekit.operators import features as fx
from lapsekit.operators.features import FEATURES
from lapsekit.plans.customers import clean_purchases
from lapsekit.sources.tables import read_table
from lapsekit.sources.workdir import checkpoint_root, written

SETTINGS = FamilySettings()


def training_table(spark: SparkSession, folder: str, threshold: int = 60) -> DataFrame:
    tx = clean_purchases(spark, folder)
    return fx.training_table(fx.feature_matrix(tx), fx.churn_labels(tx, threshold))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """A fifth of the labelled customers held out, class shares kept."""
    return prep.stratified_split(training_table(spark, folder)).select("customer_id", "is_churned", "split")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and standardized value of every feature, fitted on all rows."""
    table = training_table(spark, folder).cache()
    return scaling.standardize_long(table, table, FEATURES)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weight per class over all labelled customers."""
    return prep.class_weights(training_table(spark, folder)).select("is_churned", "rows", "weight")


def smote(spark: SparkSession, folder: str) -> DataFrame:
    """All scaled train rows, with synthetic minority rows added when needed."""
    prepared = selection.prepare(training_table(spark, folder), fit_rows=None)
    return prepared.train.select("customer_id", "is_churned", "synthetic", "features")


def fingerprint(rows: DataFrame, *settings: object) -> str:
    """Id of a training run on these rows: equal rows and settings have the same one."""
    row = rows.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(2147483647)))).first()
    return hashlib.sha1("|".join(map(str, [*row, *settings])).encode()).hexdigest()[:16]


class TrainedRun:
    """A training run stored piece by piece under its run id.

    The prepared train and test rows, the scaler and the split are written
    once; each family's model and each (family, fold) score is written as
    soon as it is fitted. A later call, or a restarted job, loads what is
    there and fits only what is missing, so no fit is repeated and a lost
    job resumes where it stopped. Writing the prepared rows also cuts their
    lineage before the iterative fits.

    ``table`` gives the labelled customers when something has to be fitted;
    without it the run can only be read.
    """

    def __init__(
        self, spark: SparkSession, run_id: str, table: Callable[[], DataFrame] | None = None,
        features: list[str] = FEATURES, settings: FamilySettings = SETTINGS,
    ):
        self.spark, self.run_id, self._table, self._features, self.settings = spark, run_id, table, features, settings
        self.path = f"{checkpoint_root(spark)}/lapsekit/models/{quote(run_id, safe='')}"

    def _exists(self, sub: str) -> bool:
        return written(self.spark, f"{self.path}/{sub}")

    def prepared(self) -> selection.Prepared:
        if not self._exists("prepared_done"):
            table = self._table().select("customer_id", "is_churned", *self._features)
            table.write.mode("overwrite").parquet(f"{self.path}/customers")
            prepared = selection.prepare(self.spark.read.parquet(f"{self.path}/customers"), self._features)
            rows = prepared.train.count()
            parts = max(1, -(-rows // selection.ROWS_PER_PARTITION))
            prepared.train.repartition(parts).write.mode("overwrite").parquet(f"{self.path}/train")
            prepared.test.repartition(max(1, parts // 4)).write.mode("overwrite").parquet(f"{self.path}/test")
            prepared.split.write.mode("overwrite").parquet(f"{self.path}/split")
            rows_ = [(f, m, sd, i) for i, (f, (m, sd)) in enumerate(prepared.scaler.items())]
            self.spark.createDataFrame(rows_, "feature string, mean double, deviation double, position int").write.mode(
                "overwrite"
            ).parquet(f"{self.path}/scaler")
            self.spark.createDataFrame([(rows,)], "rows long").write.mode("overwrite").parquet(f"{self.path}/prepared_done")
        features, stats = self.scaler()
        read = self.spark.read.parquet
        return selection.Prepared(
            features, stats, read(f"{self.path}/split"), read(f"{self.path}/train").cache(),
            read(f"{self.path}/test").cache(),
        )

    def scaler(self) -> tuple[list[str], dict[str, tuple[float, float]]]:
        rows = sorted(self.spark.read.parquet(f"{self.path}/scaler").collect(), key=lambda r: r["position"])
        return [r["feature"] for r in rows], {r["feature"]: (r["mean"], r["deviation"]) for r in rows}

    def model(self, name: str) -> FittedFamily:
        if not self._exists(f"models/{name}/done"):
            prepared = self.prepared()
            fitted = fit_family(name, prepared.train, prepared.features, self.settings)
            # Scores of the model as fitted, which a reloaded one has to repeat.
            scores = selection.score_customers(fitted, self.spark.read.parquet(f"{self.path}/customers"), prepared.scaler)
            scores.write.mode("overwrite").parquet(f"{self.path}/first_scores/{name}")
            fitted.save(f"{self.path}/models/{name}")
            self.spark.createDataFrame([(name,)], "name string").write.mode("overwrite").parquet(f"{self.path}/models/{name}/done")
        return FittedFamily.load(self.spark, f"{self.path}/models/{name}")

    def models(self) -> dict[str, FittedFamily]:
        with selection._pool(len(FAMILIES)) as pool:
            futures = {f: pool.submit(self.model, f) for f in FAMILIES}
            return {f: fut.result() for f, fut in futures.items()}

    def cross_validation(self) -> DataFrame:
        if not self._exists("cv"):
            prepared = self.prepared()
            cv = selection.cross_validate(prepared, self.settings, store=f"{self.path}/folds")
            cv.write.mode("overwrite").parquet(f"{self.path}/cv")
        return self.spark.read.parquet(f"{self.path}/cv")

    def leaderboard(self) -> DataFrame:
        if not self._exists("leaderboard"):
            prepared = self.prepared()
            # A fit keeps few cores busy, so the final models and those of the folds are fitted at the same time.
            with selection._pool(1) as pool:
                cv = pool.submit(self.cross_validation)
                models = self.models()
            board = selection.leaderboard(prepared, models, cv.result())
            board.write.mode("overwrite").parquet(f"{self.path}/leaderboard")
        return self.spark.read.parquet(f"{self.path}/leaderboard")

    def champion(self) -> str:
        return self.leaderboard().where("is_champion").select("model_name").first()[0]

    def score(self, customers: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
        """Churn probability and class of other customers by the champion, scaled with the run's own statistics."""
        return selection.score_customers(self.model(self.champion()), customers, self.scaler()[1], keys)

    def first_scores(self, name: str) -> DataFrame:
        """Scores of the run's customers from a family's model before it was saved."""
        return self.spark.read.parquet(f"{self.path}/first_scores/{name}")

    def customers(self) -> DataFrame:
        """The run's labelled customers with the features that its models see."""
        self.prepared()
        return self.spark.read.parquet(f"{self.path}/customers")

    def split(self) -> DataFrame:
        self.prepared()
        return self.spark.read.parquet(f"{self.path}/split")


def trained_run(spark: SparkSession, folder: str, threshold: int = 60) -> TrainedRun:
    """The training run for this input and threshold."""
    run_id = fingerprint(read_table(spark, folder, "purchases"), threshold, SETTINGS)
    return TrainedRun(spark, run_id, lambda: training_table(spark, folder, threshold))


def stored_run(spark: SparkSession, run_id: str) -> TrainedRun:
    """A finished training run by its id; nothing is fitted any more."""
    run = TrainedRun(spark, run_id)
    if not written(spark, f"{run.path}/leaderboard"):
        raise LookupError(f"no finished training run '{run_id}'")
    return run


def _train_one(spark: SparkSession, folder: str, family: str) -> DataFrame:
    run = trained_run(spark, folder)
    prepared = run.prepared()
    model = run.model(family)
    return selection.family_predictions(prepared, run.customers(), model)


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced L2 logistic regression; predictions for every customer."""
    return _train_one(spark, folder, "logistic_regression")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced random forest; predictions for every customer."""
    return _train_one(spark, folder, "random_forest")


def train_rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel SVM with calibrated probabilities; predictions for every customer."""
    return _train_one(spark, folder, "svm")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted gradient-boosted trees; predictions for every customer."""
    return _train_one(spark, folder, "gradient_boosting")


def train_boosted_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced, deeper gradient-boosted trees; predictions for every customer."""
    return _train_one(spark, folder, "gradient_boosting_balanced")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold stratified F1 of every family on the prepared train rows."""
    return trained_run(spark, folder).cross_validation()


def select_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the five families with the champion marked (stored)."""
    return trained_run(spark, folder).leaderboard()


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Champion probability and class for every customer."""
    run = trained_run(spark, folder)
    return run.score(fx.feature_matrix(clean_purchases(spark, folder)))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance shares and ranks of the champion's features."""
    run = trained_run(spark, folder)
    return selection.feature_importance(run.model(run.champion()), spark)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the champion as it was fitted and after reading it back.

    The first ones were written when the model was fitted, before it was saved.
    """
    run = trained_run(spark, folder)
    name = run.champion()
    again = run.score(fx.feature_matrix(clean_purchases(spark, folder)))
    again = again.select("customer_id", F.col("churn_probability").alias("reloaded_probability"))
    return run.first_scores(name).join(again, "customer_id").select(
        "customer_id", "model_name", "churn_probability", "reloaded_probability"
    )


SHAP_ROWS_PER_TASK = 2_000


def tree_shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact TreeSHAP attributions of the champion tree model for every customer.

    The champion is used when it is a forest or boosted model, otherwise the
    best-scoring tree family of the leaderboard. Forest values explain the
    churn probability, boosted values the margin; each customer's values plus
    the base value equal the model output. Customers are spread over tasks
    in batches of a bounded size, so the work grows with the customer count.
    """
    from lapsekit.reports import shapley

    run = trained_run(spark, folder)
    board = run.leaderboard()
    champion = run.champion()
    if champion not in shapley.TREE_FAMILIES:
        champion = (
            board.where(F.col("model_name").isin(*shapley.TREE_FAMILIES))
            .orderBy(F.desc("selection_score"), "model_name")
            .select("model_name")
            .first()[0]
        )
    features, stats = run.scaler()
    run.model(champion)
    matrix = fx.feature_matrix(clean_purchases(spark, folder))
    scaled = scaling.apply_scaler(matrix, stats, features).select("customer_id", *features)
    rows = scaled.count()
    parts = max(spark.sparkContext.defaultParallelism, -(-rows // SHAP_ROWS_PER_TASK))
    scaled = scaled.repartition(parts, "customer_id")
    out = shapley.explain(spark, scaled, f"{run.path}/models/{champion}/model", champion == "random_forest", features)
    return out.withColumn("model_name", F.lit(champion))


def kernel_shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel SHAP of the champion's churn probability for every customer.

    The background is an exact seeded sample of 50 scaled customers. The
    champion's parameters are turned into a NumPy scorer (tree arrays,
    coefficients, Fourier map), so each task scores its customers' coalition
    rows locally; values plus the base value equal the champion's probability.
    """
    from lapsekit.operators.cleaning import sample_rows
    from lapsekit.reports import kernel_shap

    run = trained_run(spark, folder)
    champion = run.champion()
    features, stats = run.scaler()
    family = run.model(champion)
    if champion in ("random_forest", "gradient_boosting", "gradient_boosting_balanced"):
        params = kernel_shap.tree_arrays(spark, f"{run.path}/models/{champion}/model", champion == "random_forest")
    else:
        params = kernel_shap.model_function(spark, family, features)
    matrix = fx.feature_matrix(clean_purchases(spark, folder))
    scaled = scaling.apply_scaler(matrix, stats, features).select("customer_id", *features)
    background = sample_rows(scaled, kernel_shap.BACKGROUND_ROWS, seed=42).select(*features).toPandas().to_numpy(dtype=float)
    rows = scaled.count()
    parts = max(spark.sparkContext.defaultParallelism, -(-rows // SHAP_ROWS_PER_TASK))
    out = kernel_shap.explain(spark, scaled.repartition(parts, "customer_id"), background, params, features)
    return out.withColumn("model_name", F.lit(champion))
