"""Preparation, cross-validation, champion selection and scoring.

``prepare`` turns a training table (features and ``is_churned`` per
customer) into scaled, possibly oversampled train rows and scaled test rows.
Families and folds are independent Spark jobs, so they are submitted from a
small thread pool and run concurrently on the cluster; the prepared tables
are cached once and shared by every fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models import metrics, preparation as prep, scaling
from lapsekit.models.training import BOOSTED, FAMILIES, LABEL, FamilySettings, FittedFamily, fit_boosted, fit_family
from lapsekit.operators.features import FEATURES
from lapsekit.sources.workdir import written


#: Rows of one partition while models are fitted: every step of a fit costs time in each of them.
ROWS_PER_PARTITION = 200_000

#: Families by the time that a fit takes. Long fits start first, so that none is left to run alone at the end.
LONGEST_FIRST = ("gradient_boosting_balanced", "gradient_boosting", "random_forest", "svm", "logistic_regression")


@dataclass
class Prepared:
    features: list[str]
    scaler: dict[str, tuple[float, float]]
    split: DataFrame        # customer_id, is_churned, split
    train: DataFrame        # customer_id, is_churned, synthetic, features array, weight
    test: DataFrame         # customer_id, is_churned, features array


def _vector(features: list[str]):
    return F.array(*[F.col(f).cast("double") for f in features]).alias("features")


def prepare(
    table: DataFrame, features: list[str] = FEATURES, seed: int = prep.SEED, fit_rows: int | None = prep.FIT_ROWS
) -> Prepared:
    """Split, standardize on train rows, oversample train rows, add weights.

    At most ``fit_rows`` train rows are kept for fitting, or all of them if it is None.
    """
    counts = table.groupBy(LABEL).count().collect()
    if not counts:
        raise ValueError("training table is empty")
    if len(counts) < 2:
        raise ValueError("churn label has a single class; a classifier cannot be trained")
    split = prep.stratified_split(table, seed=seed).cache()
    stats = scaling.scaler_values(scaling.fit_scaler(split.where("split = 'train'"), features), features)
    scaled = scaling.apply_scaler(split, stats, features).select("customer_id", LABEL, "split", _vector(features))
    fitted = scaled.where("split = 'train'").drop("split")
    fitted = (fitted if fit_rows is None else prep.fit_sample(fitted, fit_rows, seed)).cache()
    train = prep.smote(fitted, seed=seed)
    train = prep.with_class_weight(train).cache()
    test = scaled.where("split = 'test'").drop("split").cache()
    return Prepared(list(features), stats, split.select("customer_id", LABEL, "split"), train, test)


def _pool(n: int) -> ThreadPoolExecutor:
    return ThreadPoolExecutor(max_workers=max(1, min(n, 12)))


def fit_all(prepared: Prepared, settings: FamilySettings = FamilySettings(), families=FAMILIES) -> dict[str, FittedFamily]:
    with _pool(len(families)) as pool:
        futures = {f: pool.submit(fit_family, f, prepared.train, prepared.features, settings) for f in families}
        return {f: fut.result() for f, fut in futures.items()}


def _fold_weight(counts: dict[tuple[int, int], int], k: int, balanced: bool) -> Column:
    """Weight of each row in the fit that leaves fold ``k`` out; ``counts`` holds the rows by fold and class."""
    rows = {label: sum(n for (fold, of), n in counts.items() if fold != k and of == label) for _, label in counts}
    of_class = F.lit(1.0)
    if balanced:
        of_class = F.element_at(F.create_map(*[F.lit(x) for c, n in rows.items() for x in (c, sum(rows.values()) / (2.0 * max(n, 1)))]), F.col(LABEL))
    return F.when(F.col("fold") != k, of_class).otherwise(0.0)


def cross_validate(
    prepared: Prepared,
    settings: FamilySettings = FamilySettings(),
    families=FAMILIES,
    folds: int = prep.FOLDS,
    seed: int = prep.SEED,
    store: str | None = None,
) -> DataFrame:
    """Mean and population deviation of positive-class F1 over stratified folds.

    Rows are the prepared (scaled, oversampled) train rows, so synthetic rows
    reach validation folds and scores are optimistic.
    """
    rows = prepared.train.drop("weight")
    parts = -(-rows.count() // ROWS_PER_PARTITION) or 1
    folded = prep.assign_folds(rows, F.col("row_key"), folds, seed).repartition(parts).cache()

    spark = prepared.train.sparkSession

    def place(family: str, k: int) -> str | None:
        return f"{store}/{family}_{k}" if store else None

    def scored(model: FittedFamily, k: int) -> float:
        held = folded.where(F.col("fold") == k).drop("fold")
        f1 = float(metrics.classification_metrics(model.score(held)).first()["f1_score"])
        if store:
            spark.createDataFrame([(f1,)], "f1 double").write.mode("overwrite").parquet(place(model.name, k))
        return f1

    def one(family: str, k: int) -> float:
        fit_rows = prep.with_class_weight(folded.where(F.col("fold") != k).drop("fold"))
        return scored(fit_family(family, fit_rows, prepared.features, settings), k)

    pairs = [(f, k) for f in sorted(families, key=LONGEST_FIRST.index) for k in range(folds)]
    scores = {(f, k): float(spark.read.parquet(place(f, k)).first()["f1"]) for f, k in pairs if store and written(spark, place(f, k))}
    missing = [p for p in pairs if p not in scores]
    boosted = [p for p in missing if p[0] in BOOSTED]
    with _pool(len(missing)) as pool:
        futures = {(f, k): pool.submit(one, f, k) for f, k in missing if f not in BOOSTED}
        if boosted:
            # Boosted trees of all folds grow together, over the same rows.
            counts = {(r["fold"], r[LABEL]): r["count"] for r in folded.groupBy("fold", LABEL).count().collect()}
            fits = [(f, _fold_weight(counts, k, f.endswith("balanced"))) for f, k in boosted]
            models = fit_boosted(folded, prepared.features, fits, settings)
            futures |= {(f, k): pool.submit(scored, model, k) for (f, k), model in zip(boosted, models)}
        scores |= {key_: fut.result() for key_, fut in futures.items()}
    rows_out = []
    for f in families:
        s = [scores[(f, k)] for k in range(folds)]
        mean = sum(s) / folds
        std = (sum((x - mean) ** 2 for x in s) / folds) ** 0.5
        rows_out.append((f, mean, std, folds))
    folded.unpersist()
    return spark.createDataFrame(rows_out, "model_name string, cv_mean double, cv_std double, folds int")


def family_predictions(prepared: Prepared, table: DataFrame, model: FittedFamily, stats=None) -> DataFrame:
    """Probabilities for every customer of the training table, with split."""
    scaled = scaling.apply_scaler(table, stats or prepared.scaler, prepared.features).select(
        "customer_id", LABEL, _vector(prepared.features)
    )
    scored = model.score(scaled).join(prepared.split.select("customer_id", "split"), "customer_id")
    return scored.select(
        "customer_id", F.lit(model.name).alias("model_name"), LABEL, "split", "probability",
        F.col("prediction").cast("int").alias("prediction"),
    )


def leaderboard(prepared: Prepared, models: dict[str, FittedFamily], cv: DataFrame) -> DataFrame:
    """Test metrics, CV scores, weighted selection score and the champion flag."""
    spark = prepared.test.sparkSession
    rows = []
    for name, model in models.items():
        pred = model.score(prepared.test)
        m = metrics.classification_metrics(pred).first()
        auc = metrics.roc_auc(pred).first()["roc_auc"]
        rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1_score"], float(auc), m["tn"], m["fp"], m["fn"], m["tp"]))
    board = spark.createDataFrame(
        rows,
        "model_name string, accuracy double, precision double, recall double, f1_score double, roc_auc double, "
        "tn long, fp long, fn long, tp long",
    ).join(cv.select("model_name", "cv_mean", "cv_std"), "model_name")
    score = (
        F.lit(0.4) * F.col("f1_score") + F.lit(0.3) * F.col("recall") + F.lit(0.2) * F.col("roc_auc")
        + F.lit(0.1) * (F.lit(1.0) - F.least(F.col("cv_std"), F.lit(0.1)))
    )
    order = F.create_map(*[x for i, f in enumerate(FAMILIES) for x in (F.lit(f), F.lit(i))])
    board = board.withColumn("selection_score", score).withColumn("_order", F.element_at(order, F.col("model_name")))
    best = board.orderBy(F.desc("selection_score"), "_order").select("model_name").first()[0]
    return board.withColumn("is_champion", F.col("model_name") == best).drop("_order").select(
        "model_name", "accuracy", "precision", "recall", "f1_score", "roc_auc", "cv_mean", "cv_std",
        "tn", "fp", "fn", "tp", "selection_score", "is_champion",
    )


def feature_importance(model: FittedFamily, spark: SparkSession) -> DataFrame:
    """Shares of raw importance per feature, ranked (ties by input position)."""
    raw = model.importances()
    total = sum(raw)
    shares = [v / total if total > 0 else 1.0 / len(raw) for v in raw]
    order = sorted(range(len(shares)), key=lambda i: (-shares[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(model.features[i], float(shares[i]), rank[i]) for i in range(len(shares))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def score_customers(
    model: FittedFamily, features: DataFrame, stats: dict[str, tuple[float, float]], keys: tuple[str, ...] = ("customer_id",)
) -> DataFrame:
    """Champion probability and class for every row of a feature matrix; missing features count as 0."""
    known = features.na.fill(0, model.features)
    scaled = scaling.apply_scaler(known, stats, model.features).select(*keys, _vector(model.features))
    out = model.score(scaled)
    return out.select(
        *keys, F.col("probability").alias("churn_probability"),
        F.col("prediction").cast("int").alias("is_churned_predicted"), F.lit(model.name).alias("model_name"),
    )
