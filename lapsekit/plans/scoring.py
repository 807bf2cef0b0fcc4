"""Scoring with the models of an earlier run: new customers, and known ones after new purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.models.training import FamilySettings
from lapsekit.operators import cleaning, features as fx
from lapsekit.plans.churn_run import run_root
from lapsekit.plans.modeling import SETTINGS, TrainedRun, fingerprint, stored_run, trained_run
from lapsekit.plans.uploads import upload_customer_features
from lapsekit.reports.tiers import TIERS, with_risk_tier
from lapsekit.sources.runstore import read_run, write_run
from lapsekit.sources.tables import read_table

DEFAULT_THRESHOLD = 60
#: Days before the latest purchase after which rows count as newly loaded.
NEW_DAYS = 30


def score_uploaded_customers(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """Scores the customers of every uploaded file with the champion of run ``run_id`` and stores the result.

    Nothing is fitted on the uploads: their features are scaled with the run's
    own statistics, and a missing feature counts as 0. ``is_churned`` follows
    each upload's own threshold. An unknown run id is an error.
    """
    run = stored_run(spark, run_id)
    keys = ("upload_id", "customer_id")
    features = upload_customer_features(spark, folder)
    uploads = read_table(spark, folder, "uploads").select("upload_id", F.coalesce("churn_threshold_days", F.lit(DEFAULT_THRESHOLD)).alias("threshold"))
    recency = features.select(*keys, "days_since_last_purchase").join(uploads, "upload_id")
    labels = recency.select(*keys, (F.col("days_since_last_purchase") > F.col("threshold")).cast("int").alias("is_churned"))
    scored = with_risk_tier(run.score(features, keys)).join(labels, list(keys))
    root, name = run_root(spark), f"uploads scored by {run_id}"
    write_run({"upload_scores": scored}, root, name)
    return read_run(spark, root, "upload_scores", name).select(
        *keys, "is_churned", "churn_probability", "is_churned_predicted", "risk_tier", "model_name"
    )


def score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded customers scored with the models that were trained on the purchases."""
    trained = trained_run(spark, folder)
    trained.leaderboard()
    return score_uploaded_customers(spark, folder, trained.run_id)


def rescore(known: DataFrame, added: DataFrame, models_id: str, run_id: str) -> DataFrame:
    """Scores customers by their ``known`` purchases, and again with the ``added`` ones.

    The stored champion of ``models_id`` gives both scores; nothing is fitted,
    and an unknown id is an error. Stores under ``run_id`` the table
    ``rescored``, which is returned, and ``newly_high_risk``, the customers
    that were not at high risk before. ``movement`` is riskier, safer or same
    by tier, and new for customers without known purchases.
    """
    spark = known.sparkSession
    run = stored_run(spark, models_id)
    features = fx.feature_matrix(known.unionByName(added))
    now = with_risk_tier(run.score(features)).join(features.select("customer_id", "days_since_last_purchase"), "customer_id")
    before = with_risk_tier(run.score(fx.feature_matrix(known))).select(
        "customer_id", F.col("churn_probability").alias("previous_probability"), F.col("risk_tier").alias("previous_tier")
    )
    bought = added.groupBy("customer_id").agg(F.count("*").alias("new_purchases"))
    level = lambda tier: F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col(tier))
    rise = level("risk_tier") - level("previous_tier")
    rescored = (
        now.join(before, "customer_id", "left")
        .join(bought, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("new_purchases", F.lit(0)).alias("new_purchases"), "days_since_last_purchase",
            "previous_probability", "churn_probability", "previous_tier", "risk_tier",
            F.when(rise.isNull(), "new").when(rise > 0, "riskier").when(rise < 0, "safer").otherwise("same").alias("movement"),
        )
    )
    root = run_root(spark)
    write_run({"rescored": rescored}, root, run_id)
    stored = read_run(spark, root, "rescored", run_id).drop("run_id")
    write_run({"newly_high_risk": stored.where("risk_tier = 'high' and movement in ('riskier', 'new')")}, root, run_id)
    return stored


def rescore_after_loading(purchases: DataFrame, run_id: str, new_days: int = NEW_DAYS, settings: FamilySettings = SETTINGS) -> DataFrame:
    """Trains on purchases that were loaded up to ``new_days`` before the latest one, and rescores with all of them."""
    tx = cleaning.clean_transactions(purchases, keep=("ingested_at",))
    loaded = F.col("ingested_at") <= tx.select(F.max("date")).scalar() - F.make_dt_interval(F.lit(new_days))
    known, added = (tx.where(rows).drop("ingested_at") for rows in (loaded, ~loaded))
    labelled = lambda: fx.training_table(fx.feature_matrix(known), fx.churn_labels(known, DEFAULT_THRESHOLD))
    trained = TrainedRun(tx.sparkSession, fingerprint(known, DEFAULT_THRESHOLD, settings), labelled, settings=settings)
    trained.leaderboard()
    return rescore(known, added, trained.run_id, run_id)


def rescoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Who moved between risk tiers through the purchases loaded last."""
    return rescore_after_loading(read_table(spark, folder, "purchases"), "rescored")
