"""Classification metrics and ROC AUC as single aggregates.

AUC uses the rank-sum (Mann-Whitney) form with ties averaged, computed with
the bucketed ranks of :mod:`lapsekit.operators.ranking`; no pairwise join is
needed and the score column is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ranking import value_positions


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame, label: str = "is_churned", prediction: str = "prediction") -> DataFrame:
    y, yhat = F.col(label), F.col(prediction)
    return pred.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
    )


def metric_columns() -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    return [
        _ratio(tp + tn, F.col("_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1_score"),
    ]


def classification_metrics(pred: DataFrame, label: str = "is_churned", prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall, F1 (0 on a zero denominator) and the confusion counts."""
    counts = confusion_counts(pred, label, prediction)
    return counts.select(*metric_columns(), "tn", "fp", "fn", "tp")


def roc_auc(
    pred: DataFrame, label: str = "is_churned", score: str = "probability", prediction: str = "prediction"
) -> DataFrame:
    """Area under the ROC curve with ties counted one half.

    ``AUC = (sum of positive ranks - P(P+1)/2) / (P N)`` with average ranks.
    When only one class is present the AUC is undefined and the F1 score is
    returned instead, with ``fallback`` true.
    """
    positives = pred.select(F.col(score).alias("_s"), F.col(label).cast("double").alias("_pos"))
    values, _ = value_positions(positives, "_s", weight="_pos")
    rank_sum = values.agg(
        F.sum((F.col("_below") + (F.col("_count") + F.lit(1)) / F.lit(2.0)) * F.col("_weight")).alias("_rs")
    ).select("_rs").scalar()
    counts = confusion_counts(pred, label, prediction)
    p = F.col("tp") + F.col("fn")
    n = F.col("fp") + F.col("tn")
    auc = (rank_sum - p.cast("double") * (p + F.lit(1)).cast("double") / 2.0) / (p.cast("double") * n.cast("double"))
    f1 = metric_columns()[3]
    defined = (p > 0) & (n > 0)
    return counts.select(
        F.when(defined, auc).otherwise(f1).alias("roc_auc"), (~defined).alias("fallback")
    )
