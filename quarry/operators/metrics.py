"""Model evaluation metrics as single aggregates over a prediction table.

They equal Spark ML's evaluators (accuracy, weighted precision, recall and F1;
RMSE) but come from one confusion aggregate, so all metrics cost one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, error and support-weighted precision, recall and F1 in one row.

    The confusion counts (label x prediction) are a small aggregate; the
    per-class precision and recall are derived from it.
    """
    cells = pred.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_label = cells.groupBy(F.col("y").alias("c")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(0)).alias("tp")
    )
    per_pred = cells.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    classes = per_label.join(per_pred, "c", "left")
    total = F.sum("support").over(Window.partitionBy())  # one row per class
    precision = F.when(F.coalesce("predicted", F.lit(0)) > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    weighted = classes.select(
        (F.col("support") / total).alias("w"), F.col("tp"), precision.alias("pr"), recall.alias("rc"), f1.alias("f1"),
        total.alias("total"),
    )
    out = weighted.agg(
        (F.sum("tp") / F.first("total")).alias("accuracy"),
        F.sum(F.col("w") * F.col("pr")).alias("weighted_precision"),
        F.sum(F.col("w") * F.col("rc")).alias("weighted_recall"),
        F.sum(F.col("w") * F.col("f1")).alias("weighted_f1"),
    )
    return out.select(
        "accuracy",
        (1 - F.col("accuracy")).alias("error"),
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def regression_rmse(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows used and root mean squared error (NULL when no row has both values)."""
    used = pred.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    return used.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
