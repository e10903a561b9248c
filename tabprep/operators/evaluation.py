"""Classification metrics as aggregations, so they scale with the scored rows and can
be checked exactly against SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) pair that occurs; empty cells are absent."""
    return df.groupBy(label, prediction).count()


def weighted_f1(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows and the per-class F1 weighted by class size over the labels present.

    Computed from the confusion counts (one small aggregation) as in a multiclass
    evaluator: precision and recall per label, F1 0 when both are 0.
    """
    cells = confusion_counts(df, F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p"))
    per_label = cells.groupBy("l").agg(
        F.sum("count").alias("n_label"), F.sum(F.when(F.col("l") == F.col("p"), F.col("count"))).alias("tp")
    )
    per_pred = cells.groupBy("p").agg(F.sum("count").alias("n_pred"))
    joined = per_label.join(per_pred, per_label["l"] == per_pred["p"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    precision = F.when(F.col("n_pred") > 0, tp / F.col("n_pred")).otherwise(0.0)
    recall = tp / F.col("n_label")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return joined.agg(
        F.sum("n_label").cast("long").alias("rows"),
        (F.sum(f1 * F.col("n_label")) / F.sum("n_label")).alias("weighted_f1"),
    )


def binary_weighted_f1(label: Column, prediction: Column) -> Column:
    """The same figure for labels 0 and 1 as an aggregate, for any grouping."""
    parts = []
    for c in (0, 1):
        labelled, predicted = F.count_if(label == c), F.count_if(prediction == c)
        correct = F.count_if((label == c) & (prediction == c))
        parts.append(F.coalesce(F.try_divide(2 * correct, labelled + predicted), F.lit(0.0)) * labelled)
    return F.try_divide(parts[0] + parts[1], F.count("*"))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, correct predictions and their share."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("long")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows")
    )


def majority_label(df: DataFrame, label: str) -> DataFrame:
    """One row: the most frequent label as text (ties: smallest), its rows and all rows."""
    counts = df.groupBy(F.col(label).cast("string").alias("value")).count()
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value")))
    return counts.agg(best.alias("b"), F.sum("count").alias("rows")).select(
        F.col("b.value").alias("majority_label"), (-F.col("b.neg")).alias("majority_rows"), "rows"
    )
