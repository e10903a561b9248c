"""Metric checks: fixed stand-in rules and majority baselines, computed exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import evaluation
from tabprep.plans import campaigns, cover
from tabprep.sources.tables import read_cover_train


def days_rule(prepared: DataFrame) -> DataFrame:
    """Stand-in campaign prediction: success when the campaign lasts at most 30 days."""
    return prepared.withColumn("prediction", F.when(F.col("days_campaign") <= 30, 1.0).otherwise(0.0))


def rule_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.weighted_f1(days_rule(campaigns.prepared(spark, tables_dir)), "final_status", "prediction")


def rule_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_counts(days_rule(campaigns.prepared(spark, tables_dir)), "final_status", "prediction")


def _baseline(df: DataFrame, label: str, model: str) -> DataFrame:
    """Accuracy and weighted F1 of always predicting the most frequent label.

    Only the majority class has a non-zero F1: precision = its share s, recall = 1, so
    the weighted F1 is s * 2s / (1 + s).
    """
    m = evaluation.majority_label(df, label)
    share = F.col("majority_rows") / F.col("rows")
    return m.select(
        F.lit(model).alias("model"), "majority_label", "rows", share.alias("accuracy"),
        (share * 2 * share / (share + 1)).alias("weighted_f1"),
    )


def majority_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    camp = _baseline(campaigns.prepared(spark, tables_dir), "final_status", "campaign")
    cov = _baseline(cover.labelled(read_cover_train(spark, tables_dir)), "Cover_Type", "cover")
    return camp.unionByName(cov)
