"""Variants of the two models, with small grids and forests."""

import os

import pytest
from pyspark.sql import functions as F

from tabprep.operators import evaluation
from tabprep.plans import campaign_model, campaigns, cover
from tabprep.streaming.cover import stream_score_cover


def assert_every_cell_is_predicted(spark, tables_dir, predictions):
    cells = spark.read.parquet(f"{tables_dir}/cover_test.parquet").select(F.col("Id").cast("string"))
    found = predictions.select(F.col("Id").cast("string"))
    assert found.count() == cells.count() and cells.exceptAll(found).count() == 0
    assert predictions.where(~F.col("Cover_Type").cast("int").between(1, 7) | F.col("Cover_Type").isNull()).count() == 0


def majority_share(spark, tables_dir):
    cells = cover.labelled(spark.read.parquet(f"{tables_dir}/cover_train.parquet"))
    return cells.groupBy("Cover_Type").count().agg(F.max("count") / F.sum("count")).first()[0]


def test_campaign_forest_beats_always_failure(spark, sf001):
    held = campaign_model.campaign_forest_model(spark, sf001)
    assert held.where("probability_1 not between 0 and 1 or prediction not in (0, 1)").count() == 0
    f1 = evaluation.weighted_f1(held, "final_status", "prediction").first()["weighted_f1"]
    assert f1 > held.agg(evaluation.binary_weighted_f1(F.col("final_status"), F.lit(0))).first()[0]


def test_inferred_campaign_types(spark, sf0001):
    rows = campaigns.infer_campaign_types(spark, sf0001).collect()
    assert len({r["column_name"] for r in rows}) == len(rows) == 14
