"""Calibration: turning the scores of a classifier into shares that rows really reach."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str, label: str, calibrated: str) -> IsotonicRegressionModel:
    """The non-decreasing function of ``score`` that is nearest to the 0/1 labels.

    The fitted model adds the column ``calibrated``; the order of scores stays.
    """
    return IsotonicRegression(featuresCol=score, labelCol=label, predictionCol=calibrated).fit(scored.select(score, label))


def calibration_error(rows: DataFrame, probability: str, label: str, bands: int = 10) -> DataFrame:
    """One row: ``rows`` and how far expected and seen successes lie apart, per row.

    Rows are put into equal bands of probability; in each the difference between the sum of
    probabilities and the number of rows labelled 1 counts.
    """
    band = F.least(F.floor(F.col(probability) * bands), F.lit(bands - 1))
    gaps = rows.groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.abs(F.sum(probability) - F.sum(label)).alias("gap"))
    return gaps.agg(F.sum("n").alias("rows"), F.try_divide(F.sum("gap"), F.sum("n")).alias("calibration_error"))
