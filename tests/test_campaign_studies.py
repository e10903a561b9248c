from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabprep.operators import evaluation, text_features
from tabprep.plans import campaign_model, campaigns


def test_binary_f1_equals_the_general_one(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1)]
    frame = spark.createDataFrame(rows, "label int, prediction int")
    got = frame.agg(evaluation.binary_weighted_f1(F.col("label"), F.col("prediction"))).first()[0]
    assert got == pytest.approx(evaluation.weighted_f1(frame, "label", "prediction").first()["weighted_f1"])


def test_tfidf_against_counting(spark, sf0001):
    import math

    rows = text_features.with_terms(campaigns.prepared(spark, sf0001)).collect()
    df = Counter(t for r in rows for t in set(r.terms))
    want = Counter(
        (r.project_id, t, n, round(n * math.log((len(rows) + 1) / (df[t] + 1)), 9)) for r in rows for t, n in Counter(r.terms).items()
    )
    got = campaign_model.campaign_tfidf(spark, sf0001).collect()
    assert Counter((r.project_id, r.term, r.tf, round(r.weight, 9)) for r in got) == want
