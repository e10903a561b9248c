import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tabprep.operators import evaluation
from tabprep.plans import campaign_model as M
from tabprep.plans import campaigns


@pytest.fixture(scope="module")
def campaign_run(spark, sf001):
    return M.tuned_run(spark, sf001)


def test_split_is_complete_disjoint_and_repeatable(spark, sf001):
    p = campaigns.prepared(spark, sf001)
    a = M.split_labels(p)
    b = M.split_labels(p.repartition(5))
    assert a.exceptAll(b).count() == 0
    n = p.count()
    test = a.filter(F.col("part") == "test").count()
    assert a.count() == n
    assert abs(test - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1
    other = M.split_labels(p, seed=M.SPLIT_SEED + 1)
    assert other.exceptAll(a).count() > 0


def test_grid_has_one_best_point(spark, sf001, campaign_run):
    g = M.campaign_grid_metrics(spark, sf001).collect()
    assert len(g) == 12 and sum(r.best for r in g) == 1
    best = [r for r in g if r.best][0]
    assert best.f1 == max(r.f1 for r in g)
    assert all(0 <= r.f1 <= 1 for r in g)


def test_held_out_scores_follow_threshold(spark, sf001, campaign_run):
    held = campaign_run.held_out
    assert held.filter((F.col("probability_1") < 0) | (F.col("probability_1") > 1)).count() == 0
    wrong = held.filter((F.col("probability_1") > 0.3) != (F.col("prediction") == 1.0))
    assert wrong.count() == 0
    assert held.count() + campaign_run.train.count() == campaigns.prepared(spark, sf001).count()


def test_weighted_f1_equals_spark_evaluator(spark, sf001, campaign_run):
    held = campaign_run.held_out.withColumn("label", F.col("final_status").cast("double"))
    ours = evaluation.weighted_f1(held, "final_status", "prediction").first()["weighted_f1"]
    spark_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(held)
    assert ours == pytest.approx(spark_f1, abs=1e-12)


def test_weighted_f1_golden(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0)], "label int, prediction double")
    assert evaluation.weighted_f1(df, "label", "prediction").first()["weighted_f1"] == pytest.approx(0.766667, 1e-5)


def test_reloaded_model_predicts_the_same(spark, sf001, campaign_run):
    rows = M.campaign_model_persist(spark, sf001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
    assert all(r.probability_1 == r.reloaded_probability_1 for r in rows)


def test_scores_cover_every_prepared_row(spark, sf001, campaign_run):
    s = M.score_campaigns(spark, sf001)
    assert s.count() == campaigns.prepared(spark, sf001).count()
    p1 = 1 / (1 + F.exp(-F.col("raw_score")))
    assert s.filter(F.abs(F.col("probability_1") - p1) > 1e-12).count() == 0


def test_coefficients_minimise_the_penalised_loss(spark, sf001):
    import numpy as np
    from pyspark.ml import Pipeline

    rows = M.campaign_logistic_coefficients(spark, sf001).collect()
    names = [r.feature for r in rows]
    assert names[-1] == "intercept" and "goal" in names and "currency2_index" in names
    assert [r.position for r in rows[:-1]] == list(range(len(rows) - 1))
    data = M.with_label(campaigns.prepared(spark, sf001))
    feats = Pipeline(stages=M.feature_stages(55)).fit(data).transform(data).select("features", "label").collect()
    x = np.array([r.features.toArray() for r in feats])
    y = np.array([r.label for r in feats])
    w = np.array([r.coefficient for r in rows[:-1]])
    b = rows[-1].coefficient
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + 0.001 * w * s ** 2
    grad_b = np.mean(p - y)
    # Gradient per unit of standardised coefficient, so every feature is on one scale.
    scaled = np.where(s > 0, grad_w / np.where(s > 0, s, 1), 0.0)
    assert np.max(np.abs(scaled)) < 1e-5 and abs(grad_b) < 1e-5
    assert all(w[j] == 0 for j in range(len(w)) if s[j] == 0)


def test_vocabulary_ties_break_by_term(spark):
    from tabprep.operators.text_features import term_statistics, top_terms

    df = spark.createDataFrame([(["z", "z", "z", "a"],), (["a"],), (["b", "b"],)], "terms array<string>")
    assert top_terms(term_statistics(df), 1, 3) == ["z", "a", "b"]
    assert top_terms(term_statistics(df), 2, 3) == ["a"]
    assert top_terms(term_statistics(df), 5, 3) == []


def test_empty_vocabulary_still_runs(spark, sf0001):
    from pyspark.ml import Pipeline

    p = M.with_label(campaigns.prepared(spark, sf0001))
    model = Pipeline(stages=M.feature_stages(10**9) + [M.logistic(0.01)]).fit(p)
    assert model.transform(p).count() == p.count()
