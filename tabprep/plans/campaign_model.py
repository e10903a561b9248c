"""The campaign success model: features, holdout tuning, scoring and persistence.

Prepared campaigns are split 90/10 by a seeded row hash; the 90% part is split 70/30
for tuning.  For each minimum document frequency the feature chain (tokens, stop
words, vocabulary, code indexes, assembler) is fitted once on the 70% and the
classifier grid is fitted on its output, several grid points at a time.  The best
point is refitted on the whole 90% and scored on the held-out 10%.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import evaluation, features, text_features, tuning
from tabprep.operators.cleaning import PREPARED_COLUMNS
from tabprep.operators.forest import DeepForestClassifier
from tabprep.plans import campaigns
from tabprep.session import fresh_path, versioned_path
from tabprep.sources.files import parquet_sink
from tabprep.sources.tables import table_path

log = logging.getLogger(__name__)

SPLIT_SEED = 2017
TUNE_SEED = 11
HOLDOUT_WEIGHTS = [0.9, 0.1]
TUNE_WEIGHTS = [0.7, 0.3]
MIN_DF_GRID = [55, 75, 95]
REG_PARAM_GRID = [1e-7, 1e-5, 1e-3, 0.1]
FOREST_TREES_GRID = [15, 20, 25]
FOREST_DEPTH_GRID = [20, 30]
VOCAB_SIZE = 3
DECISION_THRESHOLD = 0.3
CODE_COLUMNS = ["country2", "currency2"]
NUMERIC_FEATURES = ["days_campaign", "hours_prepa", "goal"]
LOG_GOAL_FEATURES = ["days_campaign", "hours_prepa", "log_goal"]
FOREST_SEED = 42


def with_label(prepared: DataFrame) -> DataFrame:
    """Prepared rows with the label as a number and the natural logarithm of the goal."""
    return prepared.withColumns({"label": F.col("final_status").cast("double"), "log_goal": F.log("goal")})


def feature_stages(min_df: int, numeric: list[str] = NUMERIC_FEATURES) -> list:
    """Tokens, stop words, top-terms counts, code indexes and the assembled vector."""
    return [
        text_features.tokenizer("text", "tokens"),
        text_features.stop_words_remover("tokens", "terms"),
        text_features.TopTermsVocabulary(inputCol="terms", outputCol="tf", minDF=min_df, vocabSize=VOCAB_SIZE),
        StringIndexer(inputCols=CODE_COLUMNS, outputCols=[f"{c}_index" for c in CODE_COLUMNS],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=["tf", *numeric, *[f"{c}_index" for c in CODE_COLUMNS]],
                        outputCol="features"),
    ]


def logistic(reg_param: float = 0.0, **kw) -> LogisticRegression:
    """Binary logistic regression, L2 only, with intercept and standardisation."""
    params = dict(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                  maxIter=300, tol=1e-6, fitIntercept=True, standardization=True, family="binomial",
                  threshold=DECISION_THRESHOLD)
    params.update(kw)
    return LogisticRegression(**params)


def forest(num_trees: int = 20, max_depth: int = 30) -> DeepForestClassifier:
    return DeepForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                                impurity="entropy", featureSubsetStrategy="sqrt", maxBins=300, seed=FOREST_SEED)


def split_parts(prepared: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """The seeded 90/10 split of prepared rows into training and held-out parts."""
    train, test = tuning.hash_split(prepared, HOLDOUT_WEIGHTS, seed, cols=PREPARED_COLUMNS)
    return train, test


def tuning_parts(train90: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The seeded 70/30 split of the training part into fitting and validation rows."""
    fit_part, valid_part = tuning.hash_split(train90, TUNE_WEIGHTS, TUNE_SEED, cols=PREPARED_COLUMNS)
    return fit_part, valid_part


def split_labels(prepared: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    u = tuning.row_fraction(prepared, seed, PREPARED_COLUMNS)
    return prepared.select("project_id", F.when(u < HOLDOUT_WEIGHTS[0], "train").otherwise("test").alias("part"))


def positive_scores(scored: DataFrame) -> DataFrame:
    """raw_score (margin of class 1), probability_1 and the thresholded prediction."""
    raw = vector_to_array(F.col("rawPrediction"))[1]
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))
    return scored.withColumns({
        "raw_score": raw,
        "probability_1": p1,
        "prediction": F.when(p1 > DECISION_THRESHOLD, 1.0).otherwise(0.0),
    })


@dataclass
class TuningResult:
    grid: list[dict]
    best: dict
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    held_out: DataFrame = field(default=None)


def _tune(train90: DataFrame, estimator, grid_maps: list[tuple[dict, dict]], parallelism: int,
          numeric: list[str] = NUMERIC_FEATURES) -> list[dict]:
    """Holdout tuning.  ``grid_maps`` pairs a point description with estimator params.

    The feature chain is fitted once per min_df; min_df values whose fitted vocabulary
    is the same give the same features, so their grid is fitted and scored once and the
    scores are shared.  Distinct feature chains are tuned concurrently.
    """
    fit_part, valid_part = tuning_parts(train90)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    min_dfs = sorted({p["min_df"] for p, _ in grid_maps})
    with ThreadPoolExecutor(max_workers=len(min_dfs)) as pool:
        fitted = dict(zip(min_dfs, pool.map(lambda m: Pipeline(stages=feature_stages(m, numeric)).fit(fit_part), min_dfs)))
    by_vocab: dict[tuple, list[int]] = {}
    for m in min_dfs:
        by_vocab.setdefault(tuple(getattr(fitted[m].stages[2], "vocabulary", []) or []), []).append(m)

    def run_branch(group):
        feats = fitted[group[0]]
        points = [pm for p, pm in grid_maps if p["min_df"] == group[0]]
        xf = feats.transform(fit_part).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
        xv = feats.transform(valid_part).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
        models = tuning.fit_grid(estimator, xf, points, parallelism)
        scores = tuning.score_grid(models, xv, evaluator, parallelism)
        xf.unpersist()
        xv.unpersist()
        return group, scores

    results = []
    with ThreadPoolExecutor(max_workers=len(by_vocab)) as pool:
        for group, scores in pool.map(run_branch, list(by_vocab.values())):
            for m in group:
                points = [p for p, _ in grid_maps if p["min_df"] == m]
                results += [dict(p, f1=sc) for p, sc in zip(points, scores)]
    return results


def _pick(results: list[dict], keys: list[str]) -> dict:
    """Largest f1; ties by the given keys ascending."""
    return sorted(results, key=lambda r: (-r["f1"], *[r[k] for k in keys]))[0]


def tune_logistic(prepared: DataFrame, parallelism: int = 4, numeric: list[str] = NUMERIC_FEATURES) -> TuningResult:
    """Tune min_df x regParam on a 70/30 split of the 90% part, refit the best on the 90%."""
    data = with_label(prepared)
    train90, test10 = split_parts(data)
    train90 = train90.persist(StorageLevel.MEMORY_AND_DISK)
    lr = logistic()
    grid = [({"min_df": m, "reg_param": r}, {lr.regParam: r}) for m in MIN_DF_GRID for r in REG_PARAM_GRID]
    results = _tune(train90, lr, grid, parallelism, numeric)
    best = _pick(results, ["min_df", "reg_param"])
    model = Pipeline(stages=feature_stages(best["min_df"], numeric) + [logistic(best["reg_param"])]).fit(train90)
    return TuningResult(grid=results, best=best, model=model, train=train90, test=test10)


def tune_forest(prepared: DataFrame, parallelism: int = 4) -> TuningResult:
    """The forest variant: numTrees x maxDepth x min_df, same split and tuning rule."""
    data = with_label(prepared)
    train90, test10 = split_parts(data)
    train90 = train90.persist(StorageLevel.MEMORY_AND_DISK)
    rf = forest()
    grid = [
        ({"min_df": m, "num_trees": t, "max_depth": d}, {rf.numTrees: t, rf.maxDepth: d})
        for m in MIN_DF_GRID for t in FOREST_TREES_GRID for d in FOREST_DEPTH_GRID
    ]
    results = _tune(train90, rf, grid, parallelism)
    best = _pick(results, ["min_df", "num_trees", "max_depth"])
    model = Pipeline(stages=feature_stages(best["min_df"]) + [forest(best["num_trees"], best["max_depth"])]).fit(
        train90
    )
    return TuningResult(grid=results, best=best, model=model, train=train90, test=test10)


def held_out_predictions(result: TuningResult) -> DataFrame:
    scored = positive_scores(result.model.transform(result.test))
    return scored.select("project_id", "final_status", "probability_1", "prediction")


def report(held_out: DataFrame) -> tuple[float, list]:
    """Held-out weighted F1 and confusion counts, logged beside the F1 of always predicting 0."""
    f1 = evaluation.weighted_f1(held_out, "final_status", "prediction").first()["weighted_f1"]
    cells = evaluation.confusion_counts(held_out, "final_status", "prediction").orderBy("final_status", "prediction")
    counts = [tuple(r) for r in cells.collect()]
    baseline = held_out.agg(evaluation.binary_weighted_f1(F.col("final_status"), F.lit(0))).first()[0]
    log.info("held-out weighted F1 %s, always predicting 0 %s; counts per (final_status, prediction) %s", f1, baseline, counts)
    return f1, counts


def train_campaign_model_job(spark: SparkSession, prepared_path: str, model_path: str,
                             parallelism: int = 4, numeric: list[str] = NUMERIC_FEATURES) -> TuningResult:
    """Read the prepared table, tune and refit the success model, report held-out F1 and
    confusion counts, and save the tuned model (overwriting) to ``model_path``.
    ``numeric`` names the number features; ``LOG_GOAL_FEATURES`` takes the goal's logarithm."""
    prepared = spark.read.parquet(prepared_path)
    result = tune_logistic(prepared, parallelism, numeric)
    result.held_out = held_out_predictions(result)
    report(result.held_out)
    result.model.write().overwrite().save(model_path)
    return result


# --- registered queries ---------------------------------------------------------------

_RUNS: dict[tuple, TuningResult] = {}


def prepared_table(spark: SparkSession, tables_dir: str) -> str:
    """Location of the prepared table, written by the cleaning job."""
    return campaigns.ensure_prepared(spark, tables_dir)


def model_location(spark: SparkSession, tables_dir: str) -> str:
    return versioned_path(spark, "campaign_model", table_path(tables_dir, "campaigns"))


def tuned_run(spark: SparkSession, tables_dir: str) -> TuningResult:
    """Train once per session and input; later queries reuse the fitted model."""
    key = (spark.sparkContext.applicationId, model_location(spark, tables_dir), "logistic")
    if key not in _RUNS:
        _RUNS[key] = train_campaign_model_job(spark, prepared_table(spark, tables_dir),
                                              model_location(spark, tables_dir))
    return _RUNS[key]


def goal_log_location(spark: SparkSession, tables_dir: str) -> str:
    return versioned_path(spark, "campaign_goal_log_model", table_path(tables_dir, "campaigns"))


def goal_log_run(spark: SparkSession, tables_dir: str) -> TuningResult:
    """The run with the logarithm of the goal, trained once per session and input."""
    model_path = goal_log_location(spark, tables_dir)
    key = (spark.sparkContext.applicationId, model_path, "logistic")
    if key not in _RUNS:
        _RUNS[key] = train_campaign_model_job(spark, prepared_table(spark, tables_dir), model_path,
                                              numeric=LOG_GOAL_FEATURES)
    return _RUNS[key]


def campaign_goal_log_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the success model that takes the goal's order of magnitude."""
    return goal_log_run(spark, tables_dir).held_out


def train_campaign_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuned_run(spark, tables_dir).held_out


def campaign_grid_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = tuned_run(spark, tables_dir)
    rows = [(r["min_df"], float(r["reg_param"]), float(r["f1"]),
             r["min_df"] == run.best["min_df"] and r["reg_param"] == run.best["reg_param"]) for r in run.grid]
    return spark.createDataFrame(rows, "min_df int, reg_param double, f1 double, best boolean")


def score_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = tuned_run(spark, tables_dir)
    scored = positive_scores(run.model.transform(campaigns.prepared(spark, tables_dir)))
    return scored.select("project_id", "final_status", "raw_score", "probability_1", "prediction")


def campaign_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_counts(tuned_run(spark, tables_dir).held_out, "final_status", "prediction")


def campaign_holdout_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    held = tuned_run(spark, tables_dir).held_out
    f1 = evaluation.weighted_f1(held, "final_status", "prediction")
    acc = evaluation.accuracy(held, "final_status", "prediction")
    return f1.join(acc, "rows").select(
        F.col("rows").alias("test_rows"), "weighted_f1", "accuracy"
    )


def campaign_model_persist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the tuned model (overwriting), load it in a fresh read, and score the
    held-out rows with both: predictions must be equal."""
    run = tuned_run(spark, tables_dir)
    path = fresh_path(spark, "campaign_model_copy")
    run.model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    before = positive_scores(run.model.transform(run.test))
    kept = [*run.test.columns, "probability_1", "prediction"]
    before = before.select(*kept)
    after = positive_scores(reloaded.transform(before.withColumnsRenamed(
        {"probability_1": "p_before", "prediction": "pred_before"})))
    return after.select(
        "project_id", "final_status",
        F.col("pred_before").alias("prediction"), F.col("prediction").alias("reloaded_prediction"),
        F.col("p_before").alias("probability_1"), F.col("probability_1").alias("reloaded_probability_1"),
    )


def campaign_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_labels(campaigns.prepared(spark, tables_dir))


def campaign_logistic_coefficients(spark: SparkSession, tables_dir: str, reg_param: float = 0.001) -> DataFrame:
    """Regularised logistic coefficients on all prepared rows with the min_df-55 features,
    solved to a tight tolerance."""
    data = with_label(campaigns.prepared(spark, tables_dir))
    model = Pipeline(stages=feature_stages(55) + [logistic(reg_param, tol=1e-12, maxIter=5000)]).fit(data)
    vocab = list(getattr(model.stages[2], "vocabulary", []) or [])
    lr = model.stages[-1]
    names = [f"term:{t}" for t in vocab] + NUMERIC_FEATURES + [f"{c}_index" for c in CODE_COLUMNS]
    rows = [(n, i, float(w)) for i, (n, w) in enumerate(zip(names, lr.coefficients.toArray()))]
    rows.append(("intercept", -1, float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, position int, coefficient double")


def forest_run(spark: SparkSession, tables_dir: str) -> TuningResult:
    """The forest variant, trained once per session and input."""
    key = (spark.sparkContext.applicationId, model_location(spark, tables_dir), "forest")
    if key not in _RUNS:
        run = tune_forest(campaigns.prepared(spark, tables_dir))
        scored = run.model.transform(run.test)
        run.held_out = scored.select(
            "project_id", "final_status", vector_to_array(F.col("probability"))[1].alias("probability_1"),
            "prediction",
        )
        f1, _ = report(run.held_out)
        log.info("forest chosen point %s, held-out weighted F1 %s", run.best, f1)
        _RUNS[key] = run
    return _RUNS[key]


def campaign_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest variant: held-out rows with the probability of success and the prediction."""
    return forest_run(spark, tables_dir).held_out


# --- feature tables -------------------------------------------------------------------


def campaign_text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_features.with_terms(campaigns.prepared(spark, tables_dir)).select("project_id", "tokens", "terms")


def campaign_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = text_features.with_terms(campaigns.prepared(spark, tables_dir))
    return text_features.vocabularies(text_features.term_statistics(terms), MIN_DF_GRID, VOCAB_SIZE)


def campaign_term_counts(spark: SparkSession, tables_dir: str, min_df: int = 55) -> DataFrame:
    terms = text_features.with_terms(campaigns.prepared(spark, tables_dir))
    vocab = text_features.top_terms(text_features.term_statistics(terms), min_df, VOCAB_SIZE)
    return text_features.term_counts(terms, vocab)


def campaign_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) for every term of every prepared document.

    The counts per document are written out, so the text is tokenised once for them and
    the document frequencies.  These are joined by term.  Adaptive execution measures that side at
    run time: it is broadcast when small, and a shuffle join otherwise, in which a very
    frequent term's partition is split across tasks.
    """
    prepared = campaigns.prepared(spark, tables_dir)
    n_docs = prepared.count()
    counted = fresh_path(spark, "document_terms")
    parquet_sink(text_features.document_terms(text_features.with_terms(prepared)), counted)
    doc_terms = spark.read.parquet(counted)
    stats = doc_terms.groupBy("term").agg(F.count("*").alias("doc_freq"))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("doc_freq") + 1))
    return doc_terms.join(stats, "term").select("project_id", "term", "tf", (F.col("tf") * idf).alias("weight"))


def campaign_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = campaigns.prepared(spark, tables_dir)
    return features.frequency_index(p, {c: F.col(c) for c in CODE_COLUMNS})


def campaign_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature vector of every prepared row (features fitted on all rows,
    min_df 55), in long form."""
    p = campaigns.prepared(spark, tables_dir)
    feats = Pipeline(stages=feature_stages(55)).fit(p)
    return features.long_vector(feats.transform(p), "project_id", "features")
