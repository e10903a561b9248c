"""Repeatable splits and model tuning.

Splits and folds are a function of a seed and the row's content (a 64-bit hash), not
of partitioning or row order, so a rerun on the same input gives the same parts on any
cluster layout; copies of a row always land in the same part.  Grid points are fitted
concurrently from driver threads, which lets Spark run several small fitting jobs at
once on an otherwise idle cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def row_fraction(df: DataFrame, seed: int, cols: list[str] | None = None) -> Column:
    """A value in [0, 1) that depends only on the seed and the row's columns."""
    cols = cols or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    return F.pmod(h, F.lit(_SCALE)) / F.lit(float(_SCALE))


def hash_split(df: DataFrame, weights: list[float], seed: int, cols: list[str] | None = None) -> list[DataFrame]:
    """Split rows into parts with the given weights by a seeded row hash."""
    total = float(sum(weights))
    u = row_fraction(df, seed, cols)
    tagged = df.withColumn("__u", u)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        parts.append(tagged.filter((F.col("__u") >= lo) & (F.col("__u") < hi)).drop("__u"))
        lo = hi
    return parts


def with_folds(df: DataFrame, k: int, seed: int, fold_col: str = "fold", cols: list[str] | None = None) -> DataFrame:
    """Add a fold number 1..k chosen by a seeded row hash."""
    u = row_fraction(df, seed, cols)
    return df.withColumn(fold_col, (F.floor(u * k) + 1).cast("int"))


def fit_grid(estimator, train: DataFrame, param_maps: list[dict], parallelism: int = 4) -> list:
    """Fit one model per parameter map, several at a time; the estimator may share work between them."""
    if not param_maps:
        return [estimator.fit(train)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(param_maps)))) as pool:
        fitted = estimator.fitMultiple(train, param_maps)
        models = dict(pool.map(lambda _: next(fitted), param_maps))
    return [models[i] for i in range(len(param_maps))]


def score_grid(models: list, valid: DataFrame, evaluator, parallelism: int = 4) -> list[float]:
    """Evaluate each fitted model on the validation rows."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(models)))) as pool:
        return list(pool.map(lambda m: float(evaluator.evaluate(m.transform(valid))), models))
