"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All of them are mergeable summaries computed per task and combined, so none needs a
shuffle of the raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a mergeable HLL sketch (relative error about
    1.04 / sqrt(2 ** lg_k), 0.8% at the default).  Small sets are counted exactly."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_quantiles(c: Column | str, qs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles (rank error at most n / accuracy); an array aligned with qs."""
    return F.percentile_approx(c, qs, accuracy)


def top_values(df: DataFrame, key: str, k: int, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with estimates of their counts.

    Every task sums up its rows in a frequent-items sketch of ``tracked`` counters, and only
    the sketches travel.  An estimate is off by at most about ``3.5 / tracked`` of all rows,
    and values no more frequent than that may be left out, also if fewer than ``k`` remain.
    """
    found = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(tracked)})").alias("top"))
    return found.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("count_estimate"))
