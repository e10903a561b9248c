"""Quality profiles of an export that are stored and merged.

A profile holds counts and a distinct-count sketch per month and column.  Profiles of two
portions add up to that of both, so a new export is profiled on its own and merged into the
stored state without reading earlier exports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int, present
from tabprep.operators import snapshot

SKETCH_LG_K = 14


def column_profile(df: DataFrame, columns: list[str], integers: list[str], time_col: str) -> DataFrame:
    """``(month, column_name, rows, missing, unreadable, sketch)`` for each month and column.

    One pass; each task sums up its own rows before anything is shuffled.  A value is
    missing if it is null, empty or the missing-value token, and unreadable if it is
    present in an integer column but reads as no integer there.
    """
    month = F.trunc(F.to_date(time_col), "month").alias("month")

    def state(c: str):
        value = F.when(present(c) != "", F.col(c))
        unreadable = F.count_if(value.isNotNull() & lenient_int(c).isNull()) if c in integers else F.lit(0).cast("long")
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count("*").alias("rows"),
            (F.count("*") - F.count(value)).alias("missing"),
            unreadable.alias("unreadable"),
            F.hll_sketch_agg(value, SKETCH_LG_K).alias("sketch"),
        )

    return df.groupBy(month).agg(F.array(*map(state, columns)).alias("states")).select("month", F.inline("states"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One row per month and column from those of any number of portions."""
    totals = [F.sum(c).alias(c) for c in ("rows", "missing", "unreadable")]
    return profiles.groupBy("month", "column_name").agg(*totals, F.hll_union_agg("sketch").alias("sketch"))


def update_profile(spark: SparkSession, store: str, profile: DataFrame, version: int | None = None) -> DataFrame:
    """Add the profile of a new portion to the stored one and return the whole.

    A portion that is added again under its ``version`` replaces itself.
    """
    return snapshot.merge_latest(spark, store, profile, version, reduce=merge_profiles)


def readable(profile: DataFrame) -> DataFrame:
    """The profile with an estimate of the distinct values in place of the sketch."""
    return profile.withColumn("distinct_estimate", F.hll_sketch_estimate("sketch").cast("long")).drop("sketch")
