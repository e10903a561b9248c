"""Running totals over time that no task has to count alone, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(changes: DataFrame, group: str, second: str, measures: list[str], slot_seconds: int = 86400) -> DataFrame:
    """``(group, second, measures)`` with each measure summed up to and including that second.

    ``changes`` holds any number of rows per group and second, a 32-bit number of seconds; a
    NULL group is one group.  Totals are taken within slots of ``slot_seconds`` and over
    the slots before, so with days a window has 86,400 rows at most, whatever share of the
    rows a group holds.
    """
    slot = F.floor(F.col(second) / slot_seconds)
    seconds = changes.groupBy(group, second).agg(*(F.sum(m).alias(m) for m in measures)).withColumn("_slot", slot)
    slots = seconds.groupBy(F.col(group).alias("_group"), F.col("_slot").alias("_of")).agg(*(F.sum(m).alias(f"_{m}") for m in measures))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("_group", "_of", *(F.coalesce(F.sum(f"_{m}").over(earlier), F.lit(0)).alias(f"_{m}") for m in measures))
    so_far = Window.partitionBy(group, "_slot").orderBy(second).rowsBetween(Window.unboundedPreceding, 0)
    within = seconds.select(group, second, "_slot", *(F.sum(m).over(so_far).alias(m) for m in measures))
    # Spark would filter one side below the sums for a plain equality, and then compute them for each side.
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col("_slot").eqNullSafe(F.col("_of"))
    totals = within.join(before, same).where(F.col(second).isNotNull())
    return totals.select(group, second, *((F.col(m) + F.col(f"_{m}")).alias(m) for m in measures))
