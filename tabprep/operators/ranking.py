"""Ranks and running totals over whole tables, without a window that one task holds.

The rows are sorted across all partitions and written out.  Each partition then numbers its
own rows, and one small table of partition totals says where it goes on from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import fresh_path
from tabprep.sources.files import parquet_sink


def global_ranks(df: DataFrame, order: list[Column], amount: Column | None = None) -> DataFrame:
    """``df`` with ``rank``, from 0 without gaps in the given order, and ``running``, the sum
    of ``amount`` up to and including each row.

    Equal rows in ``order`` take any order among themselves, so it should end with a key.
    """
    spark = df.sparkSession
    # Written out, because a sort that is computed again may cut its ranges elsewhere.
    path = fresh_path(spark, "ranks")
    amounts = F.lit(0).cast("long") if amount is None else amount
    placed = df.withColumn("_amount", amounts).orderBy(*order)
    parquet_sink(placed.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), path)
    placed = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over a row per partition
    parts = (
        placed.groupBy("_part")
        .agg(F.count("*").alias("n"), F.sum("_amount").alias("total"), F.min("_at").alias("_first"))
        .select(
            "_part",
            "_first",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows_before"),
            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_before"),
        )
    )
    ranked = placed.join(F.broadcast(parts), "_part").withColumn("rank", F.col("_at") - F.col("_first") + F.col("_rows_before"))
    if amount is not None:
        own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
        ranked = ranked.withColumn("running", F.col("_before") + F.sum("_amount").over(own))
    return ranked.drop("_part", "_at", "_first", "_rows_before", "_before", "_amount")


def ranks_within(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``df`` with ``rank`` from 0 within each ``group``, however many rows one group holds."""
    ranked = global_ranks(df, [F.asc_nulls_first(group), *order])
    firsts = ranked.groupBy(F.col(group).alias("_group")).agg(F.min("rank").alias("_first"))
    joined = ranked.join(firsts, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn("rank", F.col("rank") - F.col("_first")).drop("_group", "_first")
