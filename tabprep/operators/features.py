"""Feature tables: frequency-rank indexes, tokens, vocabularies, term weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Frequency-rank index of each column's values, in long form.

    Per column, each distinct non-NULL value gets index 0, 1, ... by row count
    descending, ties by value ascending (code-point order); one extra row with value
    NULL gets the next index and counts the NULL rows (possibly 0).  This is the
    dictionary a frequency-ordered ``StringIndexer`` with ``handleInvalid='keep'``
    fits.  The ranking window runs over the aggregated counts, one column's distinct
    values at a time.
    """
    names = list(cols)
    long = df.select(*[cols[n].cast("string").alias(n) for n in names]).unpivot([], names, "column_name", "value")
    counts = long.groupBy("column_name", "value").count()
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = counts.filter(F.col("value").isNotNull()).withColumn("index", F.row_number().over(order) - 1)
    per_col = counts.groupBy("column_name").agg(
        F.count("value").alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
    )
    null_rows = per_col.select(
        "column_name", F.lit(None).cast("string").alias("value"), F.col("n_values").alias("index"),
        F.col("nulls").alias("count"),
    )
    return ranked.select("column_name", "value", F.col("index").cast("int"), "count").unionByName(
        null_rows.select("column_name", "value", F.col("index").cast("int"), F.col("count").cast("long"))
    )


def long_vector(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """One row per vector slot: key, position, value (NaN becomes NULL), zeros kept."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(vector_col))
    exploded = df.select(key, F.posexplode(arr).alias("position", "value"))
    return exploded.select(key, F.col("position").cast("int"), F.nanvl("value", F.lit(None).cast("double")).alias("value"))
