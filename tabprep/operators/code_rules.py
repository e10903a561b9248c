"""Rules between two columns of codes, learnt from the rows that have both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_rules(rows: DataFrame, given: str, implied: str, min_percent: int = 95) -> DataFrame:
    """``(given, code, implies, records, share)`` of each code that nearly always comes with one other.

    A code of column ``given`` implies a value of column ``implied`` if at least
    ``min_percent`` of its rows have that value; above 50 that is one value at most.  Rows
    that lack either are left out.
    """
    pairs = rows.groupBy(F.col(given).alias("code"), F.col(implied).alias("implies")).agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "implies"))
    codes = pairs.where("code is not null and implies is not null").groupBy("code").agg(F.sum("n").alias("records"), most.alias("most"))
    return codes.where(100 * F.col("most.n") >= min_percent * F.col("records")).select(
        F.lit(given).alias("given"), "code", "most.implies", "records", (F.col("most.n") / F.col("records")).alias("share")
    )


def apply_rules(rows: DataFrame, rules: DataFrame, given: str, implied: str) -> DataFrame:
    """``rows`` with the column ``{implied}_rule``: what the code in ``given`` implies, or NULL.

    The rules are sent to every task, so the codes must come from a small set.
    """
    own = rules.where(F.col("given") == given).select(F.col("code").alias("_code"), F.col("implies").alias(f"{implied}_rule"))
    return rows.join(F.broadcast(own), F.col(given) == F.col("_code"), "left").drop("_code")
