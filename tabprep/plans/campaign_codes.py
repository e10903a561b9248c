"""Repair of campaign country and currency codes by rules that the records themselves show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.codes import bare_code
from tabprep.operators.code_rules import apply_rules, learn_rules
from tabprep.session import fresh_path
from tabprep.sources.files import parquet_sink
from tabprep.sources.tables import read_campaigns


def found_codes(raw: DataFrame) -> DataFrame:
    """The codes each record holds; a country code may have slipped into the currency field."""
    return raw.select(
        "project_id", "exported_at",
        F.coalesce(bare_code("country", 2), bare_code("currency", 2)).alias("country"),
        bare_code("currency", 3).alias("currency"),
    )


def code_repair_job(raw: DataFrame, rules_path: str, min_percent: int = 95) -> DataFrame:
    """Learn the rules, write them with their shares to ``rules_path``, and fill missing codes by them.

    Copies of a record count once.  A currency that many countries share implies none.  There
    are at most 26 ** 2 country and 26 ** 3 currency codes, so the rules stay small however
    many records there are.
    """
    found = found_codes(raw)
    both = found.where("country is not null and currency is not null").distinct()
    rules = learn_rules(both, "country", "currency", min_percent).union(learn_rules(both, "currency", "country", min_percent))
    parquet_sink(rules, rules_path)
    rules = raw.sparkSession.read.parquet(rules_path)
    ruled = apply_rules(apply_rules(found, rules, "country", "currency"), rules, "currency", "country")
    return ruled.select(
        "project_id", "exported_at",
        F.coalesce("country", "country_rule").alias("country"),
        F.coalesce("currency", "currency_rule").alias("currency"),
        (F.col("country").isNull() & F.col("country_rule").isNotNull()).alias("country_learnt"),
        (F.col("currency").isNull() & F.col("currency_rule").isNotNull()).alias("currency_learnt"),
    )


def campaign_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign record with its country and currency, missing ones filled where the other tells them."""
    return code_repair_job(read_campaigns(spark, tables_dir), fresh_path(spark, "campaign_code_rules"))
