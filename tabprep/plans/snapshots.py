"""Current-state and export-timing jobs over the campaign export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.time import utc_date
from tabprep.functions.values import lenient_int
from tabprep.operators import sketches, snapshot
from tabprep.plans import campaigns
from tabprep.session import fresh_path
from tabprep.sources.tables import read_campaigns

# Quantile levels of the goal report.
GOAL_QUANTILES = [0.25, 0.5, 0.75, 0.99]


def campaign_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all export records into a new current-state table and return it."""
    return snapshot.merge_latest(spark, fresh_path(spark, "campaign_current"), read_campaigns(spark, tables_dir))


def campaign_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every campaign with the period in which it held."""
    return snapshot.merge_history(spark, fresh_path(spark, "campaign_history"), read_campaigns(spark, tables_dir))


def launches_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects per UTC launch month, from the latest record of each project."""
    needed = ["project_id", "exported_at", "state_changed_at", "launched_at", "final_status", "goal"]
    latest = snapshot.latest_records(read_campaigns(spark, tables_dir).select(needed))
    launched = lenient_int("launched_at")
    month = F.date_format(utc_date(launched), "yyyy-MM")
    return (
        latest.groupBy(month.alias("launch_month"))
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.count_if(lenient_int("final_status") == 1).alias("succeeded"),
            F.coalesce(F.sum(lenient_int("goal").cast("long")), F.lit(0)).cast("long").alias("total_goal"),
        )
        .orderBy(F.asc_nulls_first("launch_month"))
    )


def export_lag_seconds(df: DataFrame):
    """Seconds from the last state change to the export (NULL when unreadable)."""
    return F.unix_seconds("exported_at") - lenient_int("state_changed_at").cast("long")


def late_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    lag = export_lag_seconds(raw)
    days = F.floor(lag / F.lit(86400))
    bucket = (
        F.when(lag.isNull(), "unreadable")
        .when(lag < 0, "negative")
        .when(days == 0, "0")
        .when(days == 1, "1")
        .when(days <= 6, "2-6")
        .when(days <= 29, "7-29")
        .otherwise("30+")
    )
    per_project = raw.groupBy(bucket.alias("bucket"), "project_id").count()
    return per_project.groupBy("bucket").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("projects")
    )


def approx_distinct_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    day = utc_date(F.unix_seconds("exported_at"))
    return raw.groupBy(day.alias("export_date")).agg(sketches.approx_distinct("project_id").alias("projects"))


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = campaigns.prepared(spark, tables_dir)
    qs = p.groupBy("country2").agg(sketches.approx_quantiles("goal", GOAL_QUANTILES).alias("v"))
    levels = F.array(*[F.lit(q) for q in GOAL_QUANTILES])
    return qs.select("country2", F.posexplode("v").alias("i", "goal_q")).select(
        "country2", F.element_at(levels, F.col("i") + 1).cast("double").alias("q"), F.col("goal_q").cast("int")
    )
