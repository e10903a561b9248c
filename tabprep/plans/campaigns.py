"""Campaign jobs: profiling of the raw export, cleaning, and reports on the prepared rows.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.  Reports on
prepared campaigns apply the cleaning inline (a projection and a filter), so Catalyst
prunes the scan to the columns a report needs and no intermediate table is required.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.codes import repair_country, validate_currency
from tabprep.functions.values import MISSING_TOKEN, lenient_int, present
from tabprep.operators import cleaning, csvlines, csvrecords, profiling, quality_profile
from tabprep.session import fresh_path, versioned_path
from tabprep.sources.files import csv_scan, parquet_sink
from tabprep.sources.tables import read_campaign_csv_lines, read_campaigns, table_path

log = logging.getLogger(__name__)

# Text columns whose frequencies and summaries the cleaning profile inspects.
PROFILED_TEXT_COLUMNS = ["disable_communication", "country", "currency"]
# Integer columns whose frequencies the cleaning profile inspects.
PROFILED_INT_COLUMNS = ["state_changed_at", "backers_count"]
# Integer columns summarised by the numeric profile.
SUMMARISED_INT_COLUMNS = ["goal", "backers_count", "final_status"]


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned campaign rows, computed from the raw table."""
    return cleaning.prepare_campaigns(read_campaigns(spark, tables_dir))


# --- profile of the raw table -------------------------------------------------------


def schema_profile_report(raw: DataFrame, token: str = MISSING_TOKEN) -> profiling.Report:
    exprs, types = {}, {}
    for name, kind in raw.dtypes:
        if name in cleaning.CAMPAIGN_INT_COLUMNS:
            exprs[name], types[name] = lenient_int(name), "int"
        elif kind == "string":
            exprs[name], types[name] = present(name, token), "string"
        else:
            exprs[name], types[name] = F.col(name), kind
    return profiling.present_counts_report(exprs, types)


def schema_profile(raw: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Each column with its type after the integer reads and its count of present values."""
    return schema_profile_report(raw, token).run(raw)


def value_count_profile(raw: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    cols = {c: present(c, token) for c in PROFILED_TEXT_COLUMNS}
    cols.update({c: lenient_int(c) for c in PROFILED_INT_COLUMNS})
    return profiling.long_value_counts(raw, cols)


def write_profile(raw: DataFrame, profile_path: str) -> None:
    """Write the profile of a raw campaign table: shape, schema, summaries, frequencies.

    The four summary reports are global aggregates, so they are computed together in
    one pass whose single result row is kept and split into the reports; the frequency
    tables take one more pass.
    """
    summaries = {
        "shape": profiling.table_shape_report(raw),
        "schema": schema_profile_report(raw),
        "numeric_summary": profiling.numeric_summary_report({c: lenient_int(c) for c in SUMMARISED_INT_COLUMNS}),
        "string_summary": profiling.string_summary_report(PROFILED_TEXT_COLUMNS),
    }
    reports = profiling.one_pass_reports(raw, summaries)
    reports["value_counts"] = value_count_profile(raw)
    for name, report in reports.items():
        parquet_sink(report if name == "value_counts" else report.coalesce(1), f"{profile_path}/{name}")


def prepare_campaigns_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    profile_path: str | None = None,
    input_format: str = "parquet",
    multi_line: bool = False,
    escape: str | None = None,
    schema=None,
) -> DataFrame:
    """Profile a raw campaign export, clean it and write the prepared Parquet table.

    ``input_format`` is ``parquet`` or ``csv`` (a CSV export with a header, read with
    the ``false`` missing-value token).  For CSV, ``multi_line`` lets quoted fields hold
    line breaks, at the cost of one task per file unless quotes are doubled; ``escape`` is
    the character before a quote inside a quoted field, a backslash unless given; ``schema``
    saves reading the header.  Returns the prepared table as written.
    """
    raw = csv_scan(spark, input_path, schema=schema, multi_line=multi_line, escape=escape) if input_format == "csv" else spark.read.parquet(input_path)
    if profile_path:
        write_profile(raw, profile_path)
    parquet_sink(cleaning.prepare_campaigns(raw), output_path)
    return spark.read.parquet(output_path)


CAMPAIGN_KEY = "prj[0-9]{12},"


def prepare_campaign_exports_job(lines: DataFrame, output_path: str, rejected_path: str, decided: bool = True) -> DataFrame:
    """Parse CSV export lines ``(file_path, line_no, value)``, clean the records and write them.

    Unlike a CSV scan, this copes with quotes that a broken record leaves open, and reads one
    large file with many tasks.  Records that are broken or have the wrong number of fields
    go to ``rejected_path`` with their file, first line and text.  Returns the prepared
    table as written, which keeps ``file_path`` and ``line_no``.  Without ``decided``, it also
    holds campaigns that have no outcome yet.
    """
    columns = csvlines.CAMPAIGN_CSV_HEADER.split(",")
    records = csvrecords.csv_records(lines, csvlines.CAMPAIGN_CSV_HEADER, CAMPAIGN_KEY).persist(StorageLevel.DISK_ONLY)
    complete = F.coalesce(F.size("fields") == len(columns), F.lit(False))
    reason = F.when(F.col("fields").isNull(), "broken_quotes").otherwise("field_count")
    parquet_sink(records.where(~complete).select("file_path", "line_no", reason.alias("reason"), "record"), rejected_path)
    keys = ("file_path", "line_no")
    raw = records.where(complete).select(*keys, *[F.col("fields")[k].alias(c) for k, c in enumerate(columns)])
    parquet_sink(cleaning.prepare_campaigns(raw, keys=keys, decided=decided), output_path)
    records.unpersist()
    return lines.sparkSession.read.parquet(output_path)


def prepare_campaign_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared campaigns read from the raw lines of CSV export files."""
    out, rejected = (fresh_path(spark, job) for job in ("prepared_exports", "rejected_exports"))
    return prepare_campaign_exports_job(read_campaign_csv_lines(spark, tables_dir), out, rejected)


# Inputs whose prepared table this session has written, so that later jobs of the same
# session (training, scoring) read it instead of writing it again.
_PREPARED: set[tuple] = set()


def prepared_location(spark: SparkSession, tables_dir: str) -> str:
    return versioned_path(spark, "prepared_campaigns", table_path(tables_dir, "campaigns"))


def prepare_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the campaign table into the prepared table the success model trains on."""
    src = table_path(tables_dir, "campaigns")
    out, profile = (fresh_path(spark, job) for job in ("prepared_campaigns", "campaign_profile"))
    return prepare_campaigns_job(spark, src, out, profile_path=profile)


def ensure_prepared(spark: SparkSession, tables_dir: str) -> str:
    """Location of the prepared table, written once per session and input."""
    src = table_path(tables_dir, "campaigns")
    path = prepared_location(spark, tables_dir)
    key = (spark.sparkContext.applicationId, path)
    if key not in _PREPARED:
        prepare_campaigns_job(spark, src, path)
        _PREPARED.add(key)
    return path


def prepare_campaigns_draft_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The earlier cleaning variant, written as a Parquet table."""
    parquet_sink(cleaning.prepare_campaigns_draft(spark.read.parquet(input_path)), output_path)
    return spark.read.parquet(output_path)


def prepare_campaigns_draft(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(tables_dir, "campaigns")
    return prepare_campaigns_draft_job(spark, src, fresh_path(spark, "prepared_campaigns_draft"))


def campaign_row_validation_job(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine raw records that break a cleaning rule; returns (quarantined rows,
    counts per reason), both read from the written quarantine table."""
    parquet_sink(cleaning.quarantine_campaigns(spark.read.parquet(input_path)), quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    counts = cleaning.reason_counts(quarantined)
    log.info("quarantined rows per reason: %s", sorted(tuple(r) for r in counts.collect()))
    return quarantined, counts


def campaign_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = table_path(tables_dir, "campaigns")
    quarantined, _ = campaign_row_validation_job(spark, src, fresh_path(spark, "campaign_quarantine"))
    return quarantined


# --- registered reports -----------------------------------------------------------


def campaign_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_shape(read_campaigns(spark, tables_dir))


def campaign_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_profile(read_campaigns(spark, tables_dir))


def campaign_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    return profiling.numeric_summary(raw, {c: lenient_int(c) for c in SUMMARISED_INT_COLUMNS})


def campaign_string_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.string_summary(read_campaigns(spark, tables_dir), PROFILED_TEXT_COLUMNS)


def campaign_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_count_profile(read_campaigns(spark, tables_dir))


def final_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    return profiling.value_counts(raw, lenient_int("final_status"), "final_status").orderBy(
        F.desc("count"), F.asc_nulls_first("final_status")
    )


def country_currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    return profiling.pair_counts(
        raw, present("country").alias("country"), present("currency").alias("currency")
    ).orderBy(F.desc("count"), F.asc_nulls_first("country"), F.asc_nulls_first("currency"))


def repaired_country_currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    return profiling.pair_counts(
        raw,
        repair_country("country", "currency").alias("country2"),
        validate_currency("currency").alias("currency2"),
    ).orderBy(F.desc("count"), F.asc_nulls_first("country2"), F.asc_nulls_first("currency2"))


def currency_where_country_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir).filter(present("country").isNull())
    return profiling.value_counts(raw, present("currency"), "currency").orderBy(
        F.desc("count"), F.asc_nulls_first("currency")
    )


def distinct_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    return profiling.distinct_values(raw, [lenient_int("deadline").alias("deadline")])


def keyword_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct campaigns per hyphen-separated keyword term.

    Counted first per (term, project) and then per term, so the distinct count needs
    no second expansion of the data and a frequent term is pre-aggregated map-side.
    """
    raw = read_campaigns(spark, tables_dir)
    kw = present("keywords")
    terms = raw.filter(kw.isNotNull()).select(
        "project_id", F.explode(F.split(F.lower(kw), "-", -1)).alias("term")
    ).filter(F.col("term") != "")
    per_project = terms.groupBy("term", "project_id").count()
    return per_project.groupBy("term").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("campaigns")
    )


def infer_campaign_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_campaigns(spark, tables_dir)
    text_cols = [n for n, t in raw.dtypes if t == "string"]
    return profiling.infer_types(raw, text_cols)


def cast_campaign_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_campaign_ints(read_campaigns(spark, tables_dir))


def campaign_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.time_features(read_campaigns(spark, tables_dir))


def repair_country_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repair_codes(read_campaigns(spark, tables_dir))


def campaign_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.campaign_fill_defaults(read_campaigns(spark, tables_dir))


def status_filter_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose outcome is failure or success, selected by a SQL text predicate."""
    raw = read_campaigns(spark, tables_dir).select(
        "project_id", "exported_at", lenient_int("final_status").alias("final_status")
    )
    return cleaning.filter_sql(raw, "final_status = 0 or final_status = 1")


def desc_quote_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repair_desc_quotes(read_campaigns(spark, tables_dir))


def success_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepared(spark, tables_dir)
    return (
        p.groupBy("country2")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.count_if(F.col("final_status") == 1).alias("successes"),
            F.avg("goal").alias("avg_goal"),
        )
        .select(
            "country2", "campaigns", "successes",
            (F.col("successes") / F.col("campaigns")).alias("success_rate"), "avg_goal",
        )
        .orderBy(F.desc("campaigns"), F.asc_nulls_first("country2"))
    )


def campaign_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepared(spark, tables_dir)
    return (
        p.groupBy("days_campaign")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.avg((F.col("final_status") == 1).cast("double")).alias("success_rate"),
        )
        .orderBy("days_campaign")
    )


def goal_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepared(spark, tables_dir)
    return (
        p.groupBy("final_status")
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.avg("goal").alias("avg_goal"),
            F.min("goal").alias("min_goal"),
            F.max("goal").alias("max_goal"),
            F.avg("days_campaign").alias("avg_days"),
            F.avg("hours_prepa").alias("avg_hours_prepa"),
        )
        .orderBy("final_status")
    )


def campaign_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(prepared(spark, tables_dir), 20, cleaning.PREPARED_COLUMNS)


def success_rate_by_goal_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate of prepared campaigns per order of magnitude of the goal
    (band k holds goals in [10^k, 10^(k+1))), ascending by band."""
    p = prepared(spark, tables_dir)
    band = (F.length(F.col("goal").cast("string")) - 1).alias("goal_band")
    return (
        p.groupBy(band)
        .agg(
            F.count(F.lit(1)).alias("campaigns"),
            F.count_if(F.col("final_status") == 1).alias("successes"),
            F.avg("goal").alias("avg_goal"),
        )
        .select("goal_band", "campaigns", "successes",
                (F.col("successes") / F.col("campaigns")).alias("success_rate"), "avg_goal")
        .orderBy("goal_band")
    )


def campaign_copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records delivered more than once: one row per (project_id, exported_at)
    with more than one row, and the number of rows.  Such rows are copies of one record,
    so this sizes the de-duplication a current-state table performs."""
    raw = read_campaigns(spark, tables_dir)
    return (
        raw.groupBy("project_id", "exported_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def update_export_quality(spark: SparkSession, export: DataFrame, store: str, version: int | None = None) -> DataFrame:
    """Profile one raw campaign export and merge it into the monthly profile kept at ``store``.

    Earlier exports are not read again.  ``version`` numbers the export; adding it once more
    under the same number changes nothing.
    """
    columns = [c for c in cleaning.CAMPAIGN_COLUMNS if c != "exported_at"]
    profile = quality_profile.column_profile(export, columns, cleaning.CAMPAIGN_INT_COLUMNS, "exported_at")
    merged = quality_profile.readable(quality_profile.update_profile(spark, store, profile, version))
    return merged.withColumnRenamed("month", "export_month")


def campaign_export_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and distinct values of each campaign column per month of export."""
    return update_export_quality(spark, read_campaigns(spark, tables_dir), fresh_path(spark, "export_quality"))
