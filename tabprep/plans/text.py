"""Text and CSV-line jobs: word counts, file statistics, CSV quote repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import blank_quote_runs
from tabprep.operators import csvlines, ranking, sketches, words
from tabprep.session import fresh_path
from tabprep.sources.files import csv_scan_headerless, parquet_sink, text_scan, text_sink
from tabprep.sources.tables import read_campaign_csv_lines, read_text_lines, table_path


def word_count_job(lines: DataFrame, output_path: str) -> DataFrame:
    """Count the words of a table of lines (``value``) and write the counts as a table;
    returns the written table by descending count."""
    parquet_sink(words.word_count(lines), output_path)
    return words.order_by_count(lines.sparkSession.read.parquet(output_path))


def word_count_files(spark: SparkSession, text_path: str, output_path: str) -> DataFrame:
    """Word counts of text files read as one row per line."""
    return word_count_job(text_scan(spark, text_path), output_path)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated word of the text lines."""
    src = table_path(tables_dir, "text_lines")
    return word_count_job(read_text_lines(spark, tables_dir), fresh_path(spark, "word_counts"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    counts = words.word_count(read_text_lines(spark, tables_dir))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_per_file(read_text_lines(spark, tables_dir))


def exact_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.distinct_word_totals(read_text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = words.words(read_text_lines(spark, tables_dir))
    return w.agg(sketches.approx_distinct("word").alias("distinct_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words from one pass of per-task frequency sketches."""
    estimates = sketches.top_values(words.words(read_text_lines(spark, tables_dir)), "word", k)
    return estimates.orderBy(F.desc("count_estimate"), F.asc("word")).select(
        "word", F.col("count_estimate").cast("double").alias("count_estimate")
    )


def word_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its rank by count and the share of all text that the words up to it
    cover, to choose a vocabulary size."""
    counts = words.word_count(read_text_lines(spark, tables_dir)).where("word != ''")
    ranked = ranking.global_ranks(counts, [F.desc("count"), F.asc("word")], F.col("count"))
    total = ranked.agg(F.max("running").alias("total"))
    return ranked.crossJoin(F.broadcast(total)).select("word", "count", "rank", (F.col("running") / F.col("total")).alias("coverage"))


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.file_line_stats(read_text_lines(spark, tables_dir))


# --- CSV export lines ---------------------------------------------------------------


def repair_csv_job(spark: SparkSession, lines: DataFrame, text_dir: str) -> DataFrame:
    """Blank quote runs, save the repaired lines as a text folder (which must not exist
    yet), and read the folder back as headerless CSV with 14 positional fields.

    Each saved line carries its file path and line number as two leading CSV fields,
    so the parsed rows keep their keys.
    """
    repaired = csvlines.repair_lines(lines).withColumn("value", csvlines.strip_trailing_cr("value"))
    text_sink(csvlines.keyed_csv_text(repaired), "value", text_dir)
    schema = "file_path string, line_no bigint, " + csvlines.positional_schema()
    return csv_scan_headerless(spark, text_dir, schema=schema, line_break="\n")


def repair_csv_files(spark: SparkSession, src_path: str, dst_dir: str) -> DataFrame:
    """Blank quote runs in the lines of CSV text files, save them as a text folder (which
    must not exist yet) and read that folder back as headerless CSV: ``_c0, _c1, ...``;
    a header line comes back as a data row."""
    lines = text_scan(spark, src_path)
    repaired = lines.select(blank_quote_runs("value").alias("value")).filter(F.col("value") != "")
    text_sink(repaired, "value", dst_dir)
    return csv_scan_headerless(spark, dst_dir)


def csv_quote_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_csv_job(spark, read_campaign_csv_lines(spark, tables_dir), fresh_path(spark, "repaired_csv"))


def csv_field_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = csvlines.field_counts(csvlines.repair_lines(read_campaign_csv_lines(spark, tables_dir)))
    return counts.filter(F.col("field_count") != csvlines.CAMPAIGN_CSV_FIELDS)


def csv_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvlines.header_rows(read_campaign_csv_lines(spark, tables_dir))
