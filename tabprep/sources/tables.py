"""The raw tables as delivered: one Parquet dataset per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("campaigns", "campaign_csv_lines", "text_lines", "cover_train", "cover_test")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw campaign export records: 14 string columns and ``exported_at``."""
    return read_table(spark, tables_dir, "campaigns")


def read_campaign_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of campaign CSV export files: ``file_path, line_no, value``."""
    return read_table(spark, tables_dir, "campaign_csv_lines")


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text files: ``file_path, line_no, value``."""
    return read_table(spark, tables_dir, "text_lines")


def read_cover_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled land-cover survey cells, all columns as text."""
    return read_table(spark, tables_dir, "cover_train")


def read_cover_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey cells to classify, all columns as text."""
    return read_table(spark, tables_dir, "cover_test")
