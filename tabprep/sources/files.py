"""File readers and writers with the options the jobs rely on.

CSV exports are read with a header and the missing-value token ``false`` read as NULL.
``escape`` is exposed because Spark's default backslash escape misreads fields whose
inner quotes are doubled, which is what standard CSV writers produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabprep.functions.values import MISSING_TOKEN
from tabprep.sources.spanning import csv_scan_spanning


def csv_scan(
    spark: SparkSession,
    path: str,
    null_token: str = MISSING_TOKEN,
    escape: str | None = None,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """CSV with a header; every column a string unless a schema is given.

    ``multi_line`` lets quoted fields hold line breaks.  With the escape ``"``, which
    standard CSV uses, large files are still read by many tasks; with any other one each
    file is read whole by one task, so keep that for exports of moderate file size.
    """
    reader = spark.read.option("header", True).option("nullValue", null_token).option("multiLine", multi_line)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.csv(path)
    return csv_scan_spanning(spark, path, table.schema, null_token) if multi_line and escape == '"' else table


def csv_scan_inferred(
    spark: SparkSession, path: str, null_token: str = MISSING_TOKEN, escape: str | None = None
) -> DataFrame:
    """CSV with a header and inferred column types (costs one extra pass over the data)."""
    reader = spark.read.option("header", True).option("nullValue", null_token).option("inferSchema", True)
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(path)


def csv_scan_headerless(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        line_break: str | None = None) -> DataFrame:
    """CSV without a header: positional columns ``_c0, _c1, ...``; a header line is data.

    Lines end at any of the usual line breaks, or only at ``line_break`` if it is given.
    """
    reader = spark.read
    if line_break is not None:
        reader = reader.option("lineSep", line_break)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files: ``value string``."""
    return spark.read.text(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing any previous one at the path."""
    df.write.mode("overwrite").parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV part files with a header, replacing any previous output at the path.
    Values are written as they are: no trimming of leading or trailing spaces."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def text_sink(df: DataFrame, col: str, path: str) -> None:
    """Write one string column as text lines; fails if the folder already exists."""
    df.select(col).write.mode("errorifexists").text(path)
