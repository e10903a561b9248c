"""Results follow their input: replaced tables, repeated calls, folders of part files."""

import os

import pytest
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int
from tabprep.operators import sketches
from tabprep.operators.csvlines import strip_trailing_cr
from tabprep.operators.text_features import term_statistics
from tabprep.plans import campaigns, snapshots, text
from tabprep.streaming import campaigns as campaign_streams
from tabprep.streaming import words as word_streams


@pytest.fixture
def replaceable(spark, sf0001, tmp_path):
    """A folder of tables and a function that writes a part of the campaigns table anew."""
    source = spark.read.parquet(os.path.join(sf0001, "campaigns.parquet"))

    def put(condition: str) -> str:
        source.where(condition).repartition(3).write.mode("overwrite").parquet(str(tmp_path / "campaigns.parquet"))
        return str(tmp_path)

    return put


def test_a_replaced_table_gives_new_results(spark, replaceable):
    tables = replaceable("exported_at < '2013-01-01'")
    early = spark.read.parquet(campaigns.ensure_prepared(spark, tables)).count()
    projects = snapshots.campaign_latest_snapshot(spark, tables).count()
    tables = replaceable("true")
    assert spark.read.parquet(campaigns.ensure_prepared(spark, tables)).count() > early
    raw = spark.read.parquet(f"{tables}/campaigns.parquet")
    assert snapshots.campaign_latest_snapshot(spark, tables).count() == raw.select("project_id").distinct().count() > projects


def test_a_second_call_leaves_the_first_result_readable(spark, sf0001):
    first = campaigns.prepare_campaigns(spark, sf0001)
    second = campaigns.prepare_campaigns(spark, sf0001)
    assert first.count() == second.count() > 0


def test_streams_read_a_table_stored_as_a_folder(spark, replaceable, sf0001):
    tables = replaceable("true")
    streamed = campaign_streams.stream_prepare_campaigns(spark, tables)
    assert streamed.count() == campaigns.prepare_campaigns(spark, tables).count()
    spark.read.parquet(f"{sf0001}/text_lines.parquet").repartition(3).write.parquet(f"{tables}/text_lines.parquet")
    counted = word_streams.stream_word_count(spark, tables).select("word", "count")
    assert counted.exceptAll(text.word_count(spark, sf0001).select("word", "count")).count() == 0


def test_equally_frequent_words_keep_estimates(spark):
    words = spark.range(20_000, numPartitions=2).select(F.concat(F.lit("w"), "id").alias("word"))
    found = sketches.top_values(words, "word", 100).collect()
    assert len(found) == 100
    assert all(abs(1 - r["count_estimate"]) <= 20_000 * 3.5 / 100_000 for r in found)


def test_a_line_break_after_digits_is_no_integer(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("12.5\n",)], "v string")
    assert [r[0] for r in rows.select(lenient_int("v")).collect()] == [12, None, None, None]


def test_only_the_last_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "v string")
    assert [r[0] for r in rows.select(strip_trailing_cr("v")).collect()] == ["a\r", "a", "a\r\n"]


def test_a_carriage_return_inside_a_csv_line_keeps_the_row_whole(spark, tmp_path):
    lines = spark.createDataFrame([("f.csv", 1, "p1,one\rtwo,x\r"), ("f.csv", 2, "p2,b,y")], "file_path string, line_no long, value string")
    rows = text.repair_csv_job(spark, lines, str(tmp_path / "out")).orderBy("line_no").collect()
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in rows] == [("f.csv", 1, "p1", "one\rtwo", "x"), ("f.csv", 2, "p2", "b", "y")]


def test_term_statistics_count_terms_and_rows(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), (["a"],), ([],)], "terms array<string>")
    found = {r["term"]: (r["total_count"], r["doc_freq"]) for r in term_statistics(rows).collect()}
    assert found == {"a": (2, 2), "b": (2, 1)}


def test_csv_with_doubled_quotes_prepares(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet").limit(50).drop("exported_at")
    raw = raw.withColumn("desc", F.lit('say "hello", twice'))
    raw.write.option("header", True).option("escape", '"').option("nullValue", "false").csv(str(tmp_path / "csv"))
    from_csv = campaigns.prepare_campaigns_job(spark, str(tmp_path / "csv"), str(tmp_path / "a"), input_format="csv", escape='"')
    assert from_csv.count() > 0
    assert from_csv.where(F.col("text").contains('say "hello", twice')).count() == from_csv.count()
