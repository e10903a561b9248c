"""Stored quality profiles and ranks over whole tables."""

from pyspark.sql import functions as F

from tabprep.operators import features, ranking
from tabprep.plans import campaigns
from tests.oracle import duck

EXPORT_QUALITY_SQL = """
SELECT date_trunc('month', exported_at AT TIME ZONE 'UTC')::DATE AS m, {name} AS c, count(*) AS n,
       count(*) FILTER (WHERE coalesce({column}, '') IN ('', 'false')) AS missing,
       count(*) FILTER (WHERE {integer} AND coalesce({column}, '') NOT IN ('', 'false')
         AND try_cast(nullif(regexp_extract({column}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER) IS NULL) AS unreadable,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ('', 'false')) AS different
FROM campaigns GROUP BY 1
"""


def test_export_quality_in_portions_equals_a_full_profile(spark, sf001, scratch):
    con = duck(sf001)
    want = {}
    for c in campaigns.cleaning.CAMPAIGN_COLUMNS[:-1]:
        integer = str(c in campaigns.cleaning.CAMPAIGN_INT_COLUMNS)
        sql = EXPORT_QUALITY_SQL.format(name=f"'{c}'", column=f'"{c}"', integer=integer)
        want |= {(r[0], r[1]): r[2:] for r in con.execute(sql).fetchall()}
    export = spark.read.parquet(f"{sf001}/campaigns.parquet")
    part = F.pmod(F.xxhash64("project_id"), F.lit(3))
    for k in (0, 1, 1, 2):  # the second portion is delivered twice
        merged = campaigns.update_export_quality(spark, export.where(part == k), scratch, version=k + 1)
    for found in (merged.collect(), campaigns.campaign_export_quality(spark, sf001).collect()):
        assert len(found) == len(want)
        for r in found:
            n, missing, unreadable, different = want[r["export_month"], r["column_name"]]
            assert (r["rows"], r["missing"], r["unreadable"]) == (n, missing, unreadable)
            assert abs(r["distinct_estimate"] - different) <= max(1, 0.05 * different)


def test_ranks_within_columns_equal_the_frequency_index(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/campaigns.parquet")
    columns = {c: F.col(c) for c in ("country", "currency", "project_id")}
    want = features.frequency_index(cells, columns).where("value is not null").select("column_name", "value", "index", "count")
    long = cells.select(*columns).unpivot([], list(columns), "column_name", "value").where("value is not null")
    counts = long.groupBy("column_name", "value").count()
    ranked = ranking.ranks_within(counts, "column_name", [F.desc("count"), F.asc("value")])
    got = ranked.select("column_name", "value", F.col("rank").cast("int").alias("index"), "count")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_ranks_of_no_rows(spark):
    none = spark.createDataFrame([], "k string, n long")
    assert ranking.global_ranks(none, [F.asc("k")], F.col("n")).count() == 0
