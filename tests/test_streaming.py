import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabprep.operators import cleaning, snapshot, words
from tabprep.streaming import campaigns as SC
from tabprep.streaming import words as SW


def _split_files(src_table: str, out_dir: str, parts: int, order: str | None):
    t = pq.read_table(src_table)
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


@pytest.fixture
def campaign_stages(sf0001, scratch):
    """Campaign records split into six files in export order, fed in two rounds."""
    staged = _split_files(os.path.join(sf0001, "campaigns.parquet"), os.path.join(scratch, "all"), 6, "exported_at")
    land = os.path.join(scratch, "landing")
    os.makedirs(land)

    def feed(k):
        for p in staged[:k]:
            target = os.path.join(land, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
    return land, feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_prepare_stream_restarts_without_loss_or_duplicates(spark, sf0001, scratch, campaign_stages):
    land, feed = campaign_stages
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed(3)
    SC.prepare_campaigns_stream(spark, land, out, ckpt, max_files_per_trigger=1)
    SC.prepare_campaigns_stream(spark, land, out, ckpt, max_files_per_trigger=1)
    feed(6)
    got = SC.prepare_campaigns_stream(spark, land, out, ckpt, max_files_per_trigger=2)
    want = cleaning.prepare_campaigns(spark.read.parquet(f"{sf0001}/campaigns.parquet"))
    assert _same(got, want)


def test_latest_snapshot_stream_equals_batch_merge(spark, sf0001, scratch, campaign_stages):
    land, feed = campaign_stages
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feed(2)
    SC.latest_snapshot_stream(spark, land, table, ckpt, max_files_per_trigger=1)
    feed(6)
    got = SC.latest_snapshot_stream(spark, land, table, ckpt, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    assert _same(got, snapshot.latest_records(raw))
    again = snapshot.merge_latest(spark, table, raw.limit(50))
    assert _same(again, got)


def test_country_scoreboard_stream(spark, sf0001, scratch, campaign_stages):
    land, feed = campaign_stages
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    empty = SC.country_scoreboard_stream(spark, land, table, ckpt, schema=raw.schema)
    assert empty.count() == 0
    for k in (2, 6):
        feed(k)
        got = SC.country_scoreboard_stream(spark, land, table, ckpt, max_files_per_trigger=1, schema=raw.schema)
    kept = cleaning.prepare_campaigns(snapshot.latest_records(raw))
    want = kept.groupBy("country2").agg(F.count("*").alias("projects"), F.count_if(F.col("final_status") == 1).alias("successes"))
    assert _same(got.drop("backers"), want)
    assert got.where("backers is null or backers < 0").count() == 0
    assert _same(SC.stream_country_scoreboard(spark, sf0001), got)


def test_late_quarantine_stream(spark, sf0001, scratch, campaign_stages):
    land, feed = campaign_stages
    feed(6)
    got = SC.late_row_quarantine_stream(spark, land, os.path.join(scratch, "main"), os.path.join(scratch, "q"),
                                        os.path.join(scratch, "ckpt"), max_files_per_trigger=2)
    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    lag = F.unix_seconds("exported_at") - cleaning.lenient_int("state_changed_at").cast("long")
    want = raw.select("project_id", "exported_at", "state_changed_at", lag.alias("lag_seconds")).filter(
        F.col("lag_seconds").isNull() | (F.col("lag_seconds") > 30 * 86400))
    assert _same(got, want)
    main = spark.read.parquet(os.path.join(scratch, "main"))
    assert main.count() + got.count() == raw.count()


def test_daily_launch_counts_stream(spark, sf0001, scratch, campaign_stages):
    land, feed = campaign_stages
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ckpt")
    feed(3)
    SC.daily_launch_counts_stream(spark, land, table, ckpt, max_files_per_trigger=1)
    feed(6)
    got = SC.daily_launch_counts_stream(spark, land, table, ckpt, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    day = F.date_from_unix_date(F.floor(cleaning.lenient_int("launched_at") / 86400).cast("int"))
    want = raw.groupBy(day.alias("launch_date")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("project_id").alias("projects"))
    assert _same(got, want)


def test_word_count_stream_equals_batch(spark, sf0001, scratch):
    staged = _split_files(os.path.join(sf0001, "text_lines.parquet"), os.path.join(scratch, "lines"), 4, None)
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    totals, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    for p in staged[:2]:
        os.link(p, os.path.join(land, os.path.basename(p)))
    SW.word_count_stream(spark, land, totals, ckpt, max_files_per_trigger=1)
    for p in staged[2:]:
        os.link(p, os.path.join(land, os.path.basename(p)))
    got = SW.word_count_stream(spark, land, totals, ckpt, max_files_per_trigger=1)
    want = words.word_count(spark.read.parquet(f"{sf0001}/text_lines.parquet"))
    assert _same(got, want)
