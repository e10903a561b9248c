"""Streaming jobs over campaign export records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.codes import repair_country
from tabprep.functions.time import utc_date
from tabprep.functions.values import lenient_int
from tabprep.operators import cleaning, snapshot
from tabprep.session import fresh_path
from tabprep.sources.files import parquet_sink
from tabprep.streaming.common import file_stream, run_to_end, table_stream_source, use_rocksdb_state

LATE_AFTER_SECONDS = 30 * 86400


def prepare_campaigns_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                             glob: str | None = None, max_files_per_trigger: int | None = None,
                             schema=None, trigger: dict | None = None) -> DataFrame:
    """Clean records as they arrive and append them to the prepared table.

    Cleaning is row-local, so each record is handled on its own; the file sink commits
    each batch once, so restarts neither lose nor repeat rows.
    """
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)
    writer = (cleaning.prepare_campaigns(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    run_to_end(writer, output_dir, trigger)
    return spark.read.parquet(output_dir)


def latest_snapshot_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None,
                           schema=None, trigger: dict | None = None) -> DataFrame:
    """Upsert each batch of records into the stored current-state table.

    Batch n becomes table version n + 1, computed from the newest complete version
    below it, so a replayed batch rewrites the same version.
    """
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        snapshot.merge_latest(spark, table_dir, batch, version=batch_id + 1)

    run_to_end(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir), trigger=trigger)
    return snapshot.read_current(spark, table_dir)


def country_scoreboard(current: DataFrame) -> DataFrame:
    """Projects, successes and backers per repaired country, over current records that the
    cleaning would keep."""
    kept = current.where(F.size(cleaning.rejection_reasons()) == 0)
    backers = F.coalesce(F.sum(lenient_int("backers_count").cast("long")), F.lit(0).cast("long"))
    return kept.groupBy(repair_country("country", "currency").alias("country2")).agg(
        F.count("*").alias("projects"), F.count_if(lenient_int("final_status") == 1).alias("successes"), backers.alias("backers")
    )


def country_scoreboard_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                              glob: str | None = None, max_files_per_trigger: int | None = None,
                              schema=None, trigger: dict | None = None) -> DataFrame:
    """Keep the current-state table up to date and return the scoreboard over it.

    A newer record replaces its project's old one in that table, so what the old one
    contributed goes with it; meanwhile, ``country_scoreboard`` over
    ``snapshot.read_current`` gives the standings at any time.  With a ``schema``, the
    stream can start on an empty folder.
    """
    current = latest_snapshot_stream(spark, source_dir, table_dir, checkpoint_dir, glob, max_files_per_trigger, schema, trigger)
    return country_scoreboard(spark.createDataFrame([], schema) if current is None else current)


def late_row_quarantine_stream(spark: SparkSession, source_dir: str, main_dir: str, quarantine_dir: str,
                               checkpoint_dir: str, glob: str | None = None,
                               max_files_per_trigger: int | None = None,
                               schema=None, trigger: dict | None = None) -> DataFrame:
    """Route records exported more than thirty days after their last state change (or
    with an unreadable state change) to a quarantine table, the rest to the main table.

    Each batch is written to ``batch=<id>`` folders of both tables, which a replay of
    the batch overwrites with the same rows.
    """
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)
    lag = F.unix_seconds("exported_at") - lenient_int("state_changed_at").cast("long")
    tagged = stream.withColumn("lag_seconds", lag)
    late = F.col("lag_seconds").isNull() | (F.col("lag_seconds") > LATE_AFTER_SECONDS)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parquet_sink(batch.filter(~late).drop("lag_seconds"), f"{main_dir}/batch={batch_id}")
        parquet_sink(batch.filter(late), f"{quarantine_dir}/batch={batch_id}")
        batch.unpersist()

    run_to_end(tagged.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint_dir), trigger=trigger)
    return spark.read.parquet(quarantine_dir).select("project_id", "exported_at", "state_changed_at", "lag_seconds")


def daily_launch_counts_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               glob: str | None = None, max_files_per_trigger: int | None = None,
                               schema=None) -> DataFrame:
    """Running records and distinct projects per UTC launch day; late records count.

    Two stateful streams share the source: records per day, and first sightings of each
    (day, project) pair counted per day.  Both keep their state in the state store and
    write the full (small, one row per day) table per batch under ``batch=<id>``.
    """
    use_rocksdb_state(spark)
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)
    days = stream.select(utc_date(lenient_int("launched_at")).alias("launch_date"), "project_id")
    records = days.groupBy("launch_date").agg(F.count(F.lit(1)).alias("records"))
    projects = days.dropDuplicates(["launch_date", "project_id"]).groupBy("launch_date").agg(
        F.count(F.lit(1)).alias("projects"))

    def writer(name):
        def write(batch: DataFrame, batch_id: int) -> None:
            parquet_sink(batch, f"{table_dir}/{name}/batch={batch_id}")
        return write

    for name, agg in (("records", records), ("projects", projects)):
        run_to_end(agg.writeStream.outputMode("complete").foreachBatch(writer(name))
                   .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
    return daily_counts_table(spark, table_dir)


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == last).drop("batch")


def daily_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily table: the newest complete output of each counting stream."""
    r = _latest_batch(spark, f"{table_dir}/records")
    p = _latest_batch(spark, f"{table_dir}/projects")
    return r.join(p, r["launch_date"].eqNullSafe(p["launch_date"]), "full").select(
        F.coalesce(r["launch_date"], p["launch_date"]).alias("launch_date"),
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("projects", F.lit(0)).alias("projects"))


# --- registered queries over the campaign table -------------------------------------------


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = fresh_path(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def stream_prepare_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_stream_source(spark, tables_dir, "campaigns")
    out, ckpt = _paths(spark, "stream_prepared_campaigns")
    return prepare_campaigns_stream(spark, source["source_dir"], out, ckpt, glob=source.get("glob"))


def stream_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_stream_source(spark, tables_dir, "campaigns")
    out, ckpt = _paths(spark, "stream_campaign_current")
    return latest_snapshot_stream(spark, source["source_dir"], out, ckpt, glob=source.get("glob"))


def stream_country_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_stream_source(spark, tables_dir, "campaigns")
    out, ckpt = _paths(spark, "stream_country_scoreboard")
    return country_scoreboard_stream(spark, source["source_dir"], out, ckpt, glob=source.get("glob"))


def stream_late_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_stream_source(spark, tables_dir, "campaigns")
    out, ckpt = _paths(spark, "stream_late_rows")
    return late_row_quarantine_stream(spark, source["source_dir"], f"{out}/main", f"{out}/quarantine", ckpt, glob=source.get("glob"))


def stream_daily_launch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_stream_source(spark, tables_dir, "campaigns")
    out, ckpt = _paths(spark, "stream_daily_launches")
    return daily_launch_counts_stream(spark, source["source_dir"], out, ckpt, glob=source.get("glob"))
