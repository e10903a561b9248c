"""Running word counts over arriving text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import snapshot, words
from tabprep.session import fresh_path
from tabprep.streaming.common import file_stream, run_to_end, table_stream_source, use_rocksdb_state


def word_count_stream(spark: SparkSession, source_dir: str, totals_dir: str, checkpoint_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      schema=None, trigger: dict | None = None) -> DataFrame:
    """Maintain word totals as lines arrive.

    The totals live in the streaming state store (RocksDB, partitioned by word); each
    batch emits only the words whose totals changed and merges them into the stored table,
    which is compacted every few batches, so a reader never takes in all of them.  Totals
    only grow, so the current one is the largest seen per word.
    """
    use_rocksdb_state(spark)
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)
    totals = words.word_count(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot.merge_latest(spark, totals_dir, batch, version=batch_id + 1, reduce=largest_totals)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint_dir), trigger=trigger)
    return current_totals(spark, totals_dir)


def largest_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("word").agg(F.max("count").alias("count"))


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The stored totals, or no rows before the first batch."""
    stored = snapshot.current(spark, totals_dir, reduce=largest_totals)
    return spark.createDataFrame([], "word string, count bigint") if stored is None else stored


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_path(spark, "stream_word_counts")
    source = table_stream_source(spark, tables_dir, "text_lines")
    return word_count_stream(spark, totals_dir=f"{base}/totals", checkpoint_dir=f"{base}/checkpoint", **source)
