"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.session import path_status
from tabprep.sources.tables import table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet", glob: str | None = None,
                max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A stream of the files arriving in ``source_dir`` (optionally only those matching
    ``glob``), read with the schema of the data already there unless one is given."""
    reader = spark.readStream.format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema is None:
        batch = spark.read.format(fmt)
        if glob:
            batch = batch.option("pathGlobFilter", glob)
        schema = batch.load(source_dir).schema
    return reader.schema(schema).load(source_dir)


def table_stream_source(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """Where a stream finds a table: its folder of part files, or the one file by name."""
    path = table_path(tables_dir, name)
    if path_status(spark, path) == "folder":
        return {"source_dir": path}
    return {"source_dir": tables_dir, "glob": f"{name}.parquet"}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, so large state spills to disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_to_end(writer, path: str | None = None, trigger: dict | None = None):
    """Start a query and wait for its end: by default it stops once everything available is
    processed; with another trigger, such as ``{"processingTime": "1 minute"}``, it runs
    until it is stopped."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
