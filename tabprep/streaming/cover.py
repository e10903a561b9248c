"""Scoring survey cells with the saved cover model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.values import present
from tabprep.plans import cover, cover_model
from tabprep.session import fresh_path, is_complete
from tabprep.streaming.common import file_stream, run_to_end, table_stream_source


def score_cover_stream(spark: SparkSession, source_dir: str, model_path: str, output_dir: str,
                       checkpoint_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       schema=None, trigger: dict | None = None) -> DataFrame:
    """Load the saved model (no refit) and append Id and Cover_Type of arriving cells."""
    model = PipelineModel.load(model_path)
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger, schema=schema)
    cells = stream.select(*[present(c).alias(c) if t == "string" else F.col(c) for c, t in stream.dtypes])
    scored = cover_model.score_cells(model, cells, cover.NUMERIC_COLUMNS)
    run_to_end(scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
               .outputMode("append"), output_dir, trigger)
    return spark.read.parquet(output_dir)


def stream_score_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = cover_model.model_location(spark, tables_dir)
    if not is_complete(spark, model):
        cover_model.cover_run(spark, tables_dir)
    base = fresh_path(spark, "stream_cover_scores")
    source = table_stream_source(spark, tables_dir, "cover_test")
    return score_cover_stream(spark, model_path=model, output_dir=f"{base}/out", checkpoint_dir=f"{base}/checkpoint", **source)
