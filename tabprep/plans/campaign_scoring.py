"""Success scores of campaigns in new export files, before their outcome is known."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.plans import campaign_model, campaigns
from tabprep.session import fresh_path, path_status
from tabprep.sources.files import parquet_sink
from tabprep.sources.tables import read_campaign_csv_lines


def score_exports_job(lines: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Score the records of all export files that ``output_path`` has no scores of yet.

    ``lines`` are CSV lines ``(file_path, line_no, value)``; the saved model is loaded, not
    trained.  Every run adds a folder ``run=<id>`` to three tables: ``prepared`` and
    ``scores`` with the records, and ``rejected`` with those that cannot be read.  Its list
    of files goes to ``files`` last, and only runs listed there count, so a run that broke off
    is done again and leaves no scores behind.  Two runs must not overlap in time.  Returns
    the scores of all files so far.  No lines give no scores.
    """
    spark = lines.sparkSession
    root, run = output_path.rstrip("/"), f"r{uuid.uuid4().hex}"
    first = path_status(spark, f"{root}/files") == "missing"
    if not first:
        lines = lines.join(finished_files(spark, root), "file_path", "left_anti")
    files = lines.select("file_path").distinct()
    if first or not files.isEmpty():
        prepared = campaigns.prepare_campaign_exports_job(
            lines, f"{root}/prepared/run={run}", f"{root}/rejected/run={run}", decided=False
        )
        scored = campaign_model.positive_scores(PipelineModel.load(model_path).transform(campaign_model.with_label(prepared)))
        parquet_sink(scored.select("file_path", "line_no", "project_id", "probability_1", "prediction"), f"{root}/scores/run={run}")
        parquet_sink(files.coalesce(1), f"{root}/files/run={run}")  # one file appears whole or not at all
    return stored(spark, root, "scores")


def finished_files(spark: SparkSession, output_path: str) -> DataFrame:
    """``(file_path, run)`` of every file that has been scored."""
    return spark.read.schema("file_path string, run string").parquet(f"{output_path}/files")


def stored(spark: SparkSession, output_path: str, table: str) -> DataFrame:
    """The rows that finished runs wrote to ``prepared``, ``scores`` or ``rejected``."""
    runs = finished_files(spark, output_path).select("run").distinct()
    return spark.read.parquet(f"{output_path}/{table}").join(runs, "run", "left_semi").drop("run")


def score_campaign_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of success of every campaign in the raw CSV export files."""
    campaign_model.goal_log_run(spark, tables_dir)
    model = campaign_model.goal_log_location(spark, tables_dir)
    return score_exports_job(read_campaign_csv_lines(spark, tables_dir), model, fresh_path(spark, "export_scores"))
