import os

from pyspark.sql import functions as F

from tabprep.plans import campaign_model, campaign_scoring, campaigns
from tabprep.sources.files import parquet_sink
from tabprep.sources.tables import read_campaign_csv_lines


def test_new_export_files_are_scored_once(spark, sf001, scratch):
    campaign_model.goal_log_run(spark, sf001)
    model = campaign_model.goal_log_location(spark, sf001)
    lines = read_campaign_csv_lines(spark, sf001)
    out = os.path.join(scratch, "scores")
    assert campaign_scoring.score_exports_job(lines.where("false"), model, out).count() == 0

    names = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    first = campaign_scoring.score_exports_job(lines.where(F.col("file_path") == names[0]), model, out).collect()
    assert first and {r["file_path"] for r in first} == {names[0]}

    # A run that broke off before its list of files was written.
    lost = spark.createDataFrame([("x.csv", 1, "lost", 0.5, 1.0)], "file_path string, line_no long, project_id string, probability_1 double, prediction double")
    parquet_sink(lost, f"{out}/scores/run=rlost")

    scores = campaign_scoring.score_exports_job(lines, model, out).cache()
    assert set(first) <= set(scores.collect())
    runs = sorted(os.listdir(f"{out}/scores"))
    again = campaign_scoring.score_exports_job(lines, model, out)
    assert sorted(os.listdir(f"{out}/scores")) == runs and again.exceptAll(scores).count() == scores.exceptAll(again).count() == 0

    # Every usable record has one score, and those without an outcome are among them.
    want = campaigns.prepare_campaign_exports_job(lines, f"{scratch}/all", f"{scratch}/rejected", decided=False)
    keys = ["file_path", "line_no"]
    assert scores.count() == want.count() == scores.join(want, keys).count()
    assert want.where("final_status is null or final_status not in (0, 1)").count() > 0
    rejected = campaign_scoring.stored(spark, out, "rejected").select(keys)
    assert sorted(rejected.collect()) == sorted(spark.read.parquet(f"{scratch}/rejected").select(keys).collect())
    assert scores.where("probability_1 < 0 or probability_1 > 1 or (probability_1 > 0.3) != (prediction = 1)").count() == 0
