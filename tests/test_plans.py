"""Physical-plan checks: what Spark will actually run for the main jobs."""

from tabprep.operators import cleaning
from tabprep.plans import campaigns, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_without_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/campaigns.parquet")
    plan = _plan(cleaning.prepare_campaigns(raw))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_prune_the_scan_and_aggregate_map_side(spark, sf001):
    plan = _plan(campaigns.success_rate_by_country(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "name" not in scan.split("ReadSchema")[-1] and "backers_count" not in scan
    assert "partial_count" in plan and "partial_avg" in plan


def test_word_count_has_partial_aggregation_and_no_python(spark, sf001):
    from tabprep.operators import words

    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    plan = _plan(words.word_count(lines))
    assert "partial_count" in plan and "EvalPython" not in plan
    assert _plan(text.top_words(spark, sf001)).count("TakeOrderedAndProject") == 1
