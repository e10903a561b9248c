"""Calibration, bootstrap intervals, learnt code rules and market features on rows with a known answer."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tabprep.operators import calibration, running
from tabprep.plans import campaign_codes, campaign_market


def test_calibration_mends_overconfident_scores(spark):
    rng = random.Random(3)
    rows = []
    for k in range(6000):
        chance = rng.random()
        rows.append((k, chance**3, float(rng.random() < chance)))  # the scores are far too low
    frame = spark.createDataFrame(rows, "id int, score double, label double")
    fitted = calibration.fit_calibration(frame.where("id < 3000"), "score", "label", "calibrated")
    held = fitted.transform(frame.where("id >= 3000")).cache()
    errors = [calibration.calibration_error(held, c, "label").first()["calibration_error"] for c in ("score", "calibrated")]
    assert errors[0] > 0.2 and errors[1] < 0.01 + 2 / 3000**0.5
    values = [r["calibrated"] for r in held.orderBy("score").collect()]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:])) and 0 <= values[0] <= values[-1] <= 1
    own = held.select("score", "label").collect()
    gaps = np.zeros(10)
    for score, label in own:
        gaps[min(9, int(score * 10))] += score - label
    assert errors[0] == pytest.approx(np.abs(gaps).sum() / len(own))
    assert calibration.calibration_error(held.where("false"), "score", "label").first()["calibration_error"] is None


def test_code_rules_are_learnt_and_noise_is_not(spark, tmp_path):
    rows = [("GB", "GBP")] * 97 + [("GB", "EUR")] * 3 + [("DE", "EUR")] * 50 + [("FR", " eur ")] * 50 + [("XY", "USD"), ("XY", "GBP")]
    odd = [("GB", None), ("gb ", "false"), ("false", "GB"), (None, "GBP"), ("", "EUR"), ("XY", None), (None, None), ("G\n", "GBP\n")]
    frame = spark.createDataFrame(
        [(f"prj{k}", k, *codes) for k, codes in enumerate(rows + odd)], "project_id string, exported_at long, country string, currency string"
    )
    path = str(tmp_path / "rules")
    repaired = campaign_codes.code_repair_job(frame.union(frame.where("country = 'XY'")), path).where(f"exported_at >= {len(rows)}")
    got = {r[1] - len(rows): tuple(r)[2:] for r in repaired.collect()}
    assert [got[k] for k in range(len(odd))] == [
        ("GB", "GBP", False, True), ("GB", "GBP", False, True), ("GB", "GBP", False, True), ("GB", "GBP", True, False),
        (None, "EUR", False, False), ("XY", None, False, False), (None, None, False, False), (None, None, False, False),
    ]
    rules = {(r.given, r.code): (r.implies, r.records, r.share) for r in spark.read.parquet(path).collect()}
    assert rules[("country", "GB")] == ("GBP", 100, 0.97) and ("currency", "EUR") not in rules and ("country", "XY") not in rules


def test_launch_features_count_what_was_known_at_launch(spark):
    rng = random.Random(9)
    rows = []
    for k in range(400):  # many equal seconds, some over a day apart, some ended before they began
        launched = rng.choice([rng.randrange(0, 40), rng.randrange(86_380, 86_420), rng.randrange(0, 500_000)])
        ended = max(0, launched + rng.choice([-5, 0, 1, 20, 90_000, 200_000]))
        rows.append((f"prj{k}", rng.choice(["US", "US", "us", None]), rng.randrange(2), launched, ended))
    frame = spark.createDataFrame(rows, "project_id string, country2 string, final_status int, launched int, ended int")
    found = {r.project_id: tuple(r)[2:] for r in campaign_market.launch_features(frame).collect()}
    assert len(found) == len(rows)
    for project, country, _, at, _ in rows:
        others = [r for r in rows if r[1] == country and r[0] != project]
        decided = [r[2] for r in others if r[4] <= at]
        rivals = sum(r[3] <= at < r[4] for r in others)
        assert found[project][:2] == (rivals, len(decided))
        assert found[project][2] == (pytest.approx(sum(decided) / len(decided)) if decided else None)


def test_running_totals_are_summed_once_and_keep_odd_rows(spark):
    """A change without a time counts from the start and gives no row; a missing group is one group."""
    rows = [("a", None, 5), ("a", 10, 1), ("a", 10, 1), ("a", 90_000, 2), (None, 10, 4), (None, 200_000, None)]
    totals = running.running_totals(spark.createDataFrame(rows, "g string, s int, n int"), "g", "s", ["n"])
    assert {tuple(r) for r in totals.collect()} == {("a", 10, 7), ("a", 90_000, 9), (None, 10, 4), (None, 200_000, None)}
    assert "ReusedExchange" in totals._jdf.queryExecution().executedPlan().toString()


def test_launch_features_read_no_texts(spark, sf001):
    leaves = campaign_market.campaign_launch_features(spark, sf001)._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(k).output().mkString(" ") for k in range(leaves.size())]
    assert scans and not any(f"{text}#" in scan for scan in scans for text in ("name", "desc", "keywords"))
