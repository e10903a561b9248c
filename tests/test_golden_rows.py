"""Hand-built rows for the edge cases of cleaning, casting, tokenizing and indexing."""

import pytest
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int
from tabprep.operators import cleaning, features, profiling, text_features

L = 1420070400  # 2015-01-01 00:00:00 UTC

RAW_SCHEMA = (
    "project_id string, name string, desc string, goal string, keywords string, disable_communication string, "
    "country string, currency string, deadline string, state_changed_at string, created_at string, "
    "launched_at string, backers_count string, final_status string, exported_at timestamp"
)


def _row(pid, **change):
    base = dict(project_id=pid, name="Big Idea", desc="A Plan", goal="1000.9", keywords="big-idea",
                disable_communication="false", country="US", currency="USD", deadline=str(L + 2592000),
                state_changed_at=str(L + 2592000), created_at=str(L - 5400), launched_at=str(L),
                backers_count="10", final_status="1", exported_at=None)
    base.update(change)
    return tuple(base[k] for k in [f.split()[0] for f in RAW_SCHEMA.split(", ")])


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        _row("g1"),
        _row("g2", country="false", currency="GB"),
        _row("g3", desc=None),
        _row("g4", created_at=str(L - 1810), launched_at=str(L - 1), deadline=str(L + 1)),
        _row("g5", created_at=str(L + 1)),
        _row("g6", created_at=str(L + 7200)),
        _row("g7", deadline="USD"),
        _row("g8", goal="0.5"),
        _row("g9", final_status="2"),
        _row("g10", launched_at=str(L + 7200), deadline=str(L + 3600)),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA).withColumn("exported_at", F.current_timestamp())


def test_canonical_cleaning(raw):
    got = {r.project_id: r for r in cleaning.prepare_campaigns(raw).collect()}
    assert set(got) == {"g1", "g2", "g3", "g4", "g5", "g10"}
    assert (got["g1"].days_campaign, got["g1"].hours_prepa, got["g1"].goal) == (30, 1.5, 1000)
    assert got["g1"].text == "big idea a plan big-idea"
    assert (got["g2"].country2, got["g2"].currency2) == ("GB", None)
    assert got["g3"].text == "big idea big-idea"
    assert (got["g4"].days_campaign, got["g4"].hours_prepa) == (1, 0.503)
    assert (got["g5"].days_campaign, got["g5"].hours_prepa) == (30, 0.0)
    assert (got["g10"].days_campaign, got["g10"].hours_prepa) == (0, 3.5)
    assert got["g1"].launched_at2 == "2015-01-01 00:00:00"


def test_draft_cleaning(raw):
    got = {r.project_id: r for r in cleaning.prepare_campaigns_draft(raw).collect()}
    assert set(got) == {"g1", "g2", "g3", "g4", "g5", "g6", "g7", "g10"}
    pairs = {k: (v.days_campaign, v.hours_prepa) for k, v in got.items()}
    assert pairs == {"g1": (30, -1), "g2": (30, -1), "g3": (30, -1), "g4": (0, 0), "g5": (30, 0),
                     "g6": (30, 2), "g7": (-1, -1), "g10": (0, -3)}
    assert got["g3"].text == "Big Idea null big-idea"
    assert got["g1"].goal == "1000.9"


def test_quarantine_reasons_complement_cleaning(raw):
    q = {r.project_id: r.reasons for r in cleaning.quarantine_campaigns(raw).collect()}
    assert q == {"g6": ["prep_negative"], "g7": ["time_missing"], "g8": ["goal_invalid"], "g9": ["status_invalid"]}


def test_lenient_int_reads(spark):
    vals = ["12", "12.7", "-12.7", "5.", "+3", "USD", "", "1e3", "3000000000", " 250", "1,500", None, "false"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [12, 12, -12, 5, 3, None, None, None, None, None, None, None, None]


def test_string_summary_of_mixed_values(spark):
    df = spark.createDataFrame([("10",), ("9",), ("USD",), (None,), ("false",), ("",)], "c string")
    r = profiling.string_summary(df, ["c"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (3, 9.5, "10", "USD")


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("The Café, x_1 don't NULL",), ("",)], "text string")
    got = text_features.with_terms(df).collect()
    assert got[0].tokens == ["the", "caf", "x_1", "don", "t", "null"]
    assert got[0].terms == ["caf", "x_1", "null"]
    assert got[1].tokens == [] and got[1].terms == []


def test_frequency_index_keeps_an_extra_index(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "c string")
    idx = {r.value: (r["index"], r["count"]) for r in features.frequency_index(df, {"c": F.col("c")}).collect()}
    assert idx == {"z": (0, 2), "a": (1, 1), "b": (2, 1), None: (3, 1)}
