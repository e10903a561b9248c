import math
import os

import pytest

from tabprep.plans import campaign_model, metrics, snapshots
from tabprep.plans import metrics_sql, snapshots_sql
from tests.oracle import assert_same, duck

CASES = [
    (snapshots.campaign_latest_snapshot, snapshots_sql.LATEST_RECORDS_SQL, False),
    (snapshots.campaign_history, snapshots_sql.CAMPAIGN_HISTORY_SQL, False),
    (snapshots.launches_per_month, snapshots_sql.LAUNCHES_PER_MONTH_SQL, True),
    (snapshots.late_export_counts, snapshots_sql.LATE_EXPORT_COUNTS_SQL, False),
    (campaign_model.campaign_category_index, snapshots_sql.CAMPAIGN_CATEGORY_INDEX_SQL, False),
    (metrics.rule_confusion_counts, metrics_sql.RULE_CONFUSION_COUNTS_SQL, False),
    (metrics.rule_weighted_f1, metrics_sql.RULE_WEIGHTED_F1_SQL, False),
    (metrics.majority_baseline_metrics, metrics_sql.MAJORITY_BASELINE_METRICS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, ordered, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, tables), sql, tables, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_projects_within_bound(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(duck(tables).execute(snapshots_sql.EXACT_DISTINCT_PROJECTS_SQL).fetchall())
    got = {r.export_date: r.projects for r in snapshots.approx_distinct_projects(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_goal_quantiles_rank_bound(spark, scale):
    from tabprep.plans import campaigns

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = {}
    for r in campaigns.prepared(spark, tables).select("country2", "goal").collect():
        groups.setdefault(r.country2, []).append(r.goal)
    got = snapshots.approx_goal_quantiles(spark, tables).collect()
    assert len(got) == 4 * len(groups)
    for r in got:
        vals = sorted(groups[r.country2])
        n, target = len(vals), math.ceil(r.q * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.goal_q]
        if n < 100:
            assert vals[target - 1] == r.goal_q
        else:
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_snapshot_merge_is_idempotent(spark, sf0001, scratch):
    from tabprep.operators import snapshot

    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    root = os.path.join(scratch, "current")
    first = snapshot.merge_latest(spark, root, raw.limit(120))
    full = snapshot.merge_latest(spark, root, raw)
    again = snapshot.merge_latest(spark, root, raw.sample(0.5, seed=3))
    assert full.exceptAll(again).count() == 0 and again.exceptAll(full).count() == 0
    assert first.count() <= full.count()
    assert snapshot.complete_versions(spark, root) == [1, 2, 3]


def test_snapshot_compaction_and_replay(spark, sf0001, scratch):
    from tabprep.operators import snapshot

    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    parts = raw.randomSplit([1.0] * 5, seed=5)
    root = os.path.join(scratch, "current")
    for i, part in enumerate(parts):
        snapshot.merge_latest(spark, root, part, version=i + 1, compact_every=2)
    snapshot.merge_latest(spark, root, parts[3], version=4, compact_every=2)
    got = snapshot.read_current(spark, root)
    want = snapshot.latest_records(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(os.path.join(root, "bases"))


def test_history_takes_late_records_and_survives_pruning(spark, sf0001, scratch):
    from tabprep.operators import snapshot

    raw = spark.read.parquet(f"{sf0001}/campaigns.parquet")
    root = os.path.join(scratch, "history")
    late_first = raw.orderBy("exported_at", ascending=False).collect()
    for k in range(5):
        part = spark.createDataFrame(late_first[k::5], raw.schema)
        snapshot.merge_history(spark, root, part, compact_every=2)
    replaced = snapshot.replaced_parts(spark, root)
    assert replaced
    for k, path in enumerate(replaced):
        os.rename(path, os.path.join(scratch, f"old-{k}"))
    got = snapshot.merge_history(spark, root, raw.limit(30), compact_every=2)
    want = snapshot.with_periods(snapshot.latest_states(raw))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    last = got.where("valid_to is null").select(raw.columns)
    latest = snapshot.latest_records(raw)
    assert last.exceptAll(latest).count() == 0 and latest.exceptAll(last).count() == 0
