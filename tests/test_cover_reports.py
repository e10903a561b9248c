import os

import pytest
from pyspark.sql import functions as F

from tabprep.plans import cover as C
from tabprep.plans import cover_sql as S
from tests.oracle import assert_same

CASES = [
    (C.cast_cover_ints, S.CAST_COVER_INTS_SQL, False),
    (C.cover_class_balance, S.COVER_CLASS_BALANCE_SQL, True),
    (C.cover_flag_counts, S.COVER_FLAG_COUNTS_SQL, False),
    (C.elevation_histogram, S.ELEVATION_HISTOGRAM_SQL, True),
    (C.cover_numeric_summary, S.COVER_NUMERIC_SUMMARY_SQL, False),
    (C.cover_duplicate_ids, S.COVER_DUPLICATE_IDS_SQL, False),
    (C.cover_flag_consistency, S.COVER_FLAG_CONSISTENCY_SQL, False),
    (C.cover_label_dictionary, S.COVER_LABEL_DICTIONARY_SQL, False),
    (C.cover_flag_index, S.COVER_FLAG_INDEX_SQL, False),
    (C.cover_drift_report, S.COVER_DRIFT_REPORT_SQL, False),
    (C.rule_accuracy, S.RULE_ACCURACY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, ordered, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, tables), sql, tables, ordered=ordered)


def test_elevation_quantiles_within_rank_bound(spark, sf001):
    got = {r.q: r.elevation for r in C.approx_elevation_quantiles(spark, sf001).collect()}
    vals = sorted(
        r[0] for r in spark.read.parquet(f"{sf001}/cover_train.parquet")
        .select(C.lenient_int("Elevation").alias("e")).dropna().collect()
    )
    n = len(vals)
    import math

    for q, e in got.items():
        ranks = [i + 1 for i, v in enumerate(vals) if v == e]
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= 0.005 * n


def test_folds_repeat_under_repartitioning(spark, sf001):
    train = spark.read.parquet(f"{sf001}/cover_train.parquet")
    a = C.cell_folds(train).select("Id", "fold")
    b = C.cell_folds(train.repartition(7)).select("Id", "fold")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    sizes = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and sum(sizes) == n
    assert all(abs(s - n / 3) <= 3 * (2 * n / 9) ** 0.5 + 1 for s in sizes)
    assert a.filter(~F.col("fold").isin(1, 2, 3)).count() == 0
