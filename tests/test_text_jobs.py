import os

import pytest
from pyspark.sql import functions as F

from tabprep.functions.text import split_words
from tabprep.operators import csvlines, words
from tabprep.plans import text as T
from tabprep.plans import text_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (T.word_count, S.WORD_COUNT_SQL, True),
    (T.top_words, S.TOP_WORDS_SQL, True),
    (T.word_count_per_file, S.WORD_COUNT_PER_FILE_SQL, False),
    (T.exact_distinct_words, S.EXACT_DISTINCT_WORDS_SQL, False),
    (T.file_line_stats, S.FILE_LINE_STATS_SQL, False),
    (T.csv_header_rows, S.CSV_HEADER_ROWS_SQL, False),
    (T.csv_field_count_check, S.CSV_FIELD_COUNT_CHECK_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, ordered, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, tables), sql, tables, ordered=ordered)


def test_split_follows_jvm_rules(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x\t",)], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\t"]]


def test_approx_distinct_words_within_bound(spark, sf001):
    exact = T.exact_distinct_words(spark, sf001).first()["distinct_words"]
    approx = T.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(S.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.count_estimate for r in T.approx_top_words(spark, sf001).collect()}
    assert len(got) == 100
    for w, est in got.items():
        assert exact[w] >= c100 - 0.001 * total
        assert abs(est - exact[w]) <= 0.001 * total
    for w, c in exact.items():
        if c > c100 + 0.001 * total:
            assert w in got


def test_top_values_keep_their_error_bound(spark):
    from tabprep.operators.sketches import top_values

    rows = [("a",)] * 5000 + [("b",)] * 3000 + [(f"w{i}",) for i in range(4000)] + [(None,)] * 9
    df = spark.createDataFrame(rows, "w string").repartition(3)
    est = {r.w: r.count_estimate for r in top_values(df, "w", k=4, tracked=200).collect()}
    bound = len(rows) * 3.5 / 200
    assert abs(est["a"] - 5000) <= bound and abs(est["b"] - 3000) <= bound and None not in est
    plan = top_values(df, "w", 4)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_word_ranks(spark, sf001):
    """Against ranks and running totals computed in one place."""
    con = duck(sf001)
    exact = sorted(((w, c) for w, c in con.execute(S.WORD_COUNT_SQL).fetchall() if w), key=lambda r: (-r[1], r[0]))
    total, running, want = sum(c for _, c in exact), 0, {}
    for rank, (word, count) in enumerate(exact):
        running += count
        want[word] = (count, rank, pytest.approx(running / total))
    assert {r["word"]: (r["count"], r["rank"], r["coverage"]) for r in T.word_ranks(spark, sf001).collect()} == want


def test_quote_repair_round_trip_matches_direct_parse(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/campaign_csv_lines.parquet")
    got = T.csv_quote_repair(spark, sf001)
    rep = csvlines.repair_lines(lines)
    direct = rep.select(
        "file_path", "line_no",
        F.from_csv(csvlines.strip_trailing_cr(F.col("value")), csvlines.positional_schema()).alias("p"),
    ).select("file_path", "line_no", "p.*")
    assert got.count() == rep.count()
    assert got.exceptAll(direct).count() == 0 and direct.exceptAll(got).count() == 0


def test_quote_repair_golden_lines(spark, scratch):
    # Made-up export lines exercising the repair and the positional parse.
    lines = spark.createDataFrame(
        [("f", 1, "id,d,f,n"), ("f", 2, '1,"say ""hi"", ok",false,3'), ("f", 3, "3,y,true"),
         ("f", 4, "4,,false,5,6"), ("f", 5, '5,"""Title"" a, b",false,7'), ("f", 6, '""')],
        "file_path string, line_no bigint, value string",
    )
    out = T.repair_csv_job(spark, lines, os.path.join(scratch, "repaired"))
    got = {r.line_no: [r._c0, r._c1, r._c2, r._c3] for r in out.collect()}
    assert got[1] == ["id", "d", "f", "n"]
    assert got[2] == ["1", "say  hi , ok", "false", "3"]
    assert got[3] == ["3", "y", "true", None]
    assert got[4] == ["4", None, "false", "5"]
    assert got[5] == ["5", " Title  a", ' b"', "false"]
    assert got[6] == [" ", None, None, None]
    with pytest.raises(Exception):
        T.repair_csv_job(spark, lines, os.path.join(scratch, "repaired"))


def test_more_text_is_counted_by_more_tasks(spark):
    lines = spark.createDataFrame([("a.txt", i, f"w{i} same") for i in range(200)], "file_path string, line_no long, value string")
    counts = words.word_count_per_file(lines, task_chars=100)
    assert counts.rdd.getNumPartitions() == lines.selectExpr("sum(length(value))").first()[0] // 100 + 1
    assert {r.word: r["count"] for r in counts.collect()} == {"same": 200} | {f"w{i}": 1 for i in range(200)}


def test_lines_are_shuffled_instead_of_their_words(spark):
    """A word of a small file crosses no shuffle, and only distinct words of a large file do."""
    rows = [("small.txt", i, "a b a") for i in range(20)] + [("large.txt", i, "a b  c") for i in range(500)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    small = words.word_count_per_file(lines.where("file_path = 'small.txt'"))._jdf.queryExecution().optimizedPlan().toString()
    assert small.index("Generate explode") < small.index("RepartitionByExpression") and small.count("RepartitionByExpression") == 1
    both = words.word_count_per_file(lines, task_chars=1000)
    assert sorted(map(tuple, both.collect())) == sorted(
        [("small.txt", "a", 40), ("small.txt", "b", 20)] + [("large.txt", w, 500) for w in ("a", "b", "", "c")]
    )


@pytest.mark.parametrize("task_chars", [40, 4_000_000])
def test_words_per_file_of_odd_rows(spark, task_chars):
    """Missing names, numbers and values, repeated rows and empty lines, in files counted whole and in parts."""
    rows = [(None, 1, "a b")] * 30 + [("f", None, "a a")] * 20 + [("f", 2, None), ("f", 3, ""), ("f", 3, ""), ("f", 4, "  "), ("g", 1, None)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = {(r["file_path"], r["word"]): r["count"] for r in words.word_count_per_file(lines, task_chars=task_chars).collect()}
    want = {(r["file_path"], r["word"]): r["count"] for r in words.words(lines, keep=("file_path",)).groupBy("file_path", "word").count().collect()}
    assert got == want and got[None, "a"] == 30 and got["f", "a"] == 40 and got["f", ""] == 2
    assert words.word_count_per_file(lines.limit(0), task_chars=task_chars).collect() == []
