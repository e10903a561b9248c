import os

from tabprep.operators import cleaning
from tabprep.plans import campaigns, text
from tabprep.sources import files


def test_campaign_csv_round_trip_prepares_the_same_rows(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/campaigns.parquet").drop("exported_at")
    csv_dir = os.path.join(scratch, "export")
    files.csv_sink(raw, csv_dir)
    files.csv_sink(raw, csv_dir)  # replaces the earlier output
    got = campaigns.prepare_campaigns_job(spark, csv_dir, os.path.join(scratch, "prepared"),
                                          profile_path=os.path.join(scratch, "profile"), input_format="csv", multi_line=True)
    want = cleaning.prepare_campaigns(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    shape = spark.read.parquet(os.path.join(scratch, "profile", "shape")).first()
    assert (shape.row_count, shape.column_count) == (raw.count(), 14)


def test_null_token_is_case_sensitive(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b\nfalse,False\n,x\n")
    rows = files.csv_scan(spark, path).collect()
    assert [tuple(r) for r in rows] == [(None, "False"), (None, "x")]
    inferred = files.csv_scan_inferred(spark, path)
    assert dict(inferred.dtypes)["b"] == "string"


def test_file_based_csv_repair(spark, scratch):
    src = os.path.join(scratch, "in.csv")
    with open(src, "w") as fh:
        # Made-up export lines with doubled quotes.
        fh.write('id,d,f,n\n1,"say ""hi"", ok",false,3\n\n4,,false,5,6\n')
    out = text.repair_csv_files(spark, src, os.path.join(scratch, "out"))
    rows = sorted(tuple(r)[:4] for r in out.collect())
    assert rows == [("1", "say  hi , ok", "false", "3"), ("4", None, "false", "5"), ("id", "d", "f", "n")]


def test_parquet_and_text_sinks(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "value string")
    files.parquet_sink(df, os.path.join(scratch, "p"))
    files.parquet_sink(df.limit(1), os.path.join(scratch, "p"))
    assert files.parquet_scan(spark, os.path.join(scratch, "p")).count() == 1
    files.text_sink(df, "value", os.path.join(scratch, "t"))
    assert sorted(r.value for r in files.text_scan(spark, os.path.join(scratch, "t")).collect()) == ["a", "b"]


def test_word_count_of_text_files(spark, sf0001, scratch):
    from tabprep.operators import words

    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").select("value")
    src = os.path.join(scratch, "texts")
    files.text_sink(lines, "value", src)
    got = text.word_count_files(spark, src, os.path.join(scratch, "counts"))
    want = words.word_count(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    top = got.first()
    assert top["count"] == got.agg({"count": "max"}).first()[0]
