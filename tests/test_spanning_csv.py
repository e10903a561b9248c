"""CSV files with line breaks inside fields, read in splits, against a whole-file parse."""

import csv
import os
import random

import pytest

from tabprep.sources.files import csv_scan

CELLS = ["a", "b,c", 'say "hi"', "two\nlines", 'x\n\n"y",\nz', "", "false", " pad ", "é\n日本", '"', "\n", "a\r\nb"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Three files of made-up records, one of them with a field of three thousand lines."""
    rng, path = random.Random(1), tmp_path_factory.mktemp("spanning")
    for k, end in enumerate(["\n", "\r\n", "\n"]):
        with open(path / f"f{k}.csv", "w", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["id", "text", "note"])
            out.writerows([f"{k}-{n}", rng.choice(CELLS) + str(n % 7), rng.choice(CELLS)] for n in range(1500))
            if k == 2:
                out.writerows([["long", "q\n" * 3000, "end"], ["last", "", "x"]])
    (path / "empty.csv").write_text("")
    return str(path)


@pytest.mark.parametrize("split", ["128m", "700"])
def test_splits_equal_a_whole_file_parse(spark, folder, split):
    whole = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), newline="") as f:
            whole += [tuple(None if v in ("", "false") else v for v in row) for row in list(csv.reader(f))[1:]]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        if split == "700":
            assert spark.read.text(os.path.join(folder, "f0.csv")).rdd.getNumPartitions() > 10
        found = csv_scan(spark, folder, multi_line=True, escape='"')
        assert found.columns == ["id", "text", "note"]
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(whole, key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
