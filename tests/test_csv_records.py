import os

import pytest
from pyspark.sql import functions as F

from tabprep.operators import cleaning, csvrecords
from tabprep.operators.csvlines import CAMPAIGN_CSV_HEADER
from tabprep.plans import campaigns


def starts_record(line: str) -> bool:
    return line == CAMPAIGN_CSV_HEADER or (line[:3] == "prj" and line[3:15].isdigit() and line[15:16] == ",")


def parse(lines: list[tuple[int, str]]) -> dict[int, list[str] | None]:
    """Records of one file, read character by character; None stands for a broken one."""
    lines = [(n, v[:-1] if v.endswith("\r") else v) for n, v in lines]
    found, k = {}, 0
    while k < len(lines):
        first, line = lines[k]
        k += 1
        if line in ("", CAMPAIGN_CSV_HEADER):
            continue
        fields, i, ok = [], 0, True
        while True:
            if line[i : i + 1] == '"':
                i, value = i + 1, ""
                while ok:
                    if i == len(line):
                        ok = k < len(lines) and not starts_record(lines[k][1])
                        if ok:
                            line, i, k, value = lines[k][1], 0, k + 1, value + "\n"
                    elif line[i : i + 2] == '""':
                        i, value = i + 2, value + '"'
                    elif line[i] == '"':
                        i += 1
                        break
                    else:
                        i, value = i + 1, value + line[i]
                ok = ok and line[i : i + 1] in ("", ",")
            else:
                value = line[i:].split(",")[0]
                i += len(value)
                ok = '"' not in value
            fields.append(value)
            if not ok or i == len(line):
                break
            i += 1
        found[first] = fields if ok else None
    return found


def parse_files(rows) -> dict:
    files: dict[str, list] = {}
    for path, number, value in sorted(rows):
        files.setdefault(path, []).append((number, value))
    return {(path, n): fields for path, lines in files.items() for n, fields in parse(lines).items()}


@pytest.mark.parametrize("block_lines", [2, 10_000])
def test_records_on_made_up_lines(spark, block_lines):
    key = "prj000000000001,"
    values = [
        "stray,line", CAMPAIGN_CSV_HEADER + "\r", key + 'a,"say ""hi"", ok"\r', "", key + '"two', "", 'lines",x,\r\r',
        key + '"never closed', "still open", key + '"closed" late,x', 'tail,"of it",', key + 'in"side,"x', '"a', CAMPAIGN_CSV_HEADER,
        '7:"",', '"8:9\n', '10:",""""', key + '"open at the end', "more",
    ]
    rows = [("f", 3 * n, v.replace("\n", "")) for n, v in enumerate(values)] + [("g", 1, '"x"'), ("h", 5, ",")]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, value string").repartition(3)
    records = csvrecords.csv_records(lines, CAMPAIGN_CSV_HEADER, campaigns.CAMPAIGN_KEY, block_lines)
    found = {(r["file_path"], r["line_no"]): r["fields"] for r in records.collect()}
    assert found == parse_files(rows)
    assert found["f", 12] == ["prj000000000001", "two\n\nlines", "x", "\r"]
    assert found["f", 21] is found["f", 27] is found["f", 51] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepared_exports_equal_a_plain_parse(spark, scratch, scale):
    lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "campaign_csv_lines.parquet"))
    lines = lines.select("file_path", "line_no", "value")
    rejected = os.path.join(scratch, "rejected")
    got = campaigns.prepare_campaign_exports_job(lines, os.path.join(scratch, "prepared"), rejected)

    columns = CAMPAIGN_CSV_HEADER.split(",")
    parsed = parse_files(map(tuple, lines.collect()))
    good = [(*key, *fields) for key, fields in parsed.items() if fields and len(fields) == len(columns)]
    raw = spark.createDataFrame(good, "file_path string, line_no bigint, " + ", ".join(f"{c} string" for c in columns))
    want = cleaning.prepare_campaigns(raw, keys=("file_path", "line_no"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert spark.read.parquet(rejected).count() == len(parsed) - len(good)
    assert got.groupBy("file_path", "line_no").count().where(F.col("count") > 1).count() == 0
