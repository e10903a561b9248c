"""Raw CSV export lines: quote repair, positional parsing and structural checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import blank_quote_runs

# The header line of a campaign CSV export file.
CAMPAIGN_CSV_HEADER = (
    "project_id,name,desc,goal,keywords,disable_communication,country,currency,"
    "deadline,state_changed_at,created_at,launched_at,backers_count,final_status"
)
CAMPAIGN_CSV_FIELDS = 14

# A field that starts with a quote runs to the next unescaped quote (or the end of the
# line); removing such fields leaves only the commas that separate fields.
_QUOTED_FIELD = '(^|,)"(?:[^"\\\\]++|\\\\.)*+("|$)'


def strip_trailing_cr(c):
    return F.regexp_replace(c, r"\r\z", "")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Lines with every run of two or more quotes blanked; lines left empty are dropped."""
    return lines.select("file_path", "line_no", blank_quote_runs("value").alias("value")).filter(
        F.col("value") != ""
    )


def field_counts(repaired: DataFrame) -> DataFrame:
    """Number of CSV fields per repaired line (commas outside quoted fields, plus one)."""
    unquoted = F.regexp_replace(strip_trailing_cr(F.col("value")), _QUOTED_FIELD, "$1")
    return repaired.select("file_path", "line_no", F.size(F.split(unquoted, ",", -1)).alias("field_count"))


def positional_schema(n: int = CAMPAIGN_CSV_FIELDS) -> str:
    return ", ".join(f"_c{i} string" for i in range(n))


def keyed_csv_text(repaired: DataFrame) -> DataFrame:
    """Each repaired line prefixed by its quoted file path and line number, so that the
    keys survive a round trip through a text folder and a headerless CSV read."""
    path = F.regexp_replace("file_path", '(["\\\\])', "\\\\$1")
    return repaired.select(
        F.concat(F.lit('"'), path, F.lit('",'), F.col("line_no").cast("string"), F.lit(","), F.col("value")).alias(
            "value"
        )
    )


def header_rows(lines: DataFrame, header: str = CAMPAIGN_CSV_HEADER) -> DataFrame:
    """Header lines anywhere in a file, flagged when they are the file's first line."""
    headers = lines.filter(strip_trailing_cr(F.col("value")) == header).select("file_path", "line_no")
    first = lines.groupBy("file_path").agg(F.min("line_no").alias("first_no"))
    return headers.join(first, "file_path").select(
        "file_path", "line_no", (F.col("line_no") == F.col("first_no")).alias("first_line")
    )
