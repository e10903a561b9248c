"""Records of CSV export files whose quoted fields may span lines.

Where a record ends depends on all quotes before it, which would tie a whole file to one
task.  But a header line, or a line that starts with a campaign key, always begins a new
record, so a file falls into short sections that are parsed on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.csvlines import strip_trailing_cr

_QUOTED = '"[^"]*+(?:""[^"]*+)*+'  # without the closing quote
_FIELD = f'(?:{_QUOTED}"|[^",\\n]*+)'
# Inside a section every line is written as "number:line\n".
_RECORD = (
    f'[0-9]++:(?:{_FIELD},)*+(?:{_FIELD}\\n'  # complete
    f'|{_QUOTED}(?:"[^\\n]*+\\n|\\z)'  # text after a closing quote, or no closing quote
    f'|[^",\\n]*+"[^\\n]*+\\n)'  # a quote inside a plain field
)


def section_starts(lines: DataFrame, is_start: Column, block_lines: int) -> DataFrame:
    """``lines`` with ``section``, the number of the last starting line up to each line.

    Blocks of ``block_lines`` line numbers are scanned apart, then each file's blocks pass
    their last start on, so no task needs a whole file.  Lines before any start have
    section -1.
    """
    keyed = lines.withColumn("block", F.floor(F.col("line_no") / block_lines)).withColumn(
        "start", F.when(is_start, F.col("line_no"))
    )
    in_block = Window.partitionBy("file_path", "block").orderBy("line_no")
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy("file_path", "block").agg(F.max("start").alias("last")).select(
        "file_path", "block", F.max("last").over(earlier).alias("carried")
    )
    return (
        keyed.withColumn("own", F.max("start").over(in_block))
        .join(blocks, ["file_path", "block"])
        .withColumn("section", F.coalesce("own", "carried", F.lit(-1)))
        .drop("block", "start", "own", "carried")
    )


def csv_records(lines: DataFrame, header: str, key_pattern: str, block_lines: int = 10_000) -> DataFrame:
    """``(file_path, line_no, record, fields)`` of every record in ``(file_path, line_no, value)``.

    ``key_pattern`` matches the start of a line that begins a record whatever came before.
    One carriage return at a line's end is dropped, header lines and empty lines between
    records are skipped.  A field wholly in quotes may hold commas, line breaks and doubled
    quotes, which stand for one.  Any other quote breaks the record, which then ends with
    that line; a quoted field still open where its section ends breaks it too.  Broken
    records have null ``fields``.
    """
    plain = lines.select("file_path", "line_no", strip_trailing_cr(F.col("value")).alias("value"))
    starts = (F.col("value") == header) | F.col("value").rlike(f"\\A{key_pattern}")
    numbered = F.transform(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))),
        lambda line: F.concat(line["line_no"].cast("string"), F.lit(":"), line["value"], F.lit("\n")),
    )
    sections = section_starts(plain, starts, block_lines).groupBy("file_path", "section").agg(numbered.alias("lines"))
    found = sections.select(
        "file_path", F.explode(F.regexp_extract_all(F.array_join("lines", ""), F.lit(_RECORD), F.lit(0))).alias("found")
    )
    unnumbered = F.regexp_replace(F.regexp_replace("found", r"(\A|\n)[0-9]++:", "$1"), r"\n\z", "")
    records = found.select(
        "file_path", F.substring_index("found", ":", 1).cast("long").alias("line_no"), unnumbered.alias("record")
    ).where((F.col("record") != "") & (F.col("record") != header))
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({_FIELD})"), F.lit(1)),
        lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    whole = F.col("record").rlike(f"\\A(?:{_FIELD},)*+{_FIELD}\\z")
    return records.withColumn("fields", F.when(whole, fields))
