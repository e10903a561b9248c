"""Word counting over lines of text.

Words are produced by a JVM-side split and ``explode``; counts use Spark's hash
aggregation with map-side partial aggregation, so a very frequent word (or the empty
word) is pre-summed inside every task before the shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.text import split_words

# Characters that make a non-empty line blank: space, tab, carriage return, form feed,
# vertical tab.
BLANK_LINE_PATTERN = "^[ \\t\\r\\f\\x0B]+$"


def words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of every line (``word``), keeping the named columns."""
    return lines.select(*keep, F.explode(split_words(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` over all lines, the empty word included."""
    return words(lines, col).groupBy("word").count()


def order_by_count(counts: DataFrame) -> DataFrame:
    """Descending count, then word ascending by code point."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def _counts_within(lines: DataFrame, col: str, keys: list[str], tasks: int) -> DataFrame:
    """``keys, word, count``, with the lines that share ``keys`` brought to one task before they are split."""
    dealt = lines.select(*keys, col).repartition(tasks, *keys)
    return words(dealt, col, keep=tuple(keys)).groupBy(*keys, "word").count()


def word_count_per_file(lines: DataFrame, col: str = "value", task_chars: int = 4_000_000) -> DataFrame:
    """``file_path, word, count`` of lines with ``file_path`` and ``line_no``.

    A line is far smaller than a row for each of its words, so lines are shuffled, and tasks count
    the words of whole files.  A file of more than a quarter of ``task_chars`` characters is counted
    in parts of that size, and the counts of its parts are added up.  There is a task for every
    ``task_chars`` characters, so what a task holds does not grow with the text.  Only the names of
    files counted in parts are broadcast, at most four for each task.
    """
    part_chars = max(1, task_chars // 4)
    sizes = lines.groupBy("file_path").agg(F.sum(F.length(col)).alias("chars"))
    large = F.when(F.col("chars") > part_chars, F.col("file_path")).alias("large")
    chars = {r["large"]: r["chars"] or 0 for r in sizes.groupBy(large).agg(F.sum("chars").alias("chars")).collect()}
    whole_chars = chars.pop(None, None)
    tasks = (whole_chars or 0) // task_chars + 1
    if not chars:
        return _counts_within(lines, col, ["file_path"], tasks)
    part_tasks = sum(chars.values()) // task_chars + 1
    numbers = pa.table({"file_path": list(chars), "parts": [-(-n // part_chars) for n in chars.values()]})
    in_parts = F.broadcast(lines.sparkSession.createDataFrame(numbers))
    parts = lines.join(in_parts, "file_path").withColumn("part", F.pmod(F.hash("line_no"), "parts"))
    counts = _counts_within(parts, col, ["file_path", "part"], part_tasks).repartition(part_tasks, "file_path", "word")
    added = counts.groupBy("file_path", "word").agg(F.sum("count").alias("count"))
    if whole_chars is None:
        return added
    return _counts_within(lines.join(in_parts, "file_path", "left_anti"), col, ["file_path"], tasks).union(added)


def distinct_word_totals(lines: DataFrame, col: str = "value") -> DataFrame:
    """Exact number of distinct words and of word occurrences."""
    return word_count(lines, col).agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_words"),
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Size and cleanliness statistics per file.

    Two small aggregations instead of a distinct count over the full text: first per
    (file, line_no, hash of the value) -- which also counts copies -- then per file.
    Only numbers cross the shuffle, never the line text, and a file holding a large
    share of all lines is pre-aggregated inside every task.
    """
    v = F.col("value")
    per_row = lines.select(
        "file_path",
        "line_no",
        F.xxhash64(v).alias("h"),
        (v == "").cast("long").alias("empty"),
        ((v != "") & v.rlike(BLANK_LINE_PATTERN)).cast("long").alias("blank"),
        F.length(v).cast("long").alias("chars"),
        F.size(F.filter(split_words(v), lambda w: w != "")).cast("long").alias("words"),
    )
    per_line = per_row.groupBy("file_path", "line_no", "h").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("empty").alias("empty"),
        F.sum("blank").alias("blank"),
        F.sum("chars").alias("chars"),
        F.max("chars").alias("max_chars"),
        F.sum("words").alias("words"),
    )
    return per_line.groupBy("file_path").agg(
        F.sum("n").alias("lines"),
        F.sum("empty").alias("empty_lines"),
        F.sum("blank").alias("blank_lines"),
        F.sum("chars").alias("chars"),
        F.max("max_chars").cast("int").alias("max_line_chars"),
        F.sum("words").alias("words"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
