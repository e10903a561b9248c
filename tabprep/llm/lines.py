"""Line deduplication with DataFrame functions only.

Every line becomes a key hash with its document and position.  The rows are partitioned by
ranges of (hash, document) and sorted by position within, so a line that fills a third of
the corpus spreads over many partitions.  A pass over each sorted partition keeps the first
occurrence in each document, whose partial counts give the number of documents per line.
What comes back is one run-length bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.texts import materialise, read_documents

WHITE_SPACE = " \t\n\v\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased; the faster ``lower`` does it where there is nothing but ASCII."""
    full = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(full)


def line_dedup(
    docs: DataFrame, min_documents: int, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_lines, n_dropped, keep_bitmap)`` of every document.

    A line's key is the line without white space at its ends, A-Z lower-cased.  Keys of at
    least ``min_chars`` characters found in ``min_documents`` documents or more lose all
    their lines everywhere.  ``keep_bitmap`` holds the lengths of alternating runs of kept
    and dropped lines, starting with kept ones; a document that keeps all has one run.

    A null or empty text is one empty line.  Rows that repeat an id count as one document
    and come back once.  Other columns are ignored; no rows give no rows.
    """
    parts = docs.select(F.col(id_col).alias("doc"), lines_of(lower_ascii(F.col(text_col))).alias("lines"))
    keys = (
        parts.select("doc", F.posexplode("lines").alias("position", "line"))
        .withColumn("key", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "position")
    )
    ranged = materialise(keys).repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "position")
    in_document = Window.partitionBy("h1", "h2", "doc").orderBy("position")
    common = (
        ranged.withColumn("occurrence", F.row_number().over(in_document))
        .where("occurrence = 1")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_documents"))
        .where(F.col("n_documents") >= min_documents)
        .select("h1", "h2")
    )
    # Written out, so that the join can split a line that fills many rows.
    runs = (
        ranged.join(materialise(common), ["h1", "h2"], "left_semi")
        .withColumn("rank", F.dense_rank().over(Window.partitionBy("doc").orderBy("position")))
        .groupBy("doc", (F.col("position") - F.col("rank")).alias("run"))
        .agg(F.min("position").alias("start"), F.max("position").alias("last"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("last") + 1).alias("end")))).alias("dropped"))
    )
    sizes = docs.groupBy(F.col(id_col).alias("doc")).agg(F.max(F.size(lines_of(F.col(text_col)))).alias("n_lines"))
    return (
        sizes.join(runs, "doc", "left")
        .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<struct<start:int,end:int>>")))
        .select(
            F.col("doc").alias(id_col),
            F.col("n_lines").cast("long").alias("n_lines"),
            F.aggregate("dropped", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_dropped"),
            run_lengths(F.col("dropped"), F.col("n_lines")).alias("keep_bitmap"),
        )
    )


def run_lengths(dropped: Column, n_lines: Column) -> Column:
    """Alternating lengths of kept and dropped runs, from the sorted dropped ranges."""
    edges = F.flatten(F.transform(dropped, lambda r: F.array(r["start"], r["end"])))
    return F.zip_with(
        F.concat(edges, F.array(n_lines)), F.concat(F.array(F.lit(0)), edges), lambda end, start: end - start
    )


def kept_text(text: Column, keep_bitmap: Column) -> Column:
    """The kept lines of a text joined by line breaks; empty if none is left."""
    runs = F.aggregate(
        keep_bitmap,
        F.struct(F.lit(1).alias("start"), F.lit(True).alias("keep"), F.array().cast("array<struct<start:int,size:int>>").alias("kept")),
        lambda a, n: F.struct(
            (a["start"] + n).alias("start"),
            (~a["keep"]).alias("keep"),
            F.when(a["keep"], F.concat(a["kept"], F.array(F.struct(a["start"].alias("start"), n.alias("size"))))).otherwise(a["kept"]).alias("kept"),
        ),
        lambda a: a["kept"],
    )
    pieces = F.transform(
        F.array(F.struct(lines_of(text).alias("lines"), runs.alias("runs"))),
        lambda d: F.flatten(F.transform(d["runs"], lambda r: F.slice(d["lines"], r["start"], r["size"]))),
    )
    return F.array_join(pieces[0], "\n")


def cut_lines(docs: DataFrame, min_documents: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, text, n_lines, n_dropped)``: every row of ``docs`` whole, with what is left of its text.

    A null text becomes an empty one, and a document without an id keeps all its lines.
    """
    bitmaps = line_dedup(docs, min_documents, id_col=id_col, text_col=text_col).toDF("id", "n_lines", "n_dropped", "keep")
    text = F.col("row")[text_col]
    left = F.when(F.col("n_dropped") > 0, kept_text(text, F.col("keep")))
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
        .join(bitmaps.hint("shuffle_hash"), F.col("row")[id_col] == F.col("id"), "left")
        .select(
            "row",
            F.coalesce(left, text, F.lit("")).alias("text"),
            F.coalesce("n_lines", F.size(lines_of(text)).cast("long")).alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        )
    )


def drop_common_lines(docs: DataFrame, min_documents: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut to its kept lines; other columns stay as they are, whatever their names."""
    cut = cut_lines(docs, min_documents, id_col, text_col)
    return cut.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def document_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of the text that is left."""
    cut = cut_lines(read_documents(spark, tables_dir).select("doc_id", "text"), min_documents=10)
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
