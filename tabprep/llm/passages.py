"""Passages that repeat across a corpus, word for word or nearly so.

Documents are cut into paragraphs: long lines, and runs of short lines, as wrapped text has
them.  MinHash values of a paragraph's word
shingles are grouped into bands, as many as the wanted recall asks for; paragraphs that
agree in a band are candidates.  Candidates are verified by the exact Jaccard similarity
of their shingle sets, and the connected components of the verified links are clusters of
one passage each, of which the first occurrence stays.

Text that is shared by otherwise different paragraphs, or wrapped differently, is found by
windows of words.  Of each stretch of neighbouring windows the one with the least hash is
compared, so equal stretches choose equal windows wherever they stand.

What is removed is decided once for both: a window keeps a copy outside removed paragraphs
if it has one, and nothing that touches a kept copy is removed, so no passage loses its last
copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.linking import comparison_units, connected_components, likely_among, link_units
from tabprep.llm.texts import materialise, read_documents, shingle_hashes

UNIT_ROWS = 4096
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def paragraphs_of(text: bytes, min_words: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start, end and lower-cased words of each long line and each run of short lines."""
    start = run_start = run_end = 0
    run: list[bytes] = []
    for line in [*text.split(b"\n"), b""]:
        words = line.lower().split()
        if run and not 0 < len(words) < min_words:
            if len(run) >= min_words:
                yield run_start, run_end, run
            run = []
        if len(words) >= min_words:
            yield start, start + len(line), words
        elif words:
            run_start = run_start if run else start
            run_end = start + len(line)
            run += words
        start += len(line) + 1


def chosen_windows(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of windows of ``size`` words, one or more of any ``size`` neighbours."""
    words = text.lower().split()
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = shingle_hashes(words, size)
    near = np.lib.stride_tricks.sliding_window_view(hashes, min(size, len(hashes)))
    at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    # Text that goes round in circles has its least hash everywhere; every size-th will do.
    again = (np.diff(hashes[at], prepend=~hashes[at[:1]]) == 0) & (np.diff(at, prepend=-size) < size)
    at = at[~again | (at // size != np.concatenate(([-1], at[:-1])) // size)]
    white = np.concatenate(([True], WHITE[np.frombuffer(text, np.uint8)], [True]))
    starts, ends = np.flatnonzero(white[:-1] & ~white[1:]), np.flatnonzero(~white[:-1] & white[1:])
    return starts[at], ends[at + size - 1], hashes[at]


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """``(id, start, end, passage_id, n_copies)`` of chosen windows that occur twice or more."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chosen_windows(text or b"", size) for text in batch.column(1).to_pylist()]
            if found:
                cuts = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
                starts, ends, hashes = map(np.concatenate, zip(*found))
                columns = [starts.astype(np.int32), ends.astype(np.int32), hashes.view(np.int64)]
                yield pa.record_batch([batch.column(0), *(pa.ListArray.from_arrays(cuts, c) for c in columns)], ["id", "start", "end", "node"])

    id_type = texts.schema["id"].dataType.simpleString()
    chosen = materialise(texts.mapInArrow(choose, f"id {id_type}, start array<int>, end array<int>, node array<long>"))
    common = (
        chosen.select(F.explode("node").alias("passage_id")).groupBy("passage_id").agg(F.count("*").alias("n_copies")).where("n_copies > 1")
    )
    # Written out, so that the join can split a passage that fills many rows.
    common = materialise(common)
    windows = chosen.select("id", F.explode(F.arrays_zip("start", "end", "node")).alias("w")).select("id", "w.*")
    return likely_among(windows, "node", common, "passage_id").join(common, F.col("node") == F.col("passage_id")).select(
        "id", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "passage_id", "n_copies"
    )


def touches(which: Column) -> Column:
    """Whether a span overlaps any other one of its document for which ``which`` is true."""
    in_order = Window.partitionBy("id").orderBy("start")
    before = F.max(F.when(which, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(which, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    return F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))


def settled_windows(windows: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """``windows`` with ``removed``, given the paragraphs that repeat and which of those are removed."""
    spans = windows.withColumn("removed", F.lit(None).cast("boolean")).unionByName(
        paragraphs.select("id", "start", "end", "removed"), allowMissingColumns=True
    )
    placed = (
        spans.withColumns({"in_removed": touches(F.col("removed")), "in_kept": touches(~F.col("removed"))})
        .where("passage_id is not null")
        .drop("removed")
    )
    best = F.min(F.struct("in_removed", (~F.col("in_kept")).alias("apart"), "id", "start", "end")).alias("kept")
    kept = materialise(placed.groupBy(F.col("passage_id").alias("p")).agg(best))
    is_kept = F.struct("id", "start", "end") == F.struct("kept.id", "kept.start", "kept.end")
    chosen = placed.join(kept, F.col("passage_id") == F.col("p")).withColumn("is_kept", is_kept).drop("p", "kept", "in_removed")
    return chosen.withColumn("removed", ~F.col("is_kept") & ~F.col("in_kept") & ~touches(F.col("is_kept"))).drop("is_kept", "in_kept")


def tune_bands(similarity: float, recall: float, rows: int) -> int:
    """The least number of bands of ``rows`` values that finds pairs of ``similarity`` with ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def band_keys(shingles: list[np.ndarray], bands: int, rows: int, seed: int = 1) -> np.ndarray:
    """One row of band hashes per shingle set."""
    joined = np.concatenate(shingles)
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    factors = np.random.default_rng(seed).integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(shingles), bands), np.uint64)
    for band, own in enumerate(factors):
        key = np.full(len(shingles), band, np.uint64)
        for factor in own:
            mixed = (joined ^ factor >> np.uint64(7)) * factor
            key = (key ^ np.minimum.reduceat(mixed, starts)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys


def similar_sets(table: pa.Table, similarity: float) -> pa.Table:
    """Links that connect all sets of shingles whose Jaccard similarity is high enough.

    A set is compared with the members of each cluster so far until one is similar, so a
    group of near copies costs about one comparison per member.
    """
    nodes = table["node"].to_pylist()
    sets = [frozenset(np.frombuffer(s, np.uint64).tolist()) for s in table["shingles"].to_pylist()]
    clusters: list[list[int]] = []
    links = []
    for k, own in enumerate(sets):
        joined = [k]
        apart = []
        for cluster in clusters:
            for other in cluster:
                small, large = sorted((len(own), len(sets[other])))
                if small >= similarity * large:
                    shared = len(own & sets[other])
                    if shared >= similarity * (small + large - shared):
                        links.append((nodes[k], nodes[other]))
                        joined = cluster + joined
                        break
            else:
                apart.append(cluster)
        clusters = [*apart, joined]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
    window_words: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per paragraph or window that repeats: ``(id, start, end, n_words, passage_id, n_copies, removed)``.

    A paragraph is a line of at least ``min_words`` words, or a run of shorter lines, up to
    a blank or longer one, that together have as many.
    ``start`` and ``end`` are byte positions in the UTF-8 text.  Paragraphs share a
    ``passage_id`` if a chain of paragraphs joins them, each with a Jaccard similarity of
    ``similarity`` or more to the next over sets of ``shingle_words`` words, A-Z
    lower-cased.  ``removed`` is false for the first of them by id and position alone.

    Windows are ``window_words`` words that are equal but for A-Z case and white space,
    wherever lines break.  Any run of twice as many words that occurs again has one in
    common with its copy, and windows follow each other without gaps.  They overlap each
    other and the paragraphs they lie in.  A window is ``removed`` if another copy stays and
    it overlaps no span that does.

    Null and empty texts have no passages; rows without an id are left out; repeated rows
    repeat their passages; very long texts are searched whole; other columns are ignored; no
    rows give no rows.
    """
    rows = 3
    bands = tune_bands(similarity, recall, rows)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sets = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, end, words in paragraphs_of(text or b"", min_words):
                    shingles = np.unique(shingle_hashes(words, shingle_words))
                    # The same set of shingles is the same passage.
                    node = int(np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1))).astype(np.int64))
                    found.append((key, start, end, len(words), node))
                    sets.append(shingles)
            if found:
                columns = [pa.array(c) for c in zip(*found)]
                keys = pa.array(list(band_keys(sets, bands, rows).view(np.int64)), pa.list_(pa.int64()))
                yield pa.record_batch([columns[0].cast(batch.schema[0].type), *columns[1:], keys], ["id", "start", "end", "n_words", "node", "bands"])

    paragraphs = materialise(
        texts.mapInArrow(cut, f"id {id_type}, start long, end long, n_words long, node long, bands array<long>")
    )
    place = F.struct("id", "start", "end")
    passages = paragraphs.groupBy(F.col("node").alias("passage")).agg(F.min(place).alias("first"), F.count("*").alias("n"))

    keyed = paragraphs.select("node", F.explode("bands").alias("band"))
    heads = keyed.groupBy(F.col("band").alias("head_band")).agg(F.min("node").alias("head"), F.max("node").alias("last"))
    heads = materialise(heads.where("head != last").select("head_band", "head"))
    # The members of a band meet in the group of its smallest member, which mostly is the
    # same for all bands of a passage, so their shingles travel once or twice, not once per band.
    groups = materialise(keyed.join(heads, F.col("band") == F.col("head_band")).select("head", "node").distinct())
    units = comparison_units(groups.join(passages, F.col("node") == F.col("passage")), "head", "node", UNIT_ROWS)
    wanted = units.groupBy(F.col("first.id").alias("doc")).agg(F.collect_list(F.struct("_unit", "node", "first.start", "first.end")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sets = [np.unique(shingle_hashes(text[w["start"] : w["end"]].lower().split(), shingle_words)).tobytes() for w in wanted]
                yield pa.record_batch({"_unit": [w["_unit"] for w in wanted], "node": [w["node"] for w in wanted], "shingles": sets})

    sources = likely_among(texts.where("text is not null"), "id", wanted, "doc")
    compared = sources.join(wanted.hint("shuffle_hash"), F.col("id") == F.col("doc")).select("text", "wanted")
    links = link_units(compared.mapInArrow(fetch, "_unit long, node long, shingles binary"), lambda unit: similar_sets(unit, similarity))
    found = connected_components(links)
    classes = passages.join(found, F.col("passage") == F.col("node"), "left").withColumn("passage_id", F.coalesce("component", "passage"))
    sizes = (
        classes.groupBy(F.col("passage_id").alias("p")).agg(F.sum("n").alias("n_copies"), F.min("first").alias("kept")).where("n_copies > 1")
    )
    repeated = classes.join(sizes, F.col("passage_id") == F.col("p")).select(F.col("passage").alias("of"), "passage_id", "n_copies", "kept")
    columns = ["id", "start", "end", "n_words", "passage_id", "n_copies", "removed"]
    whole = paragraphs.join(materialise(repeated), F.col("node") == F.col("of")).withColumn("removed", place != F.col("kept")).select(columns)
    whole = materialise(whole)
    windows = settled_windows(repeated_windows(texts, window_words), whole).withColumn("n_words", F.lit(window_words).cast("long"))
    return whole.union(windows.select(columns)).withColumnRenamed("id", id_col)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph and window of words that repeats in the documents, with the passage it is a copy of."""
    return repeated_passages(read_documents(spark, tables_dir))
