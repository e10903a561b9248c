"""Benchmark decontamination as a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and a window into shingles.
A document that contains a window contains all of its shingles, so the rarest one in the
corpus is the only prefix that has to be joined.  A joined shingle fixes where the window
would start; length and position bounds drop windows that would not fit, and the rest are
verified word by word.

The items are cut into blocks of bounded size, and a few blocks are broadcast at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.texts import materialise, read_documents, text_function

# Letters lower-cased, all other ASCII but digits turned into spaces.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


@dataclass
class Windows:
    """Windows of a block of items, with words as codes from 1; 0 is any other word."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray  # a row per window, zeros after a short one
    lengths: np.ndarray
    items: list[list[str]]  # ids of the items that hold the window
    shingle_words: int

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def keys(self, codes: np.ndarray, size: int) -> np.ndarray:
        """One number per run of ``size`` codes along the last axis, -1 if one is 0."""
        if codes.shape[-1] < size:
            return np.empty((*codes.shape[:-1], 0), np.int64)
        n = codes.shape[-1] - size + 1
        key, known = np.int64(0), np.True_
        for k in range(size):
            code = codes[..., k : k + n]
            key = key * (len(self.vocabulary) + 1) + code
            known = known & (code > 0)
        return np.where(known, key, -1)

    def by_size(self) -> Iterator[tuple[int, np.ndarray]]:
        """Shingle sizes in use, each with the windows that take it."""
        sizes = np.minimum(self.lengths, self.shingle_words)
        for size in np.unique(sizes).tolist():
            yield size, np.flatnonzero(sizes == size)


def cut_windows(items: list[tuple[str, bytes]], window_words: int, shingle_words: int) -> Windows:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple, set[str]] = {}
    for item, text in items:
        codes = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        for start in range(max(1, len(codes) - window_words + 1) if codes else 0):
            found.setdefault(tuple(codes[start : start + window_words]), set()).add(item)
    table = np.zeros((len(found), window_words), np.int64)
    for row, window in zip(table, found):
        row[: len(window)] = window
    return Windows(vocabulary, table, np.count_nonzero(table, axis=1), [sorted(ids) for ids in found.values()], shingle_words)


def shingle_counts(docs: DataFrame, text_col: str, blocks: list[Windows]) -> list[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """For each block and shingle size the benchmark's shingles and how often all documents hold them."""
    keys = []
    for windows in blocks:
        found = {size: np.unique(windows.keys(windows.codes[rows], size)) for size, rows in windows.by_size()}
        keys.append({size: known[known >= 0] for size, known in found.items()})
    shared = docs.sparkSession.sparkContext.broadcast((blocks, keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, keys = shared.value
        totals = [{size: np.zeros(len(known), np.int64) for size, known in own.items()} for own in keys]
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text or b"")
                for windows, own, total in zip(blocks, keys, totals):
                    codes = windows.encode(words)
                    for size, known in own.items():
                        key = windows.keys(codes, size)
                        key = key[key >= 0]
                        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                        np.add.at(total[size], at[known[at] == key], 1)
        for block, own in enumerate(totals):
            for size, total in own.items():
                at = np.flatnonzero(total)
                yield pa.record_batch({"block": np.full(len(at), block), "size": np.full(len(at), size), "at": at, "n": total[at]})

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "block long, size long, at long, n long")
    counts = [{size: np.zeros(len(known), np.int64) for size, known in own.items()} for own in keys]
    for block, size, at, n in rows.groupBy("block", "size", "at").agg(F.sum("n")).collect():  # at most one row per benchmark shingle
        counts[block][size][at] = n
    return [{size: (known, total[size]) for size, known in own.items()} for own, total in zip(keys, counts)]


def rarest_prefixes(windows: Windows, counts: dict) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each shingle size ``(keys, windows, offsets)``, sorted by key: each window's rarest shingle."""
    prefixes = {}
    for size, rows in windows.by_size():
        known, n = counts[size]
        keys = windows.keys(windows.codes[rows], size)
        rarity = np.where(keys < 0, np.iinfo(np.int64).max, n[np.minimum(np.searchsorted(known, keys), len(known) - 1)])
        offsets = rarity.argmin(axis=1)
        key = keys[np.arange(len(rows)), offsets]
        order = np.argsort(key, kind="stable")
        prefixes[size] = key[order], rows[order], offsets[order]
    return prefixes


def find_windows(codes: np.ndarray, windows: Windows, prefixes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and windows of every occurrence in a document."""
    starts, found = [], []
    for size, (keys, rows, offsets) in prefixes.items():
        key = windows.keys(codes, size)
        known = np.flatnonzero(key >= 0)
        low, high = (np.searchsorted(keys, key[known], side) for side in ("left", "right"))
        joined = high > low
        position, low, n = known[joined], low[joined], (high - low)[joined]
        if len(n):
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            row, start = rows[at], np.repeat(position, n) - offsets[at]
            fits = (start >= 0) & (start + windows.lengths[row] <= len(codes))
            row, start = row[fits], start[fits]
            for k in range(windows.codes.shape[1]):
                want = windows.codes[row, k]
                same = (want == 0) | (codes[np.minimum(start + k, len(codes) - 1)] == want)
                row, start = row[same], start[same]
            starts.append(start)
            found.append(row)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *found])


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    block_bytes: int = 4_000_000,
    blocks_at_once: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, n_words, hits, item_ids)`` of every row.

    ``items`` has an id and a text column.  Words are runs of ASCII letters and digits and
    of all other characters beyond ASCII, A-Z lower-cased.  ``hits`` are the ranges
    ``(start, end)`` of document words inside any occurrence of a window of
    ``window_words`` consecutive item words; an item of fewer words is one window.
    ``item_ids`` names the items with such a window, as sorted strings.

    Workers hold ``blocks_at_once`` blocks of about ``block_bytes`` of item text at a time;
    a larger benchmark takes several passes, with the same result.  Null and empty texts
    have no words on either side; a null item id reads as an empty string; items repeated
    under one id count once; rows that repeat an id or have none come back with their own
    hits; very long texts are read whole.  No items give documents without hits.
    """
    item_id, item_text = (F.col(f"`{c}`") for c in items.columns[:2])
    items = items.select(F.coalesce(item_id.cast("string"), F.lit("")).alias("id"), item_text.cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    block_of = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for first in range(0, n_blocks, blocks_at_once):
        blocks = []
        for block in range(first, min(first + blocks_at_once, n_blocks)):
            texts = [(r["id"], bytes(r["text"] or b"")) for r in items.where(block_of == block).collect()]
            blocks.append(cut_windows(texts, window_words, shingle_words))
        blocks = [windows for windows in blocks if windows.items]
        counts = shingle_counts(own, "text", blocks) if blocks else []
        shared = docs.sparkSession.sparkContext.broadcast([(w, rarest_prefixes(w, c)) for w, c in zip(blocks, counts)])
        overlap = overlap_of(shared)("text")
        if found is None:
            found = own.select("id", "text", overlap.alias("o"))
        else:
            both = materialise(found).select("id", "text", "o", overlap.alias("more"))
            found = both.select("id", "text", joined_overlap(F.col("o"), F.col("more")).alias("o"))
    return found.select(F.col("id").alias(id_col), "o.*")


def joined_overlap(a: Column, b: Column) -> Column:
    """Both overlaps of a text in one, with ranges that touch joined."""

    def add(ranges: Column, r: Column) -> Column:
        last = F.try_element_at(ranges, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when(last["end"] >= r["start"], F.concat(F.slice(ranges, 1, F.size(ranges) - 1), F.array(longer))).otherwise(
            F.concat(ranges, F.array(r))
        )

    every = F.array_sort(F.concat(a["hits"], b["hits"]))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(every, F.array().cast("array<struct<start:int,end:int>>"), add).alias("hits"),
        F.array_sort(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
    )


def overlap_of(shared: Broadcast) -> Callable[[Column | str], Column]:
    def overlap(text: bytes) -> tuple:
        words = words_of(text)
        change = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for windows, prefixes in shared.value:
            starts, found = find_windows(windows.encode(words), windows, prefixes)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + windows.lengths[found], -1)
            items.update(i for w in np.unique(found) for i in windows.items[w])
        inside = np.concatenate(([0], change.cumsum() > 0, [0])) if items else np.zeros(1, int)
        edges = np.flatnonzero(np.diff(inside.astype(int))).tolist()
        hits = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        return len(words), hits, sorted(items)

    return text_function(overlap, "n_words long, hits array<struct<start:int,end:int>>, item_ids array<string>")


def n_hit_words(hits: str = "hits"):
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, by windows of ten words."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")
    found = benchmark_overlap(read_documents(spark, tables_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        n_hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
