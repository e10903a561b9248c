"""Jaccard join of documents over word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams are columns of an incidence matrix; its product with its own
transpose holds the number of n-grams that any two documents share.  Nearly all of it is
never computed.

A pair that is similar enough can differ in a number of n-grams that its sizes bound.  The
columns are cut, by hash, into one more block than that, so such a pair agrees entirely in
at least one block, and only documents that agree in a block meet.  No pair is lost, and an
n-gram that fills a third of the corpus draws no documents together by itself.

Where documents meet, overlaps are accumulated block of columns by block of columns, after
rows that share too few n-grams for their size have been dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.linking import comparison_units, connected_components, likely_among, link_units
from tabprep.llm.texts import materialise, read_documents, shingle_hashes

FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PIVOTS = 256
COLUMNS = 4096
UNIT_GRAMS = 2_000_000
ROW_GRAMS = 500  # what a row costs besides its n-grams


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams, A-Z lower-cased."""
    return np.unique(shingle_hashes(text.lower().split(), size))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * FACTOR
    return (hashes ^ hashes >> np.uint64(32)) * MIX


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mixed(np.append(mixed(grams).sum(dtype=np.uint64), np.uint64(len(grams)))).sum().astype(np.int64))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Upper limits of size classes so wide that similar sets lie in the same or the next one."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 7 // 5, limits[-1] * 100 // percent))
    return np.array(limits)


def block_keys(grams: np.ndarray, percent: int, limits: np.ndarray) -> np.ndarray:
    """Hashes of each block of columns, under the partition of each class a similar smaller set may have.

    With the smaller set of up to ``limit`` n-grams, two similar sets differ in at most
    ``limit * (100 - percent) / percent`` of them.
    """
    own = int(np.searchsorted(limits, len(grams)))
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams), dtype=np.uint64))
    keys = []
    for k in range(max(0, own - 1), own + 1):
        if 100 * limits[k] >= percent * len(grams):
            blocks = int(limits[k]) * (100 - percent) // percent + 1
            edges = np.array([b * 2**64 // blocks for b in range(blocks)], np.uint64)
            starts = np.searchsorted(grams, edges)
            block = sums[np.append(starts[1:], len(grams))] - sums[starts]
            keys.append(mixed(block + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(k << 32))))
    return np.concatenate(keys)


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows ``a`` with rows ``b``; a label is the first row of its component."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        root = np.arange(len(label))
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        label = root[label]


def overlaps(codes: np.ndarray, starts: np.ndarray, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """N-grams shared by each pivot row with each other row: a matrix product in blocks of columns."""
    columns = np.unique(np.concatenate([codes[starts[p] : starts[p + 1]] for p in pivots]))

    def entries(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.concatenate([codes[starts[r] : starts[r + 1]] for r in which])
        row = np.repeat(np.arange(len(which)), starts[which + 1] - starts[which])
        at = np.minimum(np.searchsorted(columns, own), len(columns) - 1)
        known = columns[at] == own
        order = np.argsort(at[known], kind="stable")
        return row[known][order], at[known][order]

    left, right = entries(pivots), entries(rows)
    total = np.zeros((len(pivots), len(rows)))
    for low in range(0, len(columns), COLUMNS):
        blocks = []
        for (row, at), height in ((left, len(pivots)), (right, len(rows))):
            part = slice(*np.searchsorted(at, [low, low + COLUMNS]))
            block = np.zeros((height, min(COLUMNS, len(columns) - low)), np.float32)
            block[row[part], at[part] - low] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total


def similar_rows(grams: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is linked to, directly or not.

    Sets are compared until those left to compare are all linked with each other, so a
    group of near copies costs one pass over it and not one for each pair.
    """
    n = len(sizes)
    label = np.arange(n)
    _, codes, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[codes] > 1
    row = np.repeat(np.arange(n), sizes)[shared]
    codes = codes[shared]
    held = np.bincount(row, minlength=n)
    starts = np.concatenate(([0], np.cumsum(held)))
    left = np.flatnonzero(100 * held >= percent * sizes)
    while len(left) and (label[left] != label[left[0]]).any():
        # Members of small components first: the largest may never need a turn.
        weight = np.bincount(label[left], minlength=n)[label[left]]
        left = left[np.lexsort((label[left], weight))]
        pivots = left[:PIVOTS]
        span = sizes[pivots].min() * percent, sizes[pivots].max() * 100
        rows = left[(100 * sizes[left] >= span[0]) & (percent * sizes[left] <= span[1])]
        total = overlaps(codes, starts, rows, pivots)
        union = sizes[pivots][:, None] + sizes[rows][None, :] - total
        a, b = np.nonzero(100 * total >= percent * union)
        label = merged(label, pivots[a], rows[b])
        left = left[PIVOTS:]
    return label


def ngram_jaccard_join(
    docs: DataFrame,
    ngram_words: int = 3,
    percent: int = 90,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit_grams: int = UNIT_GRAMS,
) -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A document's set
    are its distinct runs of ``ngram_words`` words; fewer words make one of them all.  Two
    documents are linked if the sets' intersection is at least ``percent`` hundredths of
    their union, and ``component_id`` is the smallest id reachable over links, the
    document's own included.  The id must be a 64-bit integer.

    ``unit_grams`` bounds what a task compares at once and does not change the result.

    A null or empty text has an empty set and is linked with nothing.  Repeated rows are
    linked with each other.  A row without an id gets the component of the rows like it, or
    none.  Very long texts are compared whole.  Other columns are ignored; no rows give no
    rows.
    """
    limits = size_classes(percent, 2**40)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn(
        "place", F.coalesce("id", F.xxhash64("text"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(text or b"", ngram_words) for text in batch.column(2).to_pylist()]
            keys = [block_keys(s, percent, limits).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            cuts = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            blocks = pa.ListArray.from_arrays(cuts, np.concatenate([np.empty(0, np.int64), *keys]))
            columns = [pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(set_key, sets)), pa.int64()), blocks]
            yield pa.record_batch([batch.column(0), batch.column(1), *columns], ["id", "place", "n", "node", "blocks"])

    own = materialise(
        texts.select("id", "place", "text").mapInArrow(read, "id long, place long, n long, node long, blocks array<long>")
    )
    filled = own.where("n > 0")
    keyed = filled.select("node", F.explode("blocks").alias("block"))
    heads = keyed.groupBy(F.col("block").alias("shared")).agg(F.min("node").alias("head"), F.max("node").alias("last"))
    # Written out, so that the join can split a block that many near copies share.
    heads = materialise(heads.where("head != last").select("shared", "head"))
    # Documents that meet in many blocks mostly meet the same smallest one, so they travel once.
    groups = materialise(keyed.join(heads, F.col("block") == F.col("shared")).select("head", "node").distinct())

    distinct = filled.groupBy(F.col("node").alias("of")).agg(F.min("id").alias("first"), F.min("place").alias("place"), F.max("n").alias("n"))
    members = groups.join(distinct, F.col("node") == F.col("of"))
    units = comparison_units(members, "head", "node", unit_grams, F.col("n") + ROW_GRAMS)
    wanted = units.groupBy(F.col("place").alias("wanted")).agg(F.collect_list("_unit").alias("units"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, units in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = ngram_set(text, ngram_words)
                n = len(units)
                yield pa.record_batch({"_unit": units, "node": [set_key(grams)] * n, "grams": [grams.tobytes()] * n})

    def link(unit: pa.Table) -> pa.Table:
        nodes, packed = unit["node"].to_numpy(), unit["grams"].to_pylist()
        sizes = np.array([len(p) // 8 for p in packed])
        first = similar_rows(np.frombuffer(b"".join(packed), np.uint64), sizes, percent)
        linked = first != np.arange(len(first))
        return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})

    nameless = texts.where("id is null").select("place", "text").dropDuplicates(["place"])
    sources = texts.where("id is not null").select("place", "text").union(nameless)
    compared = likely_among(sources, "place", wanted, "wanted").join(wanted.hint("shuffle_hash"), F.col("place") == F.col("wanted")).select("text", "units")
    links = link_units(compared.mapInArrow(fetch, "_unit long, node long, grams binary"), link)
    found = connected_components(links)
    placed = distinct.join(found, F.col("of") == F.col("node"), "left").select(
        "of", "first", F.coalesce("component", "of").alias("component")
    )
    smallest = placed.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("component_id"))
    classes = materialise(placed.join(smallest, F.col("component") == F.col("c")).select("of", "component_id"))
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return own.join(classes, F.col("node") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def document_jaccard_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document under links of 90 % common three-word n-grams."""
    return ngram_jaccard_join(read_documents(spark, tables_dir))
