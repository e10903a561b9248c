"""SimHash near-duplicates: word-shingle fingerprints and tiled exact comparison.

A document's fingerprint has a bit set where more than half of its shingle hashes have it.
Near copies share most shingles, so their fingerprints differ in few bits.

Two fingerprints within ``max_bits`` differing bits agree entirely in at least two of
``max_bits + 2`` blocks of their 64 bits, so only fingerprints that share a pair of blocks
are compared.  Those are sorted by their number of set bits and compared in tiles by
exclusive-or and bit counts; a pair of tiles whose bit counts lie further apart than
``max_bits`` is skipped.  No pair within the distance is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.linking import connected_components, link_groups
from tabprep.llm.texts import materialise, read_documents, shingle_hashes, text_function

UNIT_ROWS = 4096
TILE = 1024


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The fingerprint as an unsigned number; zero for a text without words."""
    hashes = shingle_hashes(text.lower().split(), shingle_words)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """SimHash fingerprint of a text column, as a signed 64-bit number."""

    def signed(text: bytes) -> tuple:
        return (int(np.uint64(fingerprint_of(text, shingle_words)).astype(np.int64)),)

    return text_function(signed, "fingerprint long")(text)["fingerprint"]


def smallest_linked(prints: np.ndarray, max_bits: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked to, directly or not.

    ``prints`` must be sorted by bit count.
    """
    n = len(prints)
    ones = np.bitwise_count(prints).astype(np.int64)
    label = np.arange(n)
    while True:
        before = label.copy()
        for i in range(0, n, tile):
            rows = slice(i, i + tile)
            for j in range(i, n, tile):
                if ones[j] - ones[rows][-1] > max_bits:
                    break
                cols = slice(j, j + tile)
                near = np.bitwise_count(prints[rows, None] ^ prints[None, cols]) <= max_bits
                if i != j and not near.any():
                    continue
                label[rows] = np.minimum(label[rows], np.where(near, label[None, cols], n).min(axis=1))
                label[cols] = np.minimum(label[cols], np.where(near, label[rows, None], n).min(axis=0))
        label = label[label]
        if (label == before).all():
            return label


def fingerprint_links(prints: DataFrame, max_bits: int, unit_rows: int = UNIT_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints are near.

    ``prints`` holds distinct ``(fingerprint, node)`` rows.
    """
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    masks = [2**high - 2**low for low, high in zip(edges, edges[1:])]
    both = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    blocks = [F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask))) for mask in both]
    shared = prints.withColumn("block", F.explode(F.array(*blocks)))

    def link(unit: pa.Table) -> pa.Table:
        prints = unit["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(prints), kind="stable")
        nodes = unit["node"].to_numpy()[order]
        first = smallest_linked(prints[order], max_bits)
        linked = first != np.arange(len(first))
        return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})

    return link_groups(shared, "block", "node", link, unit_rows)


def simhash_near_dedup(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Documents whose
    fingerprints differ in ``max_bits`` or fewer bits are linked, and ``component_id`` is
    the smallest id reachable over links, so the documents to keep are those where it
    equals their own id.  The id must be a 64-bit integer.

    Null and empty texts have fingerprint zero and are linked like any other; repeated
    rows are linked with each other; a row without an id gets the component of rows with the
    same fingerprint, or none; other columns are ignored; no rows give no rows.
    """
    own = materialise(docs.select(F.col(id_col).cast("long").alias("node"), fingerprints(text_col, shingle_words).alias("fingerprint")))
    distinct = own.groupBy("fingerprint").agg(F.min("node").alias("node"))
    found = connected_components(fingerprint_links(distinct.where("node is not null"), max_bits))
    classes = distinct.join(found, "node", "left").select(
        F.col("fingerprint").alias("shared"), F.coalesce("component", "node").alias("component_id")
    )
    return own.join(classes, F.col("fingerprint") == F.col("shared")).select(
        F.col("node").alias(id_col), "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 4-word shingles, 4 differing bits."""
    found = simhash_near_dedup(read_documents(spark, tables_dir), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
