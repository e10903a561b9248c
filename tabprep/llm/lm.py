"""Language-model scores of documents, from words alone and from words after the one before.

Counts of words and word pairs grow with the corpus, so no task holds them all and they
travel by request: documents are dealt into chunks, every chunk tells each range of hashes
its own distinct words and pairs with their counts, and gets back the totals in the order
it asked.  A word is held once per chunk, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.texts import binary_values, read_documents

END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word is a line break
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PAIR_FACTOR, MIX_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end token after each text, and the number of tokens per text."""
    buffer = np.frombuffer(b"".join(text + b"\n" for text in texts).lower(), np.uint8)
    white = WHITE[buffer]
    starts = ~white & np.concatenate(([True], white[:-1]))
    offsets = np.append(np.flatnonzero(starts[~white]), len(white) - white.sum()).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(buffer[~white])]
    ).dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w) for w in binary_values(words.dictionary)], np.uint64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    before = np.concatenate(([0], np.cumsum(starts)))[ends]
    tokens = np.insert(known[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64), before, END)
    return tokens, np.diff(before, prepend=0) + 1


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as compressed differences, byte by byte."""
    steps = np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return zstandard.compress(steps.T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype(np.int64).tobytes(), 1)


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def packed_ranges(grams: np.ndarray, learnt: np.ndarray, n_ranges: int) -> Iterator[tuple[bytes, bytes]]:
    """For each range of hashes, the distinct n-grams and how often each is among the learnt ones."""
    distinct, at = np.unique(grams, return_inverse=True)
    counts = np.bincount(at[learnt], minlength=len(distinct))
    limits = np.array([k * 2**64 // n_ranges for k in range(1, n_ranges)], np.uint64)
    cuts = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
    return ((pack(distinct[a:b]), pack_counts(counts[a:b])) for a, b in zip(cuts, cuts[1:]))


def total_counts(hashes: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct hashes, their summed counts, and where each packed array's hashes are among them."""
    parts = [unpack(h) for h in hashes]
    distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, np.concatenate([unpack_counts(c) for c in counts]))
    return distinct, totals, np.split(at, np.cumsum([len(p) for p in parts])[:-1])


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; the first follows an end token."""
    before = np.concatenate(([END], tokens[:-1]))
    return (before * PAIR_FACTOR ^ tokens) * MIX_FACTOR


def lm_scores(
    docs: DataFrame,
    is_training: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    smoothing: float = 0.1,
    pair_share: float = 0.5,
    chunk_bytes: int = 8_000_000,
) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    Tokens are runs of anything but ASCII white space, A-Z lower-cased, and an end token
    per text.  Rows where the boolean column ``is_training`` is true are learnt from.
    ``base_score`` is the log10 probability under smoothed word counts; ``n_known`` counts
    tokens that occur in training.  ``score`` mixes, by ``pair_share``, the probability of
    a word after the one before it with that of the word alone, which stands by itself where
    training has not seen the word before.  Both use the exact counts of all training rows,
    and the probabilities of all next words sum to one.

    ``chunk_bytes`` bounds what a task holds and does not change the results.

    A null or empty text is one end token.  Repeated rows count each time.  Other columns
    are ignored; no rows give no rows.
    """
    docs = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col(is_training), F.lit(False)).alias("training"),
        F.coalesce(F.col(id_col).cast("string"), F.monotonically_increasing_id().cast("string")).alias("deal"),
    )
    n_chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("deal", "text"), F.lit(n_chunks))).drop("deal")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens, sizes = token_hashes(table["text"].to_pylist())
        learnt = np.repeat(table["training"].to_numpy(), sizes)
        words, pairs = (packed_ranges(grams, learnt, n_chunks) for grams in (tokens, pair_hashes(tokens)))
        parts = [(key[0].as_py(), k, *word, *pair) for k, (word, pair) in enumerate(zip(words, pairs))]
        return pa.table(list(map(pa.array, zip(*parts))), ["chunk", "range", "words", "word_counts", "pairs", "pair_counts"])

    def answer(table: pa.Table) -> pa.Table:
        def totals_of(hashes: str, counts: str) -> tuple[np.ndarray, list[bytes]]:
            _, totals, places = total_counts(table[hashes].to_pylist(), table[counts].to_pylist())
            return totals, [pack_counts(totals[at]) for at in places]

        totals, word_counts = totals_of("words", "word_counts")
        _, pair_counts = totals_of("pairs", "pair_counts")
        n = len(table)
        return pa.table(
            {
                "chunk": table["chunk"],
                "range": table["range"],
                "word_counts": word_counts,
                "pair_counts": pair_counts,
                "tokens": np.full(n, totals.sum()),
                "distinct": np.full(n, np.count_nonzero(totals)),
            }
        )

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = token_hashes(texts["text"].to_pylist())
        answers = answers.sort_by("range")

        def counts_of(grams: np.ndarray, column: str) -> np.ndarray:
            at = np.unique(grams, return_inverse=True)[1]
            return np.concatenate([unpack_counts(c) for c in answers[column].to_pylist()])[at]

        alone, pairs = counts_of(tokens, "word_counts"), counts_of(pair_hashes(tokens), "pair_counts")
        n, v = pc.sum(answers["tokens"]).as_py(), pc.sum(answers["distinct"]).as_py()
        share = (alone + smoothing) / (n + smoothing * (v + 1))
        before = np.roll(alone, 1)  # the last token is an end token, which the first one follows
        mixed = np.where(before > 0, pair_share * pairs / np.maximum(before, 1) + (1 - pair_share) * share, share)
        first = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "id": texts["id"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((alone > 0).astype(np.int64), first),
                "train_tokens": np.full(len(sizes), n),
                "base_score": np.add.reduceat(np.log10(share), first),
                "score": np.add.reduceat(np.log10(mixed), first),
            }
        )

    asked = dealt.groupBy("chunk").applyInArrow(
        ask, "chunk long, range long, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answered = asked.groupBy("range").applyInArrow(
        answer, "chunk long, range long, word_counts binary, pair_counts binary, tokens long, distinct long"
    )
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_col)


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model that has not seen a tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_documents(spark, tables_dir).select("doc_id", "text", (~held_out).alias("training"))
    scored = lm_scores(docs, "training")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
