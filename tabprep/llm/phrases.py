"""Phrase collocations, mined by SON partitioning.

The corpus is dealt into shards.  Each shard is mined completely at a support lowered in
proportion, so a phrase that is frequent overall is found in at least one shard; what any
shard found is counted over all of them.  There are always as many shards as the wanted
support or more, so the lowered support is one, and the counts that the shards report add up
to exact ones without reading the corpus again.

Nearly all phrases are rare, so they are mined in two steps: words and pairs first, then
longer phrases, which can only be frequent where all their pairs are.  Counts travel as
sorted hashes, a message from each shard to each range of hashes; a range answers each shard
which of its phrases are frequent, and asks one shard for the wording.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.lm import pack, pack_counts, unpack, unpack_counts
from tabprep.llm.texts import binary_values, materialise, read_documents

# What a byte is: 0 part of a word, 1 between words, 2 between pieces that no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Shard:
    """The words of some texts as numbers, and hashes of the phrases at each position."""

    def __init__(self, table: pa.Table):
        texts = [text + b"\n" for text in table["text"].to_pylist()]
        self.langs = table["lang"].to_pylist()
        buffer = np.frombuffer(b"".join(texts).lower(), np.uint8)
        kind = KIND[buffer]
        word = kind == 0
        starts = word & np.concatenate(([True], ~word[:-1]))
        offsets = np.append(np.flatnonzero(starts[word]), np.count_nonzero(word)).astype(np.int32)
        data = [None, pa.py_buffer(offsets), pa.py_buffer(buffer[word])]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, data).dictionary_encode()
        self.words = binary_values(words.dictionary)
        self.codes = words.indices.to_numpy()
        starts = np.flatnonzero(starts)
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        self.text = np.searchsorted(np.cumsum(list(map(len, texts))), starts, "right")
        known = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)
        self.tokens = known[self.codes]
        self.alone = (seeds[self.text] * FACTOR ^ self.tokens) * MIX

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the hash of the phrase at each position, and whether one piece holds it."""
        hashes = self.alone
        for size in range(1, longest + 1):
            if size > 1:
                hashes = (hashes[:-1] * FACTOR ^ self.tokens[size - 1 :]) * MIX
                hashes ^= hashes >> np.uint64(31)
            yield size, hashes, self.piece[: len(hashes)] == self.piece[size - 1 :]

    def short(self) -> np.ndarray:
        """Hashes of all words and pairs."""
        return np.concatenate([hashes[whole] for _, hashes, whole in self.phrases(2)])

    def long(self, frequent: np.ndarray, longest: int) -> np.ndarray:
        """Hashes of all longer phrases whose pairs are all among the sorted hashes ``frequent``."""
        found, pairs = [np.empty(0, np.uint64)], np.empty(0, bool)
        for size, hashes, whole in self.phrases(longest):
            if size == 2:
                pairs = whole & among(hashes, frequent)
            elif size > 2:
                for k in range(size - 1):
                    whole = whole & pairs[k : k + len(whole)]
                found.append(hashes[whole])
        return np.concatenate(found)

    def wording(self, wanted: np.ndarray, longest: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Place among the sorted hashes ``wanted``, language and words of each phrase."""
        for size, hashes, whole in self.phrases(longest):
            at = np.flatnonzero(whole & among(hashes, wanted))
            distinct, first = np.unique(hashes[at], return_index=True)
            places = np.searchsorted(wanted, distinct).tolist()
            codes = np.stack([self.codes[at[first] + k] for k in range(size)], axis=1).tolist()
            for place, text, own in zip(places, self.text[at[first]].tolist(), codes):
                yield place, self.langs[text], b" ".join([self.words[c] for c in own])


def among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def messages(shard: int, hashes: np.ndarray, n_ranges: int) -> pa.Table:
    """Distinct hashes with their counts, one row for each range of hashes."""
    distinct, counts = np.unique(hashes, return_counts=True)
    limits = np.array([k * 2**64 // n_ranges for k in range(1, n_ranges)], np.uint64)
    cuts = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
    rows = [(shard, k, pack(distinct[a:b]), pack_counts(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    schema = pa.schema({"shard": pa.int64(), "range": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def verdicts(table: pa.Table, min_count: int) -> pa.Table:
    """Each shard's frequent hashes with their total counts; one shard is asked for the wording of each."""
    parts = [unpack(h) for h in table["hashes"].to_pylist()]
    distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, np.concatenate([unpack_counts(c) for c in table["counts"].to_pylist()]))
    named = totals < min_count
    columns: dict[str, list] = {"shard": [], "hashes": [], "totals": []}
    end = 0
    for shard, part in zip(table["shard"].to_pylist(), parts):
        own = at[end : end + len(part)]
        end += len(part)
        own = own[totals[own] >= min_count]
        columns["shard"].append(shard)
        columns["hashes"].append(pack(distinct[own]))
        columns["totals"].append(pack_counts(np.where(named[own], 0, totals[own])))
        named[own] = True
    return pa.table(columns)


def joined(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All frequent hashes of a shard, sorted, with the totals of those it has to name."""
    none = np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.concatenate([none[0], *map(unpack, answers["hashes"].to_pylist())])
    totals = np.concatenate([none[1], *map(unpack_counts, answers["totals"].to_pylist())])
    order = np.argsort(hashes)
    return hashes[order], totals[order]


def phrase_counts(
    docs: DataFrame,
    min_count: int,
    max_words: int = 4,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 16_000_000,
) -> DataFrame:
    """``(lang, phrase, count)`` of every word and phrase with ``min_count`` occurrences or more in its language.

    A row with a null ``phrase`` holds the number of all words of the language.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).cast("binary").alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col(id_col).cast("string"), F.monotonically_increasing_id().cast("string")).alias("deal"),
    )
    n_shards = max(min_count, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1)
    dealt = texts.select("lang", "text", F.pmod(F.xxhash64("deal", "text"), F.lit(n_shards)).alias("shard"))
    message = "shard long, range long, hashes binary, counts binary"
    answer = "shard long, hashes binary, totals binary"

    def mine_short(key: tuple, table: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), Shard(table).short(), n_shards)

    def mine_long(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), Shard(table).long(joined(answers)[0], max_words), n_shards)

    def name(table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table)
        hashes, totals = joined(answers)
        wanted = totals > 0
        hashes, totals = hashes[wanted], totals[wanted].tolist()
        rows = [(lang, phrase, totals[place]) for place, lang, phrase in shard.wording(hashes, max_words)]
        words = np.bincount(shard.text, minlength=len(shard.langs))
        own: dict[bytes, int] = {}
        for lang, n in zip(shard.langs, words.tolist()):
            own[lang] = own.get(lang, 0) + n
        rows += [(lang, None, n) for lang, n in own.items()]
        langs, phrases, counts = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(langs, pa.binary()), pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())], ["lang", "phrase", "count"])

    shards = dealt.groupBy("shard")
    short = materialise(shards.applyInArrow(mine_short, message).groupBy("range").applyInArrow(lambda t: verdicts(t, min_count), answer))
    mined = shards.cogroup(short.groupBy("shard")).applyInArrow(mine_long, message)
    long = mined.groupBy("range").applyInArrow(lambda t: verdicts(t, min_count), answer)
    named = shards.cogroup(short.union(long).groupBy("shard")).applyInArrow(name, "lang binary, phrase binary, count long")
    # Only the numbers of words come from several shards.
    return named.groupBy(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("count").alias("count")
    )


def collocations(
    docs: DataFrame,
    min_count: int = 30,
    top: int = 2000,
    max_words: int = 4,
    covered_percent: int = 80,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 16_000_000,
) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut at ``.,;:!?`` and line breaks, then at blanks into words, A-Z
    lower-cased.  A phrase of 2 to ``max_words`` words counts ``a`` times, which must be
    ``min_count`` or more; cut in two, its parts count ``l`` and ``r`` times, and its score
    is ``floor(2000000 a / (l + r))`` at the cut where that is least, the first one if
    several are.  ``n`` is the number of words of the language.  A phrase is dropped if a
    longer one around it counts ``covered_percent`` hundredths of ``a`` or more.  Ties go to
    the higher ``a``, then to the first phrase by its UTF-8 bytes.

    A null language is ``und``; a null or empty text has no words; repeated rows and rows
    without an id count each time; very long texts are read whole; other columns are
    ignored; no rows give no rows.
    """
    counted = materialise(phrase_counts(docs, min_count, max_words, lang_col, id_col, text_col, shard_bytes))
    known = counted.where("phrase is not null").select("lang", "phrase", "count", F.split("phrase", " ").alias("words"))
    phrases = known.where(F.size("words") > 1).withColumnRenamed("count", "a")

    def part(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    lengths = F.size("words")
    spans = F.sequence(F.lit(1), lengths - 1)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(spans).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, lengths - F.col("k")).alias("rest")
    )
    sides = [known.select("lang", F.col("phrase").alias(side), F.col("count").alias(n)) for side, n in (("first", "l"), ("rest", "r"))]
    scored = cuts.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "rest"])
    scored = scored.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
    least = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(lengths > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), lengths - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), lengths - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered_percent, F.lit(False))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counted.where("phrase is null").select("lang", F.col("count").alias("n"))
    best = least.join(around, ["lang", "phrase"], "left").where(~covered).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language in the documents."""
    return collocations(read_documents(spark, tables_dir))
