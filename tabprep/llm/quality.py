"""Quality rules: word and line statistics, then compression bands.

Text that compresses far better than prose of its length repeats itself; text that hardly
compresses is encoded or random.  Zstandard ratios (compressed bytes per byte) of the
whole document and of fixed chunks are held against limits that depend on the length,
because short inputs leave the compressor little to refer back to, and on the bytes per
character, because letters of several bytes compress better.

General limits catch only what no prose reaches.  ``learn_bands`` draws narrower ones from
documents known to be good, for the lengths and scripts that have enough of them.
"""

from __future__ import annotations

from math import floor, log2

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.texts import read_documents, text_function
from tabprep.session import path_status

WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

# (least bytes, lowest ratio, highest ratio); a length takes the last row it reaches.  The
# lowest ratio is divided by the square root of the bytes per character.
DOCUMENT_BANDS = (
    (0, 0.0, 9.0),
    (128, 0.30, 1.1),
    (256, 0.30, 0.95),
    (512, 0.30, 0.85),
    (1024, 0.28, 0.80),
    (2048, 0.26, 0.78),
    (4096, 0.25, 0.76),
    (8192, 0.24, 0.75),
    (16384, 0.22, 0.75),
    (32768, 0.20, 0.75),
    (65536, 0.18, 0.75),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "zstd_ratio double, n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, range(n)))  # numbers equal words alike
    if len(last) == n:
        return 0
    word = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pair, third = word[:-2] * n + word[1:-1], word[2:]
    order = np.lexsort((third, pair))  # brings equal windows next to each other
    pair, third = pair[order], third[order]
    same = (pair[1:] == pair[:-1]) & (third[1:] == third[:-1])
    repeats = np.zeros(n - 2, bool)
    repeats[order[1:][same]] = repeats[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= repeats
    return int(covered.sum())


def in_band(ratio: float, text: bytes, bands: tuple, learnt: dict[tuple[int, int], tuple[float, float]]) -> bool:
    """Whether a ratio suits the text: by the learnt limits of its length and script, or else the general ones."""
    size = max(1, len(text))
    n_chars = max(1, len(text.translate(None, CONTINUATION)))
    limits = learnt.get((floor(2 * log2(size)), floor(size / n_chars + 0.5)))
    if limits is None:
        _, low, high = [band for band in bands if band[0] <= len(text)][-1]
        limits = low * (n_chars / size) ** 0.5, high
    return limits[0] <= ratio <= limits[1]


def learn_bands(
    docs: DataFrame,
    good_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 4.0,
    min_documents: int = 30,
) -> dict[tuple[int, int], tuple[float, float]]:
    """Limits of the ratio by length and script, from the documents whose ids ``good_ids`` lists.

    A class is half an octave of length and a whole number of bytes per character.  Its limits
    lie ``tolerance`` standard deviations from the mean ratio of its good documents; a class
    with fewer than ``min_documents`` of them gets none.  All listed documents that pass the
    word rules count, and only their figures are shuffled, not their texts.  Rows without an id
    or text count for nothing, an id listed twice counts once, and no rows give no limits.
    """
    size, n_chars = F.octet_length(text_col), F.greatest(F.char_length(text_col), F.lit(1))
    figures = docs.select(
        F.col(id_col).alias("id"),
        F.floor(2 * F.log2(size)).alias("length"),
        F.floor(size / n_chars + 0.5).alias("script"),
        quality_rules(text_col).alias("quality"),
    )
    good = figures.join(good_ids.select(F.col(id_col).alias("id")).distinct(), "id")
    # A condition in place of a filter, which Spark would move below the join and judge every text twice for.
    ratio = F.when(~F.col("quality.base_failed"), F.col("quality.zstd_ratio"))
    classes = good.groupBy("length", "script").agg(
        F.count(ratio).alias("n"), F.avg(ratio).alias("mean"), F.stddev(ratio).alias("deviation")
    )
    return {
        (row["length"], row["script"]): (row["mean"] - tolerance * row["deviation"], row["mean"] + tolerance * row["deviation"])
        for row in classes.where(F.col("n") >= max(2, min_documents)).collect()
    }


def quality_rules(
    text: Column | str,
    min_words: int = 50,
    max_repeated: float = 0.5,
    bands: tuple = DOCUMENT_BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    max_bad_chunks: float = MAX_BAD_CHUNKS,
    level: int = 3,
    learnt: dict[tuple[int, int], tuple[float, float]] | None = None,
) -> Column:
    """The statistics of a text column and the verdict ``kept``, as one struct per row.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows.  Otherwise a document is kept if its ratio lies in the band
    of its length and at most ``max_bad_chunks`` of its chunks leave the band of theirs.  A
    last chunk of under half the size joins the one before.  Limits in ``learnt``, as
    ``learn_bands`` returns them, go before ``bands``.

    A null or empty text has no words and fails.  Very long texts are compressed whole.  Each
    row is judged on its own, so repeated rows get equal results and the other columns of a
    table do not matter.
    """

    learnt = learnt or {}

    def judge(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        compress = zstandard.ZstdCompressor(level=level).compress
        ratio = len(compress(text)) / len(text) if text else 0.0
        cuts = range(0, max(1, len(text) - chunk_bytes // 2), chunk_bytes)
        chunks = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])] if len(text) > chunk_bytes else []
        bad = sum(not in_band(len(compress(c)) / len(c), c, bands, learnt) for c in chunks)
        failed = len(words) < min_words or repeats > max_repeated * len(words)
        word_chars = len(text.translate(None, WHITE_SPACE + CONTINUATION))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        kept = not failed and in_band(ratio, text, bands, learnt) and bad <= max_bad_chunks * len(chunks)
        return (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            repeats,
            ratio,
            len(chunks),
            bad,
            failed,
            kept,
        )

    return text_function(judge, SCHEMA)(text)


def labelled_bands(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict[tuple[int, int], tuple[float, float]]:
    """Limits learnt from the documents that the ``labels`` table calls good; none where there is no such table."""
    path = f"{tables_dir.rstrip('/')}/labels.parquet"
    if path_status(spark, path) == "missing":
        return {}
    return learn_bands(docs, spark.read.parquet(path).where("quality = 1"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and the keep verdict of every document, by limits learnt from the labelled ones."""
    docs = read_documents(spark, tables_dir)
    verdict = quality_rules("text", learnt=labelled_bands(spark, docs, tables_dir))
    return docs.select("doc_id", verdict.alias("quality")).select("doc_id", "quality.*")
