"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  One binary n-gram classifier per bit tells the
languages whose codeword has the bit from those that have not; a text gets the language
whose codeword costs the least loss over all bits, each weighted by how sure its
classifier is.  A few wrong bits therefore do not change the answer, and a small gap to
the second codeword flags the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.texts import read_documents, text_function

BUCKETS = 1 << 13
UNKNOWN = "und"


def ngram_counts(text: bytes) -> np.ndarray:
    """Counts of the three-byte n-grams of a text, A-Z lower-cased, hashed into buckets."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.int64)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(grams >> np.uint32(19), minlength=BUCKETS)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language, far apart from each other.

    Up to seven languages take every way to split them in two; more take the best of many
    random codes of 15 bits per doubling of their number.
    """
    if n <= 7:
        columns = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(columns, np.int64).reshape(-1, n).T
    rng = np.random.default_rng(seed)
    draws = (rng.choice([-1, 1], (n, 15 * int(np.ceil(np.log2(n))))) for _ in range(200))
    return max(draws, key=lambda code: -(code @ code.T - np.eye(n, dtype=int) * code.shape[1]).max())


def bit_weights(counts: np.ndarray, code: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Log-odds of each n-gram bucket (row) for each bit (column); languages weigh the same."""
    share = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    with_bit, without = ((code == side).astype(float) for side in (1, -1))
    return np.log(share.T @ with_bit / with_bit.sum(axis=0)) - np.log(share.T @ without / without.sum(axis=0))


class LanguageModel:
    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages)) if languages else np.zeros((0, 0))
        self.weights = bit_weights(counts, self.code) if languages else np.zeros((BUCKETS, 0))

    def predict(self, text: bytes, min_gap: float = 0.2) -> tuple[str, float, bool]:
        """Language, share of the best codeword from 0 to 1, and whether the text is ambiguous."""
        if not self.languages or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text)
        margin = 10 * (counts @ self.weights) / max(1, counts.sum())
        loss = np.logaddexp(0, -self.code * margin).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best, second = np.argmax(share), np.sort(share)[-2:][0] if len(share) > 1 else 0.0
        return self.languages[best], float(share[best]), bool(share[best] - second < min_gap)


def learn_languages(
    docs: DataFrame, max_documents: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit on about ``max_documents`` labelled documents of each language.

    The sample is drawn by a hash of the id.  Rows without a text or label are left out;
    with no rows left, every text is of unknown language.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) * F.col("n") < max_documents * 1_000_003
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": [lang] * len(at), "bucket": at, "n": total[at]})

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    languages = sorted(r["lang"] for r in sizes.collect())
    counts = np.zeros((len(languages), BUCKETS))
    for lang, bucket, n in counted.collect():  # at most BUCKETS rows per language
        counts[languages.index(lang), bucket] = n
    return LanguageModel(languages, counts)


def identify_language(text: Column | str, spark: SparkSession, model: LanguageModel) -> Column:
    """Struct ``(lang_pred, score, ambiguous)`` of a text column.

    A null text, or one without any letter, is ``und`` with score 0.  Only the text counts,
    so repeated rows get equal results.
    """
    shared = spark.sparkContext.broadcast(model)
    return text_function(lambda t: shared.value.predict(t), "lang_pred string, score double, ambiguous boolean")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, a third of which the model has not seen."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language("text", spark, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
