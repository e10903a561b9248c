"""Text features of the campaign success model: tokens, stop words, a top-terms
vocabulary, term counts and TF-IDF weights.

Per-document work is done with JVM higher-order functions on the token arrays, so no
document id and no per-document shuffle is needed; corpus statistics are one
aggregation keyed by term.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Token separator: every run of characters other than ASCII letters, digits and ``_``.
TOKEN_GAP_PATTERN = "\\W+"


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case and cut at every run of non-word characters; empty pieces dropped."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_GAP_PATTERN, gaps=True,
                          toLowercase=True, minTokenLength=1)


def stop_words_remover(input_col: str = "tokens", output_col: str = "terms") -> StopWordsRemover:
    """Remove the default English stop-word list, keeping order and repeats."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"))


def with_terms(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``terms`` (tokens without stop words); NULL text counts as empty."""
    src = df.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    out = stop_words_remover().transform(tokenizer("__text", "tokens").transform(src))
    return out.drop("__text")


def term_statistics(df: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Per term: ``total_count`` (occurrences) and ``doc_freq`` (rows containing it).

    A row's terms are sorted, and a term that differs from the one before it marks the
    row once, so both figures come from one exploded pass and one aggregation, with
    map-side partial sums.
    """
    ordered = F.array_sort(terms_col)
    before = F.concat(F.array(F.lit(None).cast("string")), ordered)  # one longer than the terms
    marked = F.zip_with(ordered, before, lambda t, b: F.struct(t.alias("term"), (~t.eqNullSafe(b)).alias("first")))
    return (
        df.select(F.inline(marked))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("total_count"), F.count_if("first").alias("doc_freq"))
    )


def top_terms(stats: DataFrame, min_df: int, size: int) -> list[str]:
    """The ``size`` terms with the largest total count among those in at least
    ``min_df`` rows, ties by term; the result is at most ``size`` strings."""
    rows = (
        stats.filter(F.col("doc_freq") >= min_df)
        .orderBy(F.desc("total_count"), F.asc("term"))
        .limit(size)
        .select("term")
        .collect()
    )
    return [r.term for r in rows]


def vocabularies(stats: DataFrame, min_dfs: list[int], size: int) -> DataFrame:
    """Top-``size`` terms for several minimum document frequencies at once:
    min_df, rank, term, total_count, doc_freq.  The per-group limit is applied inside
    each task before the shuffle."""
    qualifying = stats.withColumn(
        "min_df", F.explode(F.filter(F.array(*[F.lit(m) for m in min_dfs]), lambda m: F.col("doc_freq") >= m))
    )
    w = Window.partitionBy("min_df").orderBy(F.desc("total_count"), F.asc("term"))
    return (
        qualifying.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= size)
        .select(F.col("min_df").cast("int"), F.col("rank").cast("int"), "term", "total_count", "doc_freq")
    )


def occurrences(terms_col: str, term) -> "F.Column":
    return F.size(F.filter(F.col(terms_col), lambda x: x == term))


def term_counts(df: DataFrame, vocabulary: list[str], key: str = "project_id", terms_col: str = "terms") -> DataFrame:
    """For each row and each vocabulary term it contains: key, term, count."""
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), occurrences(terms_col, t).alias("count")) for t in vocabulary])
    exploded = df.select(key, F.inline(F.filter(pairs, lambda p: p["count"] > 0)))
    return exploded.select(key, "term", F.col("count").cast("long"))


def document_terms(df: DataFrame, key: str = "project_id", terms_col: str = "terms") -> DataFrame:
    """Each row's distinct terms with their occurrence counts: key, term, tf.

    Rows get a document number so that copies of a row stay separate documents; the
    terms are exploded and counted per (document, term).  A document's terms all sit
    in one task, so partial aggregation collapses them before the shuffle and the work
    is linear in the document length.
    """
    docs = df.select(key, terms_col).withColumn("__doc", F.monotonically_increasing_id())
    exploded = docs.select("__doc", key, F.explode(terms_col).alias("term"))
    return exploded.groupBy("__doc", key, "term").agg(F.count(F.lit(1)).alias("tf")).select(key, "term", "tf")


# --- the vocabulary as a pipeline stage ---------------------------------------------


class _VocabularyParams(HasInputCol, HasOutputCol):
    minDF = Param(Params._dummy(), "minDF", "minimum number of rows containing a term",
                  typeConverter=TypeConverters.toInt)
    vocabSize = Param(Params._dummy(), "vocabSize", "number of terms kept", typeConverter=TypeConverters.toInt)

    def getMinDF(self) -> int:
        return self.getOrDefault(self.minDF)

    def getVocabSize(self) -> int:
        return self.getOrDefault(self.vocabSize)


class TopTermsVocabulary(Estimator, _VocabularyParams, DefaultParamsReadable, DefaultParamsWritable):
    """Vocabulary of the most frequent terms by total count among terms that occur in at
    least ``minDF`` rows, ties broken by term so that the choice does not depend on the
    partitioning.  Fits to a stock ``CountVectorizerModel``; when no term qualifies it
    fits to a stage that emits empty count vectors, so the pipeline still runs.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "terms", outputCol: str = "tf", minDF: int = 55, vocabSize: int = 3):
        super().__init__()
        self._setDefault(minDF=55, vocabSize=3, inputCol="terms", outputCol="tf")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        vocab = top_terms(term_statistics(dataset, self.getInputCol()), self.getMinDF(), self.getVocabSize())
        if vocab:
            return CountVectorizerModel.from_vocabulary(vocab, inputCol=self.getInputCol(), outputCol=self.getOutputCol())
        return EmptyCounts(outputCol=self.getOutputCol())


class EmptyCounts(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a zero-length term-count vector: the fitted form of an empty vocabulary."""

    vocabulary: list[str] = []

    @keyword_only
    def __init__(self, *, outputCol: str = "tf"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array().cast("array<double>")))
