"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before
it kept.  ``run`` writes every stage's result as Parquet in the folder that the executors
share and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.bpe import ByteBpe, token_digests
from tabprep.llm.decontamination import benchmark_overlap
from tabprep.llm.lines import drop_common_lines
from tabprep.llm.quality import labelled_bands, quality_rules
from tabprep.llm.simhash import simhash_near_dedup
from tabprep.llm.texts import read_documents
from tabprep.session import fresh_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with limits learnt from the labelled ones.

    Null and empty texts do not pass, and repeated rows stay repeated.
    """
    return docs.where(quality_rules("text", learnt=labelled_bands(spark, docs, tables_dir))["kept"])


def remove_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share; ``n_chars`` follows the text.

    A document without an id keeps all its lines.
    """
    kept = drop_common_lines(docs, min_documents=10)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies.

    Rows that repeat an id are one document and stay together; rows without an id stay.
    """
    classes = simhash_near_dedup(docs, shingle_words=4, max_bits=4)
    copies = classes.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no window of ten words of any benchmark item; rows without an id stay."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")
    hit = benchmark_overlap(docs, items).where(F.size("hits") > 0).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number and digests of the token ids of every row; a null text has none."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(docs, bpe)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_clean_of_benchmarks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table."""
    docs = read_documents(spark, tables_dir)
    folder = fresh_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
