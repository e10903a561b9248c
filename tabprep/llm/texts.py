"""Shared pieces of the document operators: table access, word shingles, materialising."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.session import shared_dir


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the folder that all executors share."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def text_function(judge: Callable[[bytes], tuple], schema: str) -> Callable[[Column | str], Column]:
    """A column function that gives each text the struct of values ``judge`` returns.

    ``schema`` names the fields.  The text reaches ``judge`` as UTF-8 bytes, a null one as
    empty bytes.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    names, types = fields.names, fields.types

    @F.arrow_udf(schema)
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(judge(text or b"") for text in texts.to_pylist()), strict=True)) or [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return lambda text: run((F.col(text) if isinstance(text, str) else text).cast("binary"))


def binary_values(array: pa.BinaryArray) -> list[bytes]:
    """The values of a binary array without nulls, faster than ``to_pylist`` for many short ones."""
    _, offsets, data = array.buffers()
    cuts = np.frombuffer(offsets, np.int32)[array.offset : array.offset + len(array) + 1].tolist()
    joined = data.to_pybytes() if data else b""
    return [joined[a:b] for a, b in zip(cuts, cuts[1:])]


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by spaces, repeats included.

    Fewer words make one shingle of them all; no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - size + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in spans]), ">u8").astype(np.uint64)
