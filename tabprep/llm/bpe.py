"""Byte-level BPE: encoding and decoding of whole texts.

Texts are split into pieces by array operations (see ``pretokens``), and each piece is
merged into tokens once and remembered.  Decoding gathers the tokens' bytes from one
buffer that holds the vocabulary, by the offset kept for each token.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.pretokens import PieceCache
from tabprep.llm.texts import read_documents


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(2)
def encoder(ranks_file: bytes) -> PieceCache:
    # The pattern takes a piece as it is: it has been cut already, only merging is left.
    merging = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=parse_ranks(ranks_file), special_tokens={})
    return PieceCache(lambda piece: merging.encode_ordinary(piece.decode()), "<u4")


@lru_cache(2)
def token_bytes(ranks_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, and the offset of each token."""
    tokens = {rank: token for token, rank in parse_ranks(ranks_file).items()}
    ordered = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in ordered])))


def decode_ids(packed: bytes, ranks_file: bytes) -> bytes:
    buffer, offsets = token_bytes(ranks_file)
    ids = np.frombuffer(packed, "<u4").astype(np.int64)
    lengths = offsets[ids + 1] - offsets[ids]
    before = np.cumsum(lengths) - lengths
    return buffer[np.repeat(offsets[ids] - before, lengths) + np.arange(lengths.sum())].tobytes()


class ByteBpe:
    """Column functions that encode and decode with one vocabulary.

    ``ranks_path`` is a tiktoken rank file; its content, about a megabyte, is broadcast.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers.

        Special tokens are not recognised: their strings are ordinary text.  A null or
        empty text has no ids.
        """
        ranks = self.ranks

        @F.arrow_udf("binary")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array(encoder(ranks.value).encode_texts([t or b"" for t in texts.to_pylist()]), pa.binary())

        return run((F.col(text) if isinstance(text, str) else text).cast("binary"))

    def decode(self, ids: Column | str) -> Column:
        """The bytes that packed ids stand for; null gives no bytes.  Ids must be in the vocabulary."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def run(packed: pa.Array) -> pa.Array:
            return pa.array([decode_ids(p or b"", ranks.value) for p in packed.to_pylist()], pa.binary())

        return run(ids)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids, and of the text they decode to, per document."""
    bpe = ByteBpe(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(read_documents(spark, tables_dir), bpe)


def token_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    coded = docs.select("doc_id", bpe.encode("text").alias("ids")).withColumn("decoded", bpe.decode("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
