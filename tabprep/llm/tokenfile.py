"""Token ids as memory-mapped training files.

A file is an Arrow IPC file whose batches hold two fixed-size-list columns: ``ids``, the
token stream cut into sequences of equal length, and ``mask``, false where the last
sequence is padded.  Both are plain buffers at known places, so a reader maps the file and
takes any sequence without copying or parsing.  Beside each file an index says where its
documents start.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabprep.llm.pretokens import PieceCache
from tabprep.llm.texts import materialise, read_documents
from tabprep.session import fresh_path

BATCH_SEQUENCES = 256


@lru_cache(2)
def encoder(tokenizer_file: bytes) -> PieceCache:
    """Encodes pieces with the file's own model; see ``pretokens`` for the pieces."""
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    printable = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
    # Byte-level models write a byte that is no printable character as one from 256 on.
    others = [c for c in range(256) if c not in printable]
    letters = {c: c for c in printable} | {c: 256 + k for k, c in enumerate(others)}
    model = tokenizer.model
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    return PieceCache(lambda piece: [t.id for t in model.tokenize(piece.decode("latin-1").translate(letters))], dtype)


class TokenFileWriter:
    """Appends documents to one file of equal-length sequences."""

    def __init__(self, uri: str, length: int, dtype: str, key_type: pa.DataType):
        self.files, self.path = fs.FileSystem.from_uri(uri)
        self.files.create_dir(os.path.dirname(self.path), recursive=True)
        self.length, self.dtype, self.key_type = length, np.dtype(dtype), key_type
        value = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema({"ids": pa.list_(value, length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = self.files.open_output_stream(self.path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[bytes] = []
        self.held_bytes = self.total = 0
        self.documents: list[tuple[object, int, int]] = []

    def add(self, key: object, ids: bytes) -> None:
        n = len(ids) // self.dtype.itemsize
        self.documents.append((key, self.total, n))
        self.total += n
        self.held.append(ids)
        self.held_bytes += len(ids)
        batch = BATCH_SEQUENCES * self.length * self.dtype.itemsize
        if self.held_bytes >= batch:
            data = b"".join(self.held)
            full = len(data) // batch * batch
            for at in range(0, full, batch):
                self.write(data[at : at + batch])
            self.held, self.held_bytes = [data[full:]], len(data) - full

    def write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.dtype)
        padding = -len(ids) % self.length
        mask = pa.array(np.arange(len(ids) + padding) < len(ids))
        ids = pa.array(np.concatenate((ids, np.zeros(padding, self.dtype))))
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(c, self.length) for c in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.held_bytes:
            self.write(b"".join(self.held))
        self.writer.close()
        self.sink.close()
        keys, starts, sizes = zip(*self.documents)
        index = pa.record_batch({"key": pa.array(keys, self.key_type), "start": pa.array(starts), "n_tokens": pa.array(sizes)})
        with self.files.open_output_stream(self.path + ".index") as sink, pa.ipc.new_file(sink, index.schema) as writer:
            writer.write_batch(index)


class TokenFile:
    """Random access to a file's sequences, masks and documents; local files are mapped."""

    def __init__(self, uri: str):
        self.files, self.path = fs.FileSystem.from_uri(uri)
        self.reader = pa.ipc.open_file(self.open(self.path))
        self.length = self.reader.schema.field("ids").type.list_size

    def open(self, path: str) -> pa.NativeFile:
        return pa.memory_map(path) if isinstance(self.files, fs.LocalFileSystem) else self.files.open_input_file(path)

    @cached_property
    def batches(self) -> list[pa.RecordBatch]:
        return [self.reader.get_batch(k) for k in range(self.reader.num_record_batches)]

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence ``k``, a view of the file, and its mask."""
        row = self.batches[k // BATCH_SEQUENCES].slice(k % BATCH_SEQUENCES, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> Iterator[np.ndarray]:
        """Views that together hold ``n`` ids from ``start`` on, across sequences."""
        size = BATCH_SEQUENCES * self.length
        while n > 0:
            part = self.batches[start // size]["ids"].flatten().to_numpy()[start % size :][:n]
            yield part
            start, n = start + len(part), n - len(part)

    def documents(self) -> pa.Table:
        """``key, start, n_tokens`` of the documents, in order."""
        return pa.ipc.open_file(self.open(self.path + ".index")).read_all()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode all texts and write them in ascending order of id; returns the files written.

    Each document's ids are followed by ``end_id``.  A file holds one range of ids and is
    padded at its end; ``(path, start, n_tokens)`` of the result gives its place in the
    whole stream.  A task that runs again writes a file of another name, and only files of
    tasks that succeeded are listed.  ``folder`` must be open to all executors.

    A null or empty text is just the end id; rows that repeat an id follow each other, those
    without one come first; no rows give no files.  Other columns are ignored.
    """
    with open(tokenizer_path, "rb") as f:
        tokenizer_file = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = encoder(tokenizer_file.value)
        end = np.array([end_id], cache.dtype).tobytes()
        out = None
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for key, ids in zip(batch.column(0).to_pylist(), cache.encode_texts(texts)):
                out = out or TokenFileWriter(f"{folder}/{uuid.uuid4().hex}.arrow", sequence_length, cache.dtype, batch.schema[0].type)
                out.add(key, ids + end)
        if out:
            out.close()
            yield pa.record_batch({"first": pa.array([out.documents[0][0]], out.key_type), "path": [f"{folder}/{os.path.basename(out.path)}"], "n_tokens": [out.total]})

    ordered = docs.select(F.col(id_col), F.col(text_col).cast("binary")).repartitionByRange(id_col).sortWithinPartitions(id_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    files = materialise(ordered.mapInArrow(write, f"first {id_type}, path string, n_tokens long"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document, read from the files.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                found = file.documents()
                sums = []
                for start, n in zip(found["start"].to_pylist(), found["n_tokens"].to_pylist()):
                    crc = 0
                    for part in file.tokens(start, n):
                        crc = zlib.crc32(part.astype("<u4"), crc)
                    sums.append(crc)
                starts = found["start"].to_numpy() + row["start"]
                yield pa.record_batch([found["key"].combine_chunks(), pa.array(starts), found["n_tokens"].combine_chunks(), pa.array(sums, pa.int64())], [id_col, "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, then read every document's place and checksum back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_path(spark, "token_files")
    return read_token_files(write_token_files(read_documents(spark, tables_dir), path, folder, end_id=2))
