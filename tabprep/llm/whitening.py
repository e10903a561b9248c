"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it: one pass over
the rows multiplies the centred matrix product with a thin block of vectors, and only that
block travels.  A Chebyshev polynomial of the covariance, applied by its three-term
recurrence with one pass a degree, damps the unwanted part of the spectrum.  The filtered
block is made orthonormal (QR) and rotated onto the best eigenvectors it holds
(Rayleigh-Ritz), until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.texts import materialise

STEPS_PER_UNIT = 1024
SHIFT = 100_000


@dataclass
class Whitening:
    """Centre and leading eigenpairs of a covariance; ``vectors`` has a column per component."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    residual: float  # largest norm of V q - e q over the components, relative to the largest e


def grid_values(column: pa.ListArray) -> np.ndarray:
    """A row of integers per vector: steps of 1/1024, shifted to be positive."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS_PER_UNIT).astype(np.int64).reshape(len(column), -1) + SHIFT


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is whole and finite, and as long as most of them are."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(vector) == (lengths["length"] if lengths else 0))


def grid_blocks(rows: DataFrame, vector_col: str) -> DataFrame:
    """The grid values of all usable rows as matrices of some thousand rows, written once for all passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = grid_values(batch.column(0))
                kind = np.int32 if np.abs(x).max() < 2**31 else np.int64
                yield pa.record_batch({"n": [len(x)], "wide": [kind is np.int64], "matrix": [x.astype(kind).tobytes()]})

    packed = usable_vectors(rows, vector_col).select(vector_col).mapInArrow(run, "n long, wide boolean, matrix binary")
    return materialise(packed)


def summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``measure`` gives for a matrix of them, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, wide, matrix in zip(*(column.to_pylist() for column in batch.columns)):
                part = measure(np.frombuffer(matrix, np.int64 if wide else np.int32).astype(np.int64).reshape(n, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    parts = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(parts.collect())])  # one row per entry of the small result


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Deviations from the mean, subtracted in integers so that no digits are lost."""
    return (n * x - sums) / n


def least_eigenvalue(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int) -> float:
    """A value under the whole spectrum, from some steps of Lanczos; the spectrum is not negative."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        rest = times(basis[-1][:, None])[:, 0]
        diagonal.append(rest @ basis[-1])
        for _ in range(2):
            for own in basis:
                rest = rest - (rest @ own) * own
        beside.append(np.linalg.norm(rest))
        if beside[-1] <= 1e-10 * abs(diagonal[0]):
            break
        basis.append(rest / beside[-1])
    found = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(found[0] - beside[-1]))


def filtered(
    block: np.ndarray, times: Callable[[np.ndarray], np.ndarray], low: float, cut: float, top: float, degree: int
) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to a block: small from ``low`` to ``cut``, large up to ``top``.

    The recurrence is scaled by the value at ``top``, which keeps the block in range.
    """
    middle, half = (cut + low) / 2, (cut - low) / 2
    first = scale = half / (top - middle)
    before, now = block, (times(block) - middle * block) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def learn_whitening(
    blocks: DataFrame,
    components: int = 8,
    spare: int = 16,
    degree: int = 8,
    tolerance: float = 1e-13,
    max_rounds: int = 40,
    seed: int = 1,
) -> Whitening:
    """The leading eigenpairs of the covariance of all rows of ``blocks``, by falling eigenvalue.

    ``spare`` further vectors are carried along and set how sharply the filter cuts.  The
    rounds end when every residual is under ``tolerance`` of the largest eigenvalue, or no
    longer falls because of rounding.  Components without variance are left out.
    """
    totals = summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return Whitening(0, np.empty(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0, 0.0)
    n, sums = int(totals[-1]), totals[:-1]
    trace = float(summed(blocks, lambda x: np.square(centred(x, n, sums)).sum(axis=0)).sum() / n)

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            own = centred(x, n, sums)
            return own.T @ (own @ block)

        return summed(blocks, product).reshape(block.shape) / n

    random = np.random.default_rng(seed)
    size = min(len(sums), components + spare)
    basis = np.linalg.qr(random.standard_normal((len(sums), size)))[0]
    low = least_eigenvalue(times, random.standard_normal(len(sums)), steps=12) if size < len(sums) and trace else 0.0
    wanted = slice(0, components)
    last = np.inf
    for _ in range(max_rounds):
        image = times(basis)
        values, turn = np.linalg.eigh(basis.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = max(float(values[0]), 0.0)
        residual = np.linalg.norm(image - basis * values, axis=0)[wanted].max()
        stuck = residual <= 1e3 * tolerance * top and residual > last / 2
        if residual <= tolerance * top or stuck or size == len(sums):
            break
        last = residual
        cut = max(float(values[-1]), low + 1e-3 * (top - low))
        basis = np.linalg.qr(filtered(basis, times, low, cut, top, degree))[0]
    real = values[wanted] > 1e-12 * trace
    return Whitening(n, sums, values[wanted][real], basis[:, wanted][:, real], trace, float(residual / top) if top else 0.0)


def squares_of(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per row the exact sum of squared ``n x - sums``, in Python integers where 64 bits are too few."""
    apart = n * x - sums
    if np.abs(apart).max(initial=0) < 2**31 / max(1, x.shape[1]) ** 0.5:
        return pa.array(np.square(apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def whiten(
    rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(id, deviation, whitened)`` of every usable row.

    ``whitened`` holds the centred vector along each component, in units of its standard
    deviation.  ``deviation`` is the squared distance from the mean times the squared
    number of rows, which makes it a whole number.

    Rows whose vector is null, empty, of another length than most, or holds a null or
    non-finite entry are left out; repeated rows come back repeated; rows without an id keep
    none; other columns are ignored; no rows give no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    scaled = model.vectors / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = grid_values(batch.column(1))
                found = centred(x, model.n, model.sums) @ scaled
                cuts = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(cuts, found.ravel())
                yield pa.record_batch([batch.column(0), squares_of(x, model.n, model.sums), lists], ["id", "deviation", "whitened"])

    usable = usable_vectors(rows, vector_col).select(id_col, vector_col)
    found = usable.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("id", id_col)


def identity_error(blocks: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    k = len(model.values)
    if not k:
        return 0.0
    scaled = model.vectors / np.sqrt(model.values)

    def moments(x: np.ndarray) -> np.ndarray:
        own = centred(x, model.n, model.sums) @ scaled
        return np.vstack([own.T @ own, own.sum(axis=0)])

    found = summed(blocks, moments).reshape(k + 1, k) / model.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    blocks = grid_blocks(rows, "embedding")
    model = learn_whitening(blocks)
    share = F.element_at(F.array(*map(F.lit, (model.values / model.trace).tolist() or [0.0])), F.col("component"))
    return (
        whiten(rows, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .withColumn("component", F.col("at") + 1)
        .select(
            "vec_id",
            "component",
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").cast("long").alias("deviation"),
            "whitened",
            share.alias("explained"),
            F.lit(identity_error(blocks, model)).alias("identity_error"),
        )
    )
