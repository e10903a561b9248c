"""Whitened embeddings against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def exact(vectors):
    x = np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.square(apart[:, :, None] / len(x)).mean(0) if x.shape[1] == 1 else (apart / len(x)).T @ (apart / len(x)) / len(x))
    return apart, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("decay", [0.999, 0.7])
def test_components_equal_the_eigenvectors(spark, decay):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((600, 40)) * decay ** np.arange(40)).astype(np.float32)
    odd = [(-1, None), (-2, []), (-3, [1.0, None] * 20), (-4, [float("nan")] * 40), (-5, [float("-inf")] * 40), (-6, [1.0, 2.0])]
    rows = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], SCHEMA).repartition(4)
    rows = rows.withColumns({c: F.lit("clash") for c in ("id", "n", "whitened", "deviation")})
    blocks = whitening.grid_blocks(rows, "embedding")
    model = whitening.learn_whitening(blocks)
    apart, values, axes = exact(vectors)
    assert model.n == 600 and model.residual < 1e-12
    assert model.values == pytest.approx(values[:8], rel=1e-11) and model.trace == pytest.approx(values.sum(), rel=1e-12)
    found = {r["vec_id"]: r for r in whitening.whiten(rows, model).collect()}
    assert set(found) == set(range(600))
    assert all(int(found[k]["deviation"]) == sum(int(d) ** 2 for d in row) for k, row in enumerate(apart))
    got = np.array([found[k]["whitened"] for k in range(600)])
    want = apart / 600 @ axes[:, :8] / np.sqrt(values[:8])
    assert np.abs(got - want * np.sign((got * want).sum(axis=0))).max() < 1e-8
    assert whitening.identity_error(blocks, model) < 1e-10


def test_no_rows_equal_rows_and_few_dimensions(spark):
    rows = spark.createDataFrame([(k, [float(k % 3), 1.0]) for k in range(9)] + [(3, [0.0, 1.0])], SCHEMA)
    for frame, n, components in ((rows.where("false"), 0, 0), (rows.where("vec_id % 3 = 1"), 3, 0), (rows, 10, 1)):
        model = whitening.learn_whitening(whitening.grid_blocks(frame, "embedding"))
        found = whitening.whiten(frame, model).collect()
        assert (model.n, len(found), {len(r["whitened"]) for r in found}) == (n, n, {components} if n else set())


def test_large_deviations_stay_exact():
    x = np.array([[3, -5], [2**30, 7]])
    found = whitening.squares_of(x, 10**6, np.array([11, 13])).to_pylist()
    assert [int(v) for v in found] == [sum((10**6 * int(v) - s) ** 2 for v, s in zip(row, (11, 13))) for row in x]
