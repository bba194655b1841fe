"""Whitening against whole-number arithmetic and numpy."""

import math

import numpy as np
import pytest

from chainlens.llm import jobs
from chainlens.llm.whitening import products, whitened_vectors


@pytest.mark.parametrize("low, high, rows", [(-5, 6, 1), (-200, 300, 70), (0, 1, 64), (-2**62, 2**62, 130)])
def test_products_are_exact(low, high, rows):
    x = np.random.default_rng(3).integers(low, high, (rows, 5))
    whole = [[int(v) for v in row] for row in x]
    sums, cross = products(x)
    assert list(sums) == [sum(r[i] for r in whole) for i in range(5)]
    assert cross.tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(5)] for i in range(5)]


def _expected(vectors):
    """Centre, covariance and n of the distinct grid points of vectors."""
    x = np.array(sorted({tuple(math.floor(256 * c) for c in v) for v in vectors}), float)
    centred = x - x.mean(axis=0)
    return x.mean(axis=0), centred.T @ centred / len(x), len(x)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whitened_table(spark, data_root, table):
    base = f"{data_root}/{table}"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()
               if r.embedding is not None}
    centre, covariance, n = _expected(vectors.values())
    values, axes = np.linalg.eigh(covariance)
    got = jobs.whitened_embeddings(spark, base).collect()
    assert len(got) == 4 * len(vectors)
    sums = np.rint(centre * n).astype(int).tolist()
    sign = {}
    for r in got:
        x = [math.floor(256 * c) for c in vectors[r.vec_id]]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        place = (np.array(x) - centre) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        if abs(place) > 0.01:
            assert sign.setdefault(r.component, np.sign(place * r.whitened)) * r.whitened == pytest.approx(place, rel=1e-6)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [0.0, 1.0], 0), (2, [1.0], 0), (2, [1.0], 0), (None, [2.0, 2.0], 0), (4, None, 0), (5, [float("nan"), 1.0], 0),
            (6, [None, 1.0], 0), (7, [float("inf"), 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    got = whitened_vectors(frame).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    # Grid points (0, 256), (256, 0) and (512, 512): the sums are 768 in both dimensions.
    assert {r.vec_id: int(r.deviation) for r in got} == {1: 768**2, 2: 768**2, None: 2 * 768**2}
    assert all(abs(r.whitened) < 2 and r.identity_error < 1e-9 for r in got)


def test_vectors_without_spread_and_without_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = whitened_vectors(same).collect()
    assert len(got) == 4 and all((r.n, r.whitened, r.deviation, r.explained) == (1, None, 0, 0) for r in got)
    line = spark.createDataFrame([(i, [i * 1.0, i * 2.0, 3.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {(r.component, r.whitened is None) for r in whitened_vectors(line).collect()} == {(1, False), (2, True), (3, True)}
    assert whitened_vectors(same.limit(0)).count() == 0
    assert whitened_vectors(same.where("false").select("vec_id", "embedding")).columns == whitened_vectors(same).columns
