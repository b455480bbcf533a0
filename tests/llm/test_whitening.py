"""Whitening against a plain computation, with exact sums and odd vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from carerisk.llm import whitening

SCHEMA = "n int, embedding array<float>, vec_id long, k int"


def test_product_sums_are_exact():
    pick = np.random.default_rng(3)
    for top in (2, 10**6, 10**17):
        x = pick.integers(-top, top, (pick.integers(1, 200), 5))
        x[:, 2] = 7
        assert (whitening.product_sums(x) == x.astype(object).T @ x.astype(object)).all()


def test_against_plain_covariance(spark):
    pick = random.Random(4)
    vectors = [[pick.gauss(0, 0.1 * (d + 1)) + d for d in range(12)] for _ in range(300)]
    odd = [None, [], [1.0, 2.0], [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]]]
    rows = [(1, v, i, 2) for i, v in enumerate(vectors + odd)] + [(1, vectors[0], 0, 2), (1, vectors[1], None, 2)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    used = vectors + [vectors[0], vectors[1]]
    x = np.floor(1024 * np.array(used, np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1][:, :8]
    want = centred @ directions / np.sqrt(values[:8])
    got = np.zeros((300, 8))
    for r in found:
        if r.vec_id is not None:
            got[r.vec_id, r.component - 1] = r.whitened
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    assert np.allclose(got * np.sign((got * want[:300]).sum(axis=0)), want[:300], atol=1e-9)
    exact = ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert all(r.deviation == exact[r.vec_id] for r in found if r.vec_id is not None)
    assert all(abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9 for r in found)


def test_without_variance(spark):
    """One vector, equal vectors and no vectors have no directions; huge entries don't fail."""
    make = lambda *v: whitening.whiten(spark.createDataFrame([(1, x, 1, 1) for x in v], SCHEMA)).collect()
    assert [(r.component, r.deviation, r.whitened) for r in make([1.0, 2.0])] == [(1, 0, None), (2, 0, None)]
    assert {r.whitened for r in make([1.0, 2.0], [1.0, 2.0])} == {None}
    assert make() == [] and make(None, []) == []
    assert sorted(r.whitened for r in make([0.0, 1e30], [0.0, 0.0]) if r.component == 1) == [-1.0, 1.0]
