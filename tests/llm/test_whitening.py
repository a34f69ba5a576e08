"""Embedding whitening against NumPy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    points = np.random.default_rng(1).normal(size=(90, 6)).astype(np.float32) * [3, 2, 1, 1, 0.5, 0.1]
    points[60:] = points[5]
    nan = float("nan")
    odd = [(500, None, "x"), (501, [], "x"), (502, [1.0] * 5 + [nan], "x"), (503, [None] + [1.0] * 5, "x"), (504, [1.0], "x"), (3, points[3].tolist(), "x")]
    rows = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)] + odd, VECTORS)
    got = whitening.whiten(rows).collect()
    x = np.floor(points.astype(np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - total / n).T @ (fit - total / n) / n)
    assert len(got) == 91 * 4 and {r.n for r in got} == {n}
    for k in range(4):
        own = {r.vec_id: r for r in got if r.component == k + 1}
        wanted = (x - total / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = np.array([own[i].whitened for i in range(90)])
        assert np.allclose(mine * np.sign(mine @ wanted), wanted)
        assert [own[i].deviation for i in range(90)] == ((n * x - total) ** 2).sum(axis=1).astype(int).tolist()
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum()) and own[0].identity_error < 1e-9


def test_vectors_without_variance(spark):
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x")], VECTORS)).collect()
    assert sorted(tuple(r) for r in flat) == [(v, c, 1, 0, None, None, None) for v in (1, 2) for c in (1, 2)]
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [2.0, 0.0], "x")], VECTORS)).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened), r.explained) for r in line) == [
        (1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)]
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_vectors_too_large_for_exact_distances(spark):
    rows = spark.createDataFrame([(1, [1e30], "x"), (2, [-1e30], "x"), (3, [0.0], "x")], VECTORS)
    assert [r.deviation for r in whitening.whiten(rows).collect() if r.vec_id == 1] == [None]
