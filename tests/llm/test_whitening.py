"""Whitened vectors against numpy over all vectors at once."""

import numpy as np
import pytest

from feedgate.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n long"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], VECTORS)


def rows(df):
    found = df.collect()
    out = {(r["vec_id"], r["component"]): r for r in found}
    assert len(out) == len(found)
    return out


def test_equals_numpy_and_ignores_broken_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    good += good[:50]
    broken = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6]
    got = rows(whiten(frame(spark, good + broken).repartition(7)))
    assert set(got) == {(i, c) for i in range(250) for c in (1, 2, 3, 4)}
    x = np.floor(256 * np.array(good, np.float64)).astype(np.int64)
    different = np.unique(x, axis=0)
    n = len(different)
    values, vectors = np.linalg.eigh(np.cov(different.T.astype(float), bias=True))
    for c in range(4):
        want = (x - different.mean(axis=0)) @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        mine = np.array([got[i, c + 1]["whitened"] for i in range(250)])
        assert np.allclose(mine, want * np.sign(mine[0] * want[0]), atol=1e-9)
        assert got[0, c + 1]["explained"] == pytest.approx(values[-1 - c] / values.sum(), rel=1e-9)
    total = different.sum(axis=0)
    for i in range(250):
        assert int(got[i, 1]["deviation"]) == sum(int(n * a - s) ** 2 for a, s in zip(x[i], total))
        assert got[i, 1]["n"] == n and got[i, 1]["identity_error"] < 1e-9


def test_huge_entries_stay_exact(spark):
    got = rows(whiten(frame(spark, [[1e15, 0.0], [-1e15, 1.0], [0.0, 3e9]])))
    x = [[int(256 * float(np.float32(v))) for v in row] for row in [[1e15, 0.0], [-1e15, 1.0], [0.0, 3e9]]]
    total = [sum(column) for column in zip(*x)]
    for i in range(3):
        want = sum((3 * a - s) ** 2 for a, s in zip(x[i], total))
        assert got[i, 1]["deviation"] == (want if want < 10 ** 38 else None)
        assert got[i, 1]["identity_error"] < 1e-6


def test_vectors_without_variance_and_of_other_lengths(spark):
    got = rows(whiten(frame(spark, [[0.5, 0.5, 1.0], [0.5, 0.5, 1.0], [1.0], [2.0], [-3.0], [1e30, 2.0], [1e30, 2.0]])))
    assert {k for k in got if k[0] < 2} == {(i, c) for i in (0, 1) for c in (1, 2, 3)}
    assert all(r["whitened"] == 0 and r["explained"] == 0 for k, r in got.items() if k[0] not in (2, 3, 4))
    assert sum(got[i, 1]["whitened"] ** 2 for i in (2, 3, 4)) == pytest.approx(3)
    assert got[2, 1]["explained"] == 1 and got[2, 1]["n"] == 3


def test_no_vectors(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [None])).count() == 0
