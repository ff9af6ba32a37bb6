"""Eigenvectors and whitened embeddings against dense NumPy work."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm.eigen import leading_eigenvectors
from panelkit.llm.whitening import fit_whitening, usable_vectors, whiten

_SCHEMA = "vec_id long, embedding array<float>, n int, component string, whitened string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], _SCHEMA)


@pytest.mark.parametrize("spectrum", [
    np.arange(1.0, 31.0), np.r_[np.ones(25), 5.0, 5.0, 5.0, 5.0, 9.0], np.r_[np.zeros(28), 1e-3, 1e6], np.ones(30),
    np.r_[np.ones(27), 2.0, 2.0 + 1e-13, 2.0 + 1e-9]])
def test_leading_vectors_span_the_same_space_as_a_dense_solver(spectrum):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((30, 30)))[0]
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(matrix, 4)
    top = np.sort(spectrum)[::-1]
    assert np.allclose(values, top[:4], atol=1e-13 * top[0] * 30)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * top[0]


def test_small_and_diagonal_matrices():
    assert np.allclose(leading_eigenvectors(np.array([[3.0]]), 1)[0], [3.0])
    values, vectors = leading_eigenvectors(np.diag([1.0, 4.0, 2.0]), 2)
    assert np.allclose(values, [4.0, 2.0]) and np.allclose(np.abs(vectors), [[0, 0], [1, 0], [0, 1]])


def test_whitened_rows_match_dense_components(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 1.0, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Copies of one vector must not move the mean; the other added rows are left out.
    rows += [(1000 + k, vectors[0].tolist()) for k in range(200)] + [(5, vectors[5].tolist())]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 11), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12), (2005, [None] * 12)]
    rows += [(2006, [200.0] + [0.0] * 11)]  # beyond two bytes an entry
    usable, length = usable_vectors(_table(spark, rows))
    found = whiten(usable, fit_whitening(usable, length)).collect()

    kept = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int)) for i, v in rows if i < 2000 or i == 2006]
    distinct = np.unique(np.stack([v for _, v in kept]), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    signs = {}
    want = {i: (v - sums / n) @ basis[:, :4] / np.sqrt(values[:4]) for i, v in kept}
    exact = {i: int(((n * v - sums) ** 2).sum()) for i, v in kept}
    assert len(found) == 4 * len(kept)
    for r in found:
        k, there = r["component"] - 1, want[r["vec_id"]][r["component"] - 1]
        if abs(there) > 1e-3:
            signs.setdefault(k, set()).add(np.sign(there * r["whitened"]))
        assert abs(abs(there) - abs(r["whitened"])) < 1e-9 and r["n"] == n and int(r["deviation"]) == exact[r["vec_id"]]
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_no_variance_gives_no_components(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        usable, length = usable_vectors(_table(spark, rows))
        assert whiten(usable, fit_whitening(usable, length)).count() == 0
    line = [(k, [k / 10, k / 5]) for k in range(10)]
    usable, length = usable_vectors(_table(spark, line))
    assert {r["component"] for r in whiten(usable, fit_whitening(usable, length)).collect()} <= {1, 2}
