"""Leading eigenvalues and eigenvectors of a symmetric matrix of model size.

The matrix is reduced to three diagonals by Householder reflections. Sturm counts then
locate each wanted eigenvalue alone, and inverse iteration finds its vector.
"""

from __future__ import annotations

import numpy as np


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``beside`` and ``basis`` with ``matrix = basis @ T @ basis.T``."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    basis = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1:, k].copy()
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror[0] += size if mirror[0] >= 0 else -size
        mirror /= np.linalg.norm(mirror)
        a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_above(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix exceed each value of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = np.zeros(len(at), dtype=int), np.ones(len(at))
    for k, centre in enumerate(diagonal):
        pivot = centre - at - (beside[k - 1] ** 2 / pivot if k else 0.0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved in until no double lies between its bounds."""
    reach = np.abs(np.append(beside, 0.0)) + np.abs(np.append(0.0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    rank = np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        more = count_above(diagonal, beside, middle) > rank
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int, close: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors as columns.

    Vectors whose eigenvalues lie within ``close`` of the matrix's size of each other form a
    cluster. Each iteration makes a vector orthogonal to its cluster's earlier ones, so equal
    eigenvalues get a full set of orthogonal vectors.
    """
    diagonal, beside, basis = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    n, size = len(diagonal), max(np.abs(diagonal).max(initial=0.0) + 2 * np.abs(beside).max(initial=0.0), 1e-300)
    small = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors = np.zeros((n, count))
    random = np.random.default_rng(0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > close * size:
            first = k
        # Values a rounding error apart keep the shifted matrix from being exactly singular.
        shifted = small - (value + (k - first + 1) * 4 * np.finfo(float).eps * size) * np.eye(n)
        vector = random.standard_normal(n)
        for _ in range(6):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= vectors[:, first:k] @ (vectors[:, first:k].T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, basis @ vectors
