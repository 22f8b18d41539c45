"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. The number of
its eigenvalues below any value follows from the signs of a short recurrence
(a Sturm count), so bisection finds each eigenvalue by itself. Inverse
iteration then gives the vectors, made orthogonal again where eigenvalues lie
close together.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflectors (unit columns) of a symmetric matrix."""
    a, size = np.array(matrix, float), len(matrix)
    reflectors = np.zeros((size, max(size - 2, 0)))
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        reflectors[k + 1:, k] = v
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``values``."""
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    q = diagonal[0] - values
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = np.where(np.abs(q) < least, -least, q)
        q = d - values - e * e / q
        below += q < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, all bisected together."""
    radius = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    ranks = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; pivots are at least ``least``."""
    size = len(diagonal)
    rows = [[d, e, 0.0, b] for d, e, b in zip(diagonal, np.append(off, 0), right, strict=True)]
    for k in range(size - 1):
        below = [off[k], rows[k + 1][0], rows[k + 1][1], rows[k + 1][3]]
        if abs(below[0]) > abs(rows[k][0]):
            rows[k], below = below, rows[k]
        if abs(rows[k][0]) < least:
            rows[k][0] = least
        factor = below[0] / rows[k][0]
        rows[k + 1] = [below[1] - factor * rows[k][1], below[2] - factor * rows[k][2], 0.0, below[3] - factor * rows[k][3]]
    if abs(rows[-1][0]) < least:
        rows[-1][0] = least
    solved = np.zeros(size + 2)
    for k in range(size - 1, -1, -1):
        d, e, f, b = rows[k]
        solved[k] = (b - e * solved[k + 1] - f * solved[k + 2]) / d
    return solved[:size]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    At most as many as the matrix has rows.
    """
    size = len(matrix)
    count = min(count, size)
    if not count or not np.any(matrix):
        return np.zeros(count), np.eye(size, count)
    diagonal, off, reflectors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, count)
    scale = max(np.abs(values).max(), np.abs(diagonal).max(), np.finfo(float).tiny)
    vectors, start, rng = np.zeros((size, count)), 0, np.random.default_rng(11)
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER_GAP * scale:
            start = k
        cluster = vectors[:, start:k]
        vector = rng.standard_normal(size)
        # equal eigenvalues are set slightly apart, so that their systems differ
        shifted = diagonal - (values[k] - (k - start) * EPSILON * scale)
        for _ in range(ITERATIONS):
            vector = _solve(shifted, off, vector / np.linalg.norm(vector), EPSILON * scale)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in range(size - 3, -1, -1):
        vectors -= 2 * np.outer(reflectors[:, k], reflectors[:, k] @ vectors)
    return values, vectors
