"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is made tridiagonal by Householder reflections.  How many
eigenvalues lie below a number then follows from the signs of a short
recurrence (a Sturm count), so bisection finds the wanted ones alone.  Their
vectors come from inverse iteration; those of eigenvalues that lie close
together are kept orthogonal.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer than this share of the matrix norm form a cluster.
CLUSTER_GAP = 1e-3
BISECTIONS, ITERATIONS = 64, 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the basis that leads back."""
    a, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        column = a[k + 1:, k]
        length = np.linalg.norm(column)
        if not np.any(column[1:]):
            continue
        mirror = column.copy()
        mirror[0] += np.copysign(length, column[0])
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1:, k + 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, column[0])
        a[k + 2:, k] = a[k, k + 2:] = 0
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each number of ``at``."""
    pivot = np.ones_like(at)
    below = np.zeros(len(at), int)
    for value, square in zip(diagonal, np.append(0, off**2), strict=True):
        pivot = value - at - square / pivot
        pivot = np.where(np.abs(pivot) < 1e-290, -1e-290, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling."""
    around = np.append(0, np.abs(off)) + np.append(np.abs(off), 0)
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    at_most = len(diagonal) - np.arange(1, count + 1)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        beyond = count_below(diagonal, off, middle) > at_most
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for each shift and column, swapping rows for the larger pivot."""
    size, x = len(diagonal), right.copy()
    rows = np.zeros((size, 3, len(shifts)))
    here, after = diagonal[0] - shifts, np.full(len(shifts), off[0] if size > 1 else 0.0)
    for i in range(size - 1):
        below = np.stack([np.full(len(shifts), off[i]), diagonal[i + 1] - shifts, np.full(len(shifts), off[i + 1] if i + 2 < size else 0.0)])
        above = np.stack([here, after, np.zeros(len(shifts))])
        swap = np.abs(below[0]) > np.abs(here)
        rows[i], other = np.where(swap, below, above), np.where(swap, above, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        rows[i, 0] = np.where(np.abs(rows[i, 0]) < least, least, rows[i, 0])
        factor = other[0] / rows[i, 0]
        x[i + 1] -= factor * x[i]
        here, after = other[1] - factor * rows[i, 1], other[2] - factor * rows[i, 2]
    rows[-1, 0] = np.where(np.abs(here) < least, least, here)
    for i in range(size - 1, -1, -1):
        known = sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < size)
        x[i] = (x[i] - known) / rows[i, 0]
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, basis = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    # Equal shifts would lead to equal vectors.
    shifts = values - np.arange(count) * np.finfo(float).eps * norm
    vectors = np.random.default_rng(1).standard_normal((len(matrix), count))
    clusters = np.split(np.arange(count), np.flatnonzero(-np.diff(values) > CLUSTER_GAP * norm) + 1)
    for _ in range(ITERATIONS):
        vectors = solve_shifted(diagonal, off, shifts, vectors, np.finfo(float).eps * norm)
        vectors /= np.linalg.norm(vectors, axis=0)
        for cluster in clusters:
            vectors[:, cluster] = np.linalg.qr(vectors[:, cluster])[0]
    vectors = basis @ vectors
    return np.einsum("ij,ij->j", vectors, matrix @ vectors), vectors
