"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections. Counting negative pivots
(Sturm) tells how many eigenvalues lie below a number, so bisection finds each one.
Inverse iteration then finds its vector, kept orthogonal to those of the close ones.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3
ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that made them."""
    work, mirrors = np.array(matrix, float), []
    for k in range(len(work) - 2):
        mirror = work[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        rest = work[k + 1:, k + 1:]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        column = work[k + 1:, k]
        column -= 2 * (mirror @ column) * mirror
        mirrors.append(mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each number."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot, count = diagonal[0] - numbers, np.zeros(len(numbers), int)
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - numbers - beside[k - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved down to neighbouring doubles."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    high = high + np.finfo(float).eps * np.maximum(np.abs(high), np.abs(low))
    ranks = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = count_below(diagonal, beside, middle) <= ranks
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns; the largest entry of each vector is positive."""
    size, count = len(matrix), min(count, len(matrix))
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = largest_values(diagonal, beside, count)
    narrow = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(narrow).sum(1).max() or 1.0
    random, vectors = np.random.default_rng(0), np.zeros((size, count))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * norm:
            first = k
        cluster = vectors[:, first:k]
        # Shifts in a cluster differ a little, and never make the matrix exactly singular.
        shift = value + (1 + k - first) * np.finfo(float).eps * norm
        vector = random.standard_normal(size)
        for _ in range(ITERATIONS):
            vector = np.linalg.solve(narrow - shift * np.eye(size), vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    peaks = vectors[np.abs(vectors).argmax(0), np.arange(count)]
    return values, vectors * np.where(peaks < 0, -1.0, 1.0)
