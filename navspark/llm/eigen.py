"""Leading eigenvectors of a symmetric matrix of moderate size.

Householder reflections reduce the matrix to a tridiagonal one.  Its largest eigenvalues are
bisected by Sturm counts, all at once, and inverse iteration gives their vectors.  Vectors of
eigenvalues that lie close together are kept orthogonal explicitly, as inverse iteration alone
would return nearly the same vector for each.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3
INVERSE_STEPS = 4
_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the unit reflection vectors (rows) that lead to them."""
    work = np.array(matrix, float)
    size = len(work)
    mirrors = np.zeros((max(0, size - 2), size))
    for k in range(size - 2):
        column = work[k + 1 :, k]
        length = np.sqrt(column @ column)
        if np.abs(column[1:]).max() <= _EPS * _EPS * length:
            continue
        normal = column.copy()
        normal[0] += np.copysign(length, column[0])
        normal /= np.sqrt(normal @ normal)
        mirrors[k, k + 1 :] = normal
        rest = work[k + 1 :, k + 1 :]
        image = rest @ normal
        image -= (normal @ image) * normal
        rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
        work[k + 1 :, k] -= 2 * (normal @ column) * normal
        work[k, k + 1 :] = work[k + 1 :, k]
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def _count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``: the negative terms of its Sturm sequence."""
    least = max(_TINY, _EPS * _EPS * float(np.abs(side).max(initial=0)))
    squares = np.concatenate([[0.0], side**2])
    below = np.zeros(len(at), int)
    pivot = np.ones(len(at))
    for d, s in zip(diagonal, squares, strict=True):
        pivot = d - at - s / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    size = len(diagonal)
    reach = np.zeros(size)
    reach[:-1] += np.abs(side)
    reach[1:] += np.abs(side)
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    margin = 2 * _EPS * max(abs(low[0]), abs(high[0])) + _TINY
    low, high = low - margin, high + margin
    rank = size - np.arange(count)
    for _ in range(128):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        under = _count_below(diagonal, side, middle) >= rank
        high = np.where(under, middle, high)
        low = np.where(under, low, middle)
    return (low + high) / 2


def _factors(diagonal: np.ndarray, side: np.ndarray, shift: float, least: float) -> tuple[list, list, list, list, list]:
    """Elimination of the shifted matrix with row exchanges: multipliers, exchanges and three upper diagonals."""
    size = len(diagonal)
    main, upper, second = list(diagonal - shift), [*side, 0.0], [0.0] * size
    factors, swapped = [0.0] * size, [False] * size
    for i in range(size - 1):
        below = float(side[i])
        if abs(below) > abs(main[i]):
            swapped[i] = True
            factors[i] = main[i] / below
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = (
                below,
                main[i + 1],
                upper[i + 1],
                upper[i] - factors[i] * main[i + 1],
                -factors[i] * upper[i + 1],
            )
        else:
            main[i] = main[i] if abs(main[i]) > least else least
            factors[i] = below / main[i]
            main[i + 1] -= factors[i] * upper[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    return factors, swapped, main, upper, second


def _solve(parts: tuple[list, list, list, list, list], right: np.ndarray) -> np.ndarray:
    factors, swapped, main, upper, second = parts
    x = right.tolist()
    size = len(x)
    for i in range(size - 1):
        if swapped[i]:
            x[i], x[i + 1] = x[i + 1], x[i] - factors[i] * x[i + 1]
        else:
            x[i + 1] -= factors[i] * x[i]
    x[-1] /= main[-1]
    for i in range(size - 2, -1, -1):
        after = second[i] * x[i + 2] if i + 2 < size else 0.0
        x[i] = (x[i] - upper[i] * x[i + 1] - after) / main[i]
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Fewer if the matrix is smaller.  Each vector's largest entry is positive.
    """
    size = len(matrix)
    count = min(count, size)
    scale = float(np.abs(matrix).max(initial=0))
    if scale == 0 or count == 0:
        return np.zeros(count), np.eye(size)[:, :count]
    diagonal, side, mirrors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, side, count)
    norm = float(np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0))
    random = np.random.default_rng(11)
    vectors = np.zeros((size, count))
    first = 0
    for j in range(count):
        if j and values[j - 1] - values[j] > CLUSTER_GAP * norm:
            first = j
        near = vectors[:, first:j]
        # Equal eigenvalues need different shifts, or each solve would return the same direction.
        parts = _factors(diagonal, side, values[j] - (j - first) * 4 * _EPS * norm, _EPS * norm)
        x = random.standard_normal(size)
        for _ in range(INVERSE_STEPS):
            x = _solve(parts, x / np.abs(x).max())
            for _ in range(2):
                x /= np.sqrt(x @ x)
                x -= near @ (near.T @ x)
        vectors[:, j] = x / np.sqrt(x @ x)
    for normal in mirrors[::-1]:
        vectors -= 2 * np.outer(normal, normal @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values * scale, vectors
