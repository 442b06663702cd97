"""Leading eigenpairs of a covariance matrix by spectrum slicing.

The matrix is brought to tridiagonal form once. For any shift, the pivots of the LDL^T
decomposition of the shifted matrix then tell in one short sweep how many eigenvalues lie
above it (Sylvester's law of inertia). Bisection on these counts isolates each wanted
eigenvalue, Rayleigh quotient iteration on the full matrix finds it with its vector, and two
more counts certify that it has the right number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a`` (Householder)."""
    a = a.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[i + 1 :] -= 2 * np.outer(mirror, mirror @ a[i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues of the tridiagonal matrix are greater."""
    least = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    above, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, square in zip(diagonal, np.append(0.0, off**2)):
        pivot = d - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``k`` greatest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that can't be told from zero are left out. Equal ones get orthogonal vectors.
    The greatest entry of each vector is positive.
    """
    size = len(covariance)
    k = min(k, size)
    diagonal, off = tridiagonal(covariance) if size else (np.zeros(1), np.zeros(0))
    bound = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    tolerance = 8 * size * EPS * bound
    count = lambda *shifts: count_above(diagonal, off, np.array(shifts))
    k = min(k, int(count(tolerance)[0])) if bound else 0

    rank = np.arange(1, k + 1)
    low, high = np.zeros(k), np.full(k, bound + tolerance)
    while np.any(((count(*low) > rank) | (count(*high) < rank - 1)) & (high - low > tolerance)):
        middle = (low + high) / 2
        reached = count(*middle) >= rank
        low, high = np.where(reached, middle, low), np.where(reached, high, middle)

    values, vectors = np.zeros(k), np.zeros((size, k))
    for i in range(k):
        values[i], vectors[:, i] = _eigenpair(covariance, vectors[:, :i], i + 1, low[i], high[i], tolerance, count)
    return values, vectors * np.where(np.abs(vectors.max(axis=0, initial=0)) >= np.abs(vectors.min(axis=0, initial=0)), 1, -1)


def _solved(covariance: np.ndarray, shift: float, vector: np.ndarray, tolerance: float) -> np.ndarray:
    """Solution of the shifted system; where the shift is an eigenvalue to the last bit, of the one beside it."""
    try:
        return np.linalg.solve(covariance - shift * np.eye(len(covariance)), vector)
    except np.linalg.LinAlgError:
        return np.linalg.solve(covariance - (shift + tolerance / 4) * np.eye(len(covariance)), vector)


def _eigenpair(covariance, found, rank, low, high, tolerance, count) -> tuple[float, np.ndarray]:
    """Eigenpair number ``rank``, which lies in [low, high] and is orthogonal to those ``found``."""
    vector = np.random.default_rng(rank).standard_normal(len(covariance))
    while True:
        value = (low + high) / 2
        for step in range(12):
            vector = _solved(covariance, value, vector, tolerance)
            for _ in range(2):
                vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
            quotient = vector @ covariance @ vector
            if np.linalg.norm(covariance @ vector - quotient * vector) <= tolerance and step:
                above, at_least = count(quotient + tolerance, quotient - tolerance)
                if above < rank <= at_least:
                    return quotient, vector
                break
            # The first steps keep to the middle, so that the iteration settles on the nearest eigenvalue.
            value = quotient if step >= 2 else value
        # It went to a neighbour: begin closer.
        middle = (low + high) / 2
        low, high = (middle, high) if count(middle)[0] >= rank else (low, middle)
        if high - low < tolerance * EPS:
            raise ArithmeticError(f"eigenvalue {rank} can't be found to double precision")
