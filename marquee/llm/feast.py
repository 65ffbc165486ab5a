"""Leading eigenvectors of a symmetric matrix by contour integration.

The real line is cut into intervals by inertia: the numbers of positive pivots of the matrix less two shifts tell
how many eigenvalues lie between them.  Around an interval, a circle in the complex plane is sampled at
quadrature points; solving the shifted matrix there for a few random columns and adding up the solutions projects
these onto the interval's eigenvectors.  A Rayleigh-Ritz step on the projected columns yields the eigenpairs.  It is repeated
until they are exact to rounding and as many as the inertia says, so none is missed.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues sought at once, quadrature points on the half circle, and steps before giving up.
MOST_INSIDE, POINTS, STEPS = 12, 16, 40
_ROUNDING = np.finfo(float).eps
# An interval is split here and not in the middle, where a symmetric spectrum may have an eigenvalue.
_SPLIT = 0.4871
# Below this share of the largest entry a diagonal pivot gives way to a pair of rows.
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are larger than ``shift``: the positive pivots of its symmetric elimination."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = np.abs(left)
        i, j = np.unravel_index(size.argmax(), left.shape)
        d = size.diagonal().argmax()
        if not size[i, j]:
            return above
        # Two rows taken together as a pivot have one positive and one negative eigenvalue.
        rows = [d] if size[d, d] >= _PIVOT * size[i, j] else [i, j]
        above += int(left[d, d] > 0) if len(rows) == 1 else 1
        rest = np.setdiff1d(np.arange(len(left)), rows)
        across = left[np.ix_(rest, rows)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(rows, rows)], across.T)
    return above


def leading_intervals(matrix: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """``low, high, count`` of disjoint intervals that hold the ``most`` largest positive eigenvalues, and few more."""
    scale = np.linalg.norm(matrix)
    zero, bound = 4 * len(matrix) * _ROUNDING * scale, scale * (1 + 1e-9)
    waiting, found = [(zero, bound, count_above(matrix, zero), 0)], []
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside or above_high >= most:
            continue
        if inside <= MOST_INSIDE or high - low < 1e-9 * bound:
            found.append((low, high, inside))
            continue
        cut = low + _SPLIT * (high - low)
        above = count_above(matrix, cut)
        waiting += [(low, cut, above_low, above), (cut, high, above, above_high)]
    return found


def _ritz(matrix: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best approximate eigenvalues and eigenvectors within the span of ``columns``."""
    basis = np.linalg.qr(columns)[0]
    projected = basis.T @ matrix @ basis
    values, inner = np.linalg.eigh((projected + projected.T) / 2)
    return values, basis @ inner


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, ascending, and their unit eigenvectors as columns."""
    n, scale = len(matrix), np.linalg.norm(matrix)
    columns = np.random.default_rng(count).standard_normal((n, min(n, 2 * count + 8)))
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 + points))
    slack, reached = 8 * _ROUNDING * scale, np.inf
    for _ in range(STEPS):
        solved = (w / 2 * radius * t * np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, columns) for w, t in zip(weights, turns))
        values, columns = _ritz(matrix, sum(solved).real)
        inside = (values > low - slack) & (values <= high + slack)
        if inside.sum() == count:
            error = np.abs(matrix @ columns[:, inside] - columns[:, inside] * values[inside]).max()
            # Exact to rounding once a further step no longer helps.
            if error <= 100 * n * _ROUNDING * scale and error >= reached / 4:
                return values[inside], columns[:, inside]
            reached = error
    raise ArithmeticError(f"eigenvalues between {low} and {high} did not settle in {STEPS} steps")


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns, largest entry positive.

    Eigenvalues that are zero up to rounding, or negative, are left out.
    """
    parts = [eigenpairs_between(matrix, *interval)[1] for interval in leading_intervals(matrix, most)]
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = _ritz(matrix, np.concatenate(parts, axis=1))
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
