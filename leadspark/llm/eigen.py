"""Eigenvectors of a small symmetric matrix: found in single precision, refined by matrix products.

Each step takes approximate eigenvectors X and adds X E, where E follows from X'X and X'AX in extended
precision (Ogita and Aishima); the number of right digits doubles. The step can't tell apart
eigenvalues nearer to each other than its own error, so every such cluster is solved by itself, in the
space that its vectors span.
"""

from __future__ import annotations

import numpy as np

WIDE = np.longdouble
#: More steps than the refinement takes from single precision, sub-solves included.
MOST_STEPS = 30


def _clusters(values: np.ndarray, apart: float) -> list[slice]:
    """Runs of two or more falling eigenvalues whose neighbours are at most ``apart`` from each other."""
    edges = [0, *(np.flatnonzero(values[:-1] - values[1:] > apart) + 1), len(values)]
    return [slice(i, j) for i, j in zip(edges[:-1], edges[1:]) if j - i > 1]


def _sub_solve(matrix: np.ndarray, vectors: np.ndarray, middle: np.floating) -> np.ndarray:
    """Turn the vectors of a cluster to the eigenvectors within the space they span.

    The cluster's middle comes off before multiplying, so that only the differences are left to solve.
    """
    inner = vectors.T @ (matrix @ vectors - middle * vectors)
    inner = (inner + inner.T) / 2
    size = np.abs(inner).max()
    if size == 0:
        return vectors
    return vectors @ np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1].astype(WIDE)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and, as columns, unit eigenvectors of a symmetric matrix in extended precision.

    Where eigenvalues are equal, any orthonormal vectors of their space are returned.
    """
    scale = np.abs(matrix).max(initial=0) or WIDE(1)
    a = matrix.astype(WIDE) / scale
    n = len(a)
    one = np.eye(n, dtype=WIDE)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    rounding = max(n, 1) * np.finfo(WIDE).eps
    before = np.inf
    for _ in range(MOST_STEPS):
        skew = one - x.T @ x
        inner = x.T @ a @ x
        values = np.diag(inner) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        x, values, both = x[:, order], values[order], np.ix_(order, order)
        skew, inner = skew[both], inner[both]
        off = np.abs(inner - np.diag(np.diag(inner)))
        error = 2 * (np.linalg.norm(off.astype(np.float64)) + n * np.linalg.norm(skew.astype(np.float64)))
        if error <= rounding or (error < 1e4 * rounding and error > before / 2):
            break
        before = error
        gaps = values[None, :] - values[:, None]
        told = np.abs(gaps) > error
        middle = (values[None, :] + values[:, None]) / 2
        turn = np.where(told, (inner + middle * skew) / np.where(told, gaps, 1), 0)
        x = x + x @ (turn + skew / 2)
        # Once a cluster's space has settled, its own vectors are sought there.
        if np.abs(turn).max() < 1e-6:
            for some in _clusters(values, error):
                if off[some, some].max() > rounding:
                    x[:, some] = _sub_solve(a, x[:, some], values[some].mean())
                    before = np.inf
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    return values * scale, x
