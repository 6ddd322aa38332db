"""Whitening against a plain computation on small vectors, and eigenvectors of clustered eigenvalues."""

import numpy as np
import pytest

from leadspark.llm import queries
from leadspark.llm.eigen import WIDE, refined_eigenvectors
from leadspark.llm.whitening import fit_whitening, whiten_vectors


def turned(values, seed=0):
    """A symmetric matrix of these eigenvalues, and its eigenvectors, in extended precision."""
    rng, n = np.random.default_rng(seed), len(values)
    turn = np.eye(n, dtype=WIDE)
    for _ in range(3 * n):
        v = rng.normal(size=n).astype(WIDE)
        v /= np.sqrt(v @ v)
        turn -= 2 * np.outer(turn @ v, v)
    matrix = (turn * np.array(values, WIDE)) @ turn.T
    return (matrix + matrix.T) / 2, turn


@pytest.mark.parametrize(
    ("values", "precision"),
    [
        ([9, 7.5, 4, 1, 0.25, 0], 1e-16),
        # Single precision can't tell these apart; the nearer they are, the less of their vectors is settled.
        ([5, 1 + 2e-7, 1 + 1e-7, 1, 0.5], 1e-11),
        ([1 + 3e-9, 1 + 2e-9, 1, 1e-3, 1e-3 - 1e-10], 1e-7),
    ],
)
def test_eigenvectors_of_clusters(values, precision):
    matrix, expected = turned(values)
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - np.array(values)).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-18
    assert np.abs(np.abs((vectors * expected).sum(axis=0)) - 1).max() < precision
    assert min(np.abs(vectors - s * expected)[:, 0].max() for s in (1, -1)) < precision


def test_eigenvectors_of_equal_eigenvalues():
    matrix, _ = turned([2, 2, 2, 1])
    values, vectors = refined_eigenvectors(matrix)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-17
    assert refined_eigenvectors(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]


ODD = [None, [], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [None, 1.0, 1.0], [1.0, 2.0]]


def test_whitening_equals_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) + 5).round(3).tolist()
    vectors += vectors[:1] * 200  # one vector that many rows share
    rows = [(k, v, "x") for k, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(ODD)] + [(None, vectors[3], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, steps string")
    fitted = fit_whitening(frame)
    steps = np.unique(np.floor(np.array(vectors) * 256), axis=0)
    covariance = np.cov(steps.T, bias=True)
    assert fitted.count == len(steps) and fitted.sums == tuple(steps.sum(axis=0))
    assert np.allclose(fitted.variances, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-12)
    assert np.allclose(fitted.explained.sum(), 1) and fitted.identity_error < 1e-12
    found = {r.vec_id: r for r in whiten_vectors(frame, fitted).collect()}
    assert found.keys() == {*range(len(vectors)), None}
    expected = (np.floor(np.array(vectors) * 256) - steps.mean(axis=0)) @ fitted.directions.T / np.sqrt(fitted.variances)
    assert np.allclose([found[k].whitened for k in range(len(vectors))], expected, atol=1e-11)
    assert found[None].whitened == found[3].whitened


def test_whitening_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 3.0])], "vec_id long, embedding array<float>")
    fitted = fit_whitening(frame)
    assert fitted.explained.tolist() == [1, 0] and fitted.identity_error < 1e-15
    assert sorted(r.whitened for r in whiten_vectors(frame, fitted).collect()) == [[-1, None], [1, None], [1, None]] or fitted.directions[0][1] < 0
    assert fit_whitening(frame.limit(0)) is None
    assert fit_whitening(frame.select("vec_id", "embedding").where("vec_id = 1")).explained.tolist() == [0, 0]


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(60, 6)).astype(np.float32).tolist()
    rows = [(k, v, 1) for k, v in enumerate(vectors + vectors[:5])] + [(90, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(k, c) for k in range(65) for c in range(1, 5)]
    steps = np.floor(np.array(vectors, np.float64) * 256).astype(int)
    off = ((60 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.n == 60 and r.deviation == off[r.vec_id % 60] and r.identity_error < 1e-12 for r in found)
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    assert all(np.isclose(r.explained, values[r.component - 1] / values.sum()) for r in found)
    for component in range(1, 5):
        mine = np.array([r.whitened for r in found if r.component == component and r.vec_id < 60])
        assert abs(mine.mean()) < 1e-12 and np.isclose((mine**2).mean(), 1)
