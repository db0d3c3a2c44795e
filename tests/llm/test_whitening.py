"""Whitening and its eigenvectors against numpy's dense solver."""

import numpy as np
import pytest

from gridlens.llm.whitening import eigenvalues_above, largest_eigenpairs, tridiagonal, whiten

RANDOM = np.random.default_rng(2)
CASES = {
    "many rows": RANDOM.standard_normal((400, 30)),
    "fewer rows than dimensions": RANDOM.standard_normal((5, 30)),
    "almost equal eigenvalues": np.vstack([np.eye(12), -np.eye(12)]) * np.linspace(1, 1 + 1e-7, 12),
    "equal eigenvalues": np.vstack([np.eye(12), -np.eye(12)]),
    "one vector for a third of all rows": np.vstack([RANDOM.standard_normal((400, 30)), np.full((200, 30), 50.0)]),
    "one dimension": RANDOM.standard_normal((9, 1)),
    "no variance": np.ones((4, 3)),
}


@pytest.mark.parametrize("name", CASES)
def test_largest_eigenpairs(name):
    matrix = np.cov(CASES[name].T, bias=True).reshape(CASES[name].shape[1], -1)
    values, vectors = largest_eigenpairs(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1]
    scale = max(exact.max(), 1e-300)
    assert np.allclose(values, exact[:8], atol=1e-13 * scale)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    shift = 0.37 * exact.max() + 0.01
    assert eigenvalues_above(tridiagonal(matrix), shift) == (exact > shift).sum()


def test_whitened_vectors(spark):
    vectors = RANDOM.integers(-300, 300, (200, 10)) * np.arange(1, 11) + 10**6
    rows = [(k, v.tolist(), "kept") for k, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), None), (None, vectors[8].tolist(), "no id")]
    unusable = [(900, None, ""), (901, [], ""), (902, [None] * 10, ""), (903, [1, 2], "")]
    df = spark.createDataFrame(rows + unusable, "id long, x array<long>, whitened string").repartition(4)
    found = whiten(df, "x", 3)
    x = np.array([r[1] for r in rows])
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :3] / np.sqrt(values[:3])
    got = found.rows.collect()
    assert found.count == n == len(got) and found.rows.columns == ["id", "deviation", "whitened"]
    assert sorted(r.deviation for r in got) == sorted(((n * x - total) ** 2).sum(axis=1).tolist())
    by_id = {r.id: r.whitened for r in got}
    scores, exact = np.array([by_id[k] for k in range(200)]), expected[:200]
    assert np.allclose(scores * np.sign((scores * exact).sum(axis=0)), exact, atol=1e-10)
    assert np.allclose(found.explained, values[:3] / values.sum()) and found.identity_error < 1e-10


def test_tables_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id long, x array<long>")
    found = whiten(rows, "x")
    assert [tuple(r) for r in found.rows.orderBy("id").collect()] == [(1, 0, [None, None]), (2, 0, [None, None])]
    assert found.explained == [None, None] and found.identity_error is None
    assert whiten(rows.limit(0), "x").rows.collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [2**40])], "id long, x array<long>")
    assert {r.deviation for r in whiten(rows, "x").rows.collect()} == {None}
