"""Whitening against direct calculations in double precision."""

import math

import numpy as np

from welfarecast.llm.whitening import eigenvectors, whitened_embeddings


def test_eigenvectors_of_clustered_values():
    """Equal, nearly equal and separate eigenvalues, to far beyond single precision."""
    values = np.array([5, 5, 3, 3 - 1e-9, 3 - 2e-9, 1, 1e-3, 0.0])
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (1.5 * np.eye(8) - 0.5 * basis.T @ basis)
    matrix = basis @ np.diag(values) @ basis.T
    found, axes = eigenvectors(matrix)
    assert np.allclose(found, values, rtol=0, atol=1e-15 * 8)
    assert np.abs(axes.T @ axes - np.eye(8)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14
    assert abs(abs(basis[:, 5] @ axes[:, 5]) - 1) < 1e-15
    # Within the cluster of three, single vectors come out too.
    assert np.abs(np.abs((basis[:, 2:5].T @ axes[:, 2:5]).astype(float)) - np.eye(3)).max() < 1e-5


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 4)) * [3, 1, 1, 0.2] + 5).tolist()
    rows = list(enumerate(vectors)) + [(100, vectors[7]), (101, None), (102, [1.0, None, 2.0, 3.0]), (103, [1.0, math.nan, 2.0, 3.0]),
                                       (104, [1.0, -math.inf, 2.0, 3.0]), (105, []), (106, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, n string")
    found = whitened_embeddings(df, components=3).collect()
    assert len(found) == 3 * 61
    whole = {i: np.floor(np.array(v) * 64).astype(int) + 1_000_000 for i, v in rows if i <= 100}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    sign = {}
    for r in found:
        x = whole[r.vec_id]
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        expected = (x - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        if abs(expected) > 1e-3:
            assert sign.setdefault(r.component, math.copysign(1, expected * r.whitened)) == math.copysign(1, expected * r.whitened)
        assert math.isclose(abs(r.whitened), abs(expected), abs_tol=1e-7)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-12


def test_tables_without_variation(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitened_embeddings(spark.createDataFrame(rows, schema)).isEmpty()
    one = whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 3.0]), (1, [1.0, 3.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in one) == [(0, 1, 1.0), (1, 1, 1.0), (1, 1, 1.0)]
