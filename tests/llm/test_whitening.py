"""Eigenpairs and whitened vectors against numpy's own solver and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from cowatch.llm.eigenpairs import leading_eigenpairs
from cowatch.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n int"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 1, 1, 0.5], [7, 7, 3, 3, 3, 1e-9, 0, 0], [2], [0, 0, 0], [1e200, 3e199], [1 + i * 1e-9 for i in range(40)]])
def test_eigenpairs(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    for matrix in (np.diag(np.array(values, float)), (basis * values) @ basis.T):
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_eigenpairs(matrix, 32)
        size = max(np.abs(matrix).max(), 1e-300)
        assert np.allclose(found / size, np.sort(np.linalg.eigvalsh(matrix))[::-1][:32] / size, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ (vectors / size), vectors * (found / size), atol=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(8)
    values = np.floor(rng.standard_normal((3000, 12)) @ rng.standard_normal((12, 12)) * 9).astype(int) + 1_000_000
    values[:, 3] = 1_000_000
    rows = [(i, [int(x) for x in v], 1) for i, v in enumerate(values)]
    odd = [(5000, None, 1), (5001, [None] * 12, 1), (None, rows[0][1], 1), rows[1]]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), 20).toPandas()
    fit = np.vstack([values, values[:2]])
    n, sums, spread = len(fit), fit.sum(0), np.cov(fit.T, bias=True)
    variances, vectors = np.linalg.eigh(spread)
    assert len(got) == n * 11 and set(got["n"]) == {n} and set(got["identity_error"] < 1e-9) == {True}
    for component, part in got[got["vec_id"] < 1000].groupby("component"):
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        want = (values[:1000] - sums / n) @ vectors[:, -component] / np.sqrt(variances[-component])
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-8)
        assert list(part["deviation"]) == [int(((n * v - sums)**2).sum()) for v in values[:1000]]
        assert np.allclose(part["explained"], variances[-component] / np.trace(spread))


def test_rows_without_variance(spark):
    for rows in ([], [(1, [3, 4], 1)], [(1, [3, 4], 1), (2, [3, 4], 1)], [(1, [], 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_great_and_short_vectors(spark):
    rows = [(1, [2**39, 1], 1), (2, [-2**39], 1), (3, [0, 5], 1)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in got} == {1} and [r.deviation for r in got if r.vec_id == 3] == [(15 - 6)**2]
