"""Whitened vectors against numpy's eigenvectors."""

import numpy as np
import pytest

from flowlens.llm import whitening
from flowlens.llm.leading_eigenvectors import leading_eigenvectors


def rows_of(spark, vectors):
    table = spark.createDataFrame(vectors, "id long, embedding array<float>")
    return table.select("id", whitening.scaled("embedding").alias("vector"))


def test_equals_numpy(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((300, 20)) * np.linspace(0.1, 1, 20)).astype(np.float32)
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("-inf")] * 20), (904, [3e38] * 20)]
    repeated = [(1000 + k, vectors[0].tolist()) for k in range(500)] + [(None, vectors[1].tolist())]
    table = rows_of(spark, [*enumerate(vectors.tolist()), *repeated, *odd])
    found = whitening.whiten(table, 16).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    values, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    assert len(found) == 801 * 16 and set(found.n) == {n}
    own = found[found.id < 300].sort_values(["id", "component"])
    got = own.whitened.to_numpy().reshape(300, 16)
    assert np.allclose(got, expected * np.sign((got * expected).sum(0)), atol=1e-9)
    assert (own.deviation.to_numpy()[::16] == ((n * x - sums) ** 2).sum(1)).all()
    assert np.allclose(own.explained[:16], values / np.trace(np.cov(different.T, bias=True)), rtol=1e-9)
    assert found.identity_error.max() < 1e-9
    copies = found[found.id >= 1000].groupby("component").whitened
    assert (copies.nunique() == 1).all()


@pytest.mark.parametrize("vectors", [[], [(1, [0.5, 1.0])], [(1, [2.0]), (2, [2.0])], [(1, None)], [(1, []), (2, [])]])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(rows_of(spark, vectors)).count() == 0


def test_short_vectors_are_filled_up(spark):
    found = whitening.whiten(spark.createDataFrame([(1, [4]), (2, [0, 6]), (3, [4, 0])], "id long, vector array<long>")).collect()
    assert {(r.id, r.component, r.deviation) for r in found} == {(1, 1, 52), (3, 1, 52), (2, 1, 52)}


@pytest.mark.parametrize("values", [[3.0] * 6 + [1.0] * 6, [5.0, 5 + 1e-9, 2, 2, 2, 0, 0], [0.0] * 4, [1.0], [2.0, 1.0], list(range(40))])
def test_eigenvectors_with_equal_and_close_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 16)
    count = min(16, len(values))
    assert np.allclose(found, sorted(values, reverse=True)[:count], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
