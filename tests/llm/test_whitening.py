"""Whitening against a plain eigenvalue decomposition, on made-up vectors."""

import numpy as np
import pytest

from vitrina.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def table(spark, vectors, odd=()):
    return spark.createDataFrame([(i, list(map(float, v)), "c") for i, v in enumerate(vectors)] + list(odd), SCHEMA)


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((700, 40)) * np.linspace(0.05, 1.5, 40)
    data[:5] = data[0]
    data[6] = 0
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 38, ""), (902, [float("nan")] * 40, ""), (903, [float("inf")] * 40, ""),
           (904, [1.0] * 3, ""), (905, [], "")]
    found = whitening.whiten(table(spark, data, odd)).toPandas()
    x = np.floor(64 * data) + 1_000_000
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 700)
    values, basis = values[::-1][:32], basis[:, ::-1][:, :32]
    assert len(found) == 700 * 32 and set(found.n) == {700}
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ basis / np.sqrt(values)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found[found.vec_id == 0].explained, values / centred.var(axis=0).sum(), rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    exact = {i: sum((700 * int(v) - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert dict(zip(found.vec_id, found.deviation)) == exact


def test_fewer_directions_than_components_and_tables_without_any(spark):
    rng = np.random.default_rng(4)
    flat = rng.standard_normal((60, 3)) @ rng.integers(-4, 5, (3, 10))
    flat = np.round(flat) / 4
    rank = np.linalg.matrix_rank(flat - flat.mean(axis=0))
    found = whitening.whiten(table(spark, flat)).toPandas()
    assert len(found) == 60 * rank and found.identity_error[0] < 1e-9
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2]])).count() == 0
    far = whitening.whiten(table(spark, [[1e9, 0], [0, 0]])).toPandas()
    assert len(far) == 2 and far.deviation.isna().all()


@pytest.mark.parametrize("values", [[5.0] * 12 + [1.0] * 8, [3.0, 3.0, 3.0, 0.0], list(np.geomspace(1e-6, 1e4, 50)), [2.0]])
def test_slices_miss_no_eigenvalue(spark, values):
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    bands = whitening.tridiagonal(matrix)
    for border in (0.5, 2.5, 4.0, 1e3):
        assert whitening.count_above(bands, border) == sum(v > border for v in values)
    found, basis = whitening.principal_components(spark, matrix, 32)
    want = sorted((v for v in values if v > 0), reverse=True)[:32]
    assert np.allclose(found, want, rtol=1e-7, atol=1e-9 * max(values))
    assert np.allclose(basis.T @ basis, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ basis, basis * found, atol=1e-10 * max(values))
