"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from vantage.llm.whitening import whiten


def table(spark, x):
    rows = [(i, None if v is None else [float(c) for c in v], "extra") for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")


def test_components_match_the_whole_covariance(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 20)) @ np.diag(np.linspace(0.2, 2, 20))
    odd = [None, [], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    got = whiten(table(spark, [*x, *x[:30], *odd])).toPandas()
    assert len(got) == 430 * 16
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(
        values[::-1][:16] / values.sum(), rel=1e-9)
    want = centred @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = got[got.vec_id < 400].sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(400, 16)
    signs = np.sign((want * found).sum(0))
    assert np.abs(found * signs - want).max() < 1e-8
    assert got.identity_error.max() < 1e-9 and got.n.eq(400).all()
    deviation = ((400 * whole - whole.sum(0)) ** 2).sum(1)
    assert (got[got.vec_id < 400].groupby("vec_id").deviation.first().to_numpy() == deviation).all()


def test_few_directions_equal_variances_and_no_rows(spark):
    flat = [[1.0, 0, 0], [-1.0, 0, 0], [0, 1.0, 0], [0, -1.0, 0]]
    got = whiten(table(spark, flat)).toPandas()
    assert len(got) == 8 and got.identity_error.max() < 1e-9
    assert got.explained.to_numpy() == pytest.approx(0.5)
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [None])).count() == 0
