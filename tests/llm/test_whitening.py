"""Whitened components agree with a dense eigendecomposition and are uncorrelated."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import whitening


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "n") for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string")


def test_components_match_dense_eigenvectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 5).astype(np.float32)
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [], [1.0] * 13]
    df = table(spark, [*x, *x[:3], *odd]).repartition(7)
    monkeypatch.setattr(whitening, "FAN_IN", 2)  # several rounds of adding up
    model = whitening.fit(df)
    whole = np.floor(64 * np.vstack((x, x[:3])).astype(float)) + 1_000_000
    n = len(whole)
    assert model.rows == n and (model.sums == whole.sum(0)).all()
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.variances == pytest.approx(values[::-1], rel=1e-9)
    assert np.abs(np.abs(vectors[:, ::-1].T @ model.components) - np.eye(12)).max() < 1e-9
    assert whitening.identity_error(df, model) < 1e-9

    got = {r["vec_id"]: r for r in whitening.whiten(df, model, keep=4).collect()}
    assert set(got) == set(range(n))
    for i, row in enumerate(whole.astype(int).tolist()):
        assert int(got[i]["deviation"]) == sum((n * v - int(s)) ** 2 for v, s in zip(row, model.sums))
        centred = np.array(row) - model.sums / n
        assert got[i]["values"] == pytest.approx(list(centred @ model.components[:, :4] / np.sqrt(model.variances[:4])), abs=1e-9)


def test_flat_directions_give_no_component(spark):
    line = whitening.fit(table(spark, [[i, 2 * i, 7] for i in range(9)]))
    assert line.components.shape == (3, 1)
    assert np.abs(line.components[:, 0]) == pytest.approx(np.array([1, 2, 0]) / 5**0.5)
    same = table(spark, [[1, 2], [1, 2]])
    assert whitening.fit(same).components.shape == (2, 0)
    assert whitening.identity_error(same, whitening.fit(same)) == 0
    assert [r["values"] for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    for none in ([], [None, [None]]):
        df = table(spark, none)
        assert whitening.fit(df) is None and whitening.whiten(df, None).count() == 0 and whitening.identity_error(df, None) == 0


def test_tiny_variances_stay_accurate():
    """Variances over fourteen orders of magnitude, from a matrix whose factor is known."""
    sizes = 10.0 ** np.arange(0, -14, -2)
    lower = np.tril(np.random.default_rng(2).normal(size=(7, 7)), -1) * 0.1 + np.eye(7)
    factor = np.sqrt(sizes)[:, None] * lower
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(factor @ factor.T))
    found = np.sort((columns**2).sum(0))[::-1]
    assert found == pytest.approx(np.linalg.svd(factor)[1] ** 2, rel=1e-9)
