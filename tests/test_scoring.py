"""Rows scored with a stored segmentation take the cluster that comparing them with every core point gives."""

from __future__ import annotations

import tempfile

import numpy as np

from tessera.operators.scaling import Moments
from tessera.operators.scoring import assign, load_model, save_model


def test_assignment_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    cores = np.concatenate([rng.normal(size=(400, 2)) * 0.2, rng.normal(size=(300, 2)) * 0.2 + [1.1, 0]])
    labels = np.repeat([1, 0], [400, 300])
    moments = Moments(("x", "y"), (2.0, 0.0), (4.0, 0.0))  # y is constant, so it scales to 0
    table = spark.createDataFrame([(float(a), 0.0, int(c)) for (a, _), c in zip(cores, labels)], "z_x double, z_y double, cluster long")
    path = tempfile.mkdtemp(prefix="model-")
    save_model(path, moments, 0.3, 3, table)
    x = rng.uniform(-6, 12, 300)
    rows = spark.createDataFrame([(i, float(v), 7.0) for i, v in enumerate(x)], "id long, x double, y double")
    got = {r["id"]: r["cluster"] for r in assign(load_model(spark, path), rows, ["id"]).collect()}
    near = np.abs((x[:, None] - 2.0) / 4.0 - cores[None, :, 0]) <= 0.3
    assert got == {i: int(labels[n].min()) if n.any() else -1 for i, n in enumerate(near)}
    assert set(got.values()) == {-1, 0, 1}
