"""Cluster descriptions and the automatic-radius pipelines."""

from __future__ import annotations

import numpy as np
import pytest

import bruteforce as bf
from tessera.plans import analysis as an
from tessera.plans import segments as seg
from tessera.sources.tables import SalesTables


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        ("DE", 2.675, 0), ("FR", None, 0), (None, None, 0), ("AT", 2.665, 1), ("BE", None, -1), ("Ägypten", 2.665, 1),
    ]
    return spark.createDataFrame(rows, "country string, v double, cluster bigint")


def test_members_sorted_by_code_point_null_last(labelled):
    got = {r["cluster"]: r for r in an.cluster_members(labelled, "country", "country_count", "countries").collect()}
    assert got[0]["countries"] == ["DE", "FR", None]
    assert got[0]["caption"] == "Cluster 0" and got[-1]["caption"] == "Outliers"
    assert got[1]["countries"] == ["AT", "Ägypten"]
    assert sum(r["country_count"] for r in got.values()) == 6


def test_profile_rounds_half_even_and_skips_nulls(labelled):
    got = {r["cluster"]: r for r in an.cluster_profile(labelled, ["v"], "n", size_of="country").collect()}
    assert got[0]["n"] == 2
    assert got[0]["v"] == 2.68
    assert got[1]["v"] == 2.66
    assert got[-1]["v"] is None


def test_summary_and_shares(labelled):
    s = an.cluster_summary(labelled).first()
    assert (s["total"], s["clusters"], s["outliers"]) == (6, 2, 1)
    shares = {r["cluster"]: r for r in an.cluster_shares(labelled, "size").collect()}
    assert shares[0]["size_rank"] == 1 and shares[1]["size_rank"] == 2 and shares[-1]["size_rank"] == 3
    assert shares[0]["share_pct"] == 50.0 and shares[-1]["share_pct"] == 16.7


@pytest.mark.parametrize("preset", [seg.PRODUCTS, seg.SUPPLIERS])
def test_automatic_radius_matches_brute_force(spark, sf001, preset):
    t = SalesTables(spark, sf001)
    points = seg.product_points(t) if preset is seg.PRODUCTS else seg.supplier_points(t)
    result = seg.segment(points)
    z = points.scaled.orderBy(preset.key).toPandas()
    x = z[seg.z_cols(preset)].to_numpy()
    curve = np.sort(bf.knn(x, preset.k)[:, preset.k - 1])
    idx, eps = bf.knee(curve)
    if idx is None:
        assert result.radius.method == "mean"
        eps = curve.mean()
    else:
        assert result.radius.knee_index == idx
    assert result.radius.eps == pytest.approx(eps, rel=1e-12)
    labels, _, _ = bf.dbscan(x, result.radius.eps, preset.k)
    got = {r[preset.key]: r["cluster"] for r in result.labels.collect()}
    assert [got[k] for k in z[preset.key]] == list(labels)
