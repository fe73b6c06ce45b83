"""Whole jobs against brute force: combinations, customers, categories, sweeps and the outlier review."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

import bruteforce as bf
from shop import TS, write_shop
from tessera.plans import baskets, jobs
from tessera.plans import features as feat
from tessera.plans import segments as seg
from tessera.plans.customers import country_names, customer_features
from tessera.sources.tables import SalesTables


def test_companion_lift_matches_brute_force(spark, monkeypatch):
    """Orders larger than a block, a lone product, repeated lines, a null order and an unknown product."""
    rng = np.random.default_rng(2)
    rows = [(o, int(p)) for o in range(30) for p in rng.choice(20, size=rng.integers(1, 15), replace=False)]
    rows += rows[:40] + [(None, 1), (3, 999), (3, None), (77, 50)]
    names = [(p, f"p{p}") for p in [*range(20), 50, 51]]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    products = spark.createDataFrame(names, "product_id long, product_name string")
    monkeypatch.setattr(baskets.pair_counts, "__defaults__", (4,))
    got = {r["product_id"]: r for r in baskets.companion_lift(lines, products).collect()}

    held = defaultdict(set)
    for order, product in rows:
        if order is not None and (product, f"p{product}") in names:
            held[order].add(product)
    n = Counter(p for ps in held.values() for p in ps)
    both = Counter(pair for ps in held.values() for a, b in combinations(ps, 2) for pair in ((a, b), (b, a)))
    assert set(got) == {a for a, _ in both}
    for a, row in got.items():
        lift = {b: Fraction(c * len(held), n[a] * n[b]) for (x, b), c in both.items() if x == a}
        met = sum(both[a, b] for b in lift)
        assert row["companions"] == len(lift)
        assert row["avg_lift"] == pytest.approx(float(sum(lift[b] * both[a, b] for b in lift) / met), rel=1e-12)
        assert row["top_companion"] == min(lift, key=lambda b: (-lift[b], b))


def test_customer_features_of_the_shop(spark):
    t = SalesTables(spark, write_shop(spark, tempfile.mkdtemp(prefix="shop-")))
    got = {r["customer_id"]: tuple(r)[2:] for r in customer_features(t.customers, t.order_headers, t.order_lines).collect()}
    assert got == {"A": (0, 2, 140.0), "B": (0, 1, 27.0), "C": (0, 1, 35.0)}
    older = spark.createDataFrame(
        [(100, "D", TS.replace(month=2))], "order_id long, customer_id string, order_date timestamp")
    headers = t.order_headers.where("order_id != 100").unionByName(older, allowMissingColumns=True)
    days = {r[0]: r["days_since_order"] for r in customer_features(t.customers, headers, t.order_lines).collect()}
    assert days == {"A": 0, "B": 0, "C": 0, "D": 28}


def test_country_names_join_spellings(spark):
    texts = ["Spain", "Spain ", "SPAIN", "SPAIN", "SPAIN", " spain", "Österreich", "ÖSTERREICH", " ", "", None, "Spa in"]
    table = spark.createDataFrame([(t,) for t in texts], "country string")
    got = {r["country"]: (r["standard_country"], r["customers"]) for r in country_names(table).collect()}
    assert got == {
        "Spain": ("SPAIN", 1), "Spain ": ("SPAIN", 1), "SPAIN": ("SPAIN", 3), " spain": ("SPAIN", 1),
        "Österreich": ("ÖSTERREICH", 1), "ÖSTERREICH": ("ÖSTERREICH", 1), " ": (None, 1), "": (None, 1), "Spa in": ("Spa in", 1)}


def test_suppliers_by_category_match_brute_force(spark, sf001):
    t = SalesTables(spark, sf001)
    rows = jobs.supplier_dbscan_by_category(spark, sf001).toPandas()
    assert len(rows) == t.products.join(t.suppliers, "supplier_id").select("category_id", "supplier_id").distinct().count()
    for _, group in rows.groupby("category_id", dropna=False):
        group = group.sort_values("supplier_id")
        eps = group["eps"].iloc[0]
        if len(group) < 2:
            assert np.isnan(eps) and set(group["cluster"]) == {-1}
            continue
        x = bf.standardize(group[feat.SUPPLIER_FEATURES].to_numpy(float))
        curve = np.sort(bf.knn(x, 2)[:, 1])
        knee = bf.knee(curve)[1]
        own = knee if knee is not None else curve[0] if curve[0] == curve[-1] else curve.mean()
        assert eps == pytest.approx(own, rel=1e-9)
        if eps > 0:
            # At the radius taken from these very distances: a pair at the radius must compare equal.
            assert list(group["cluster"]) == list(bf.dbscan(x, own, 2)[0])
        else:
            assert set(group["cluster"]) == {-1}


def test_sweeps_match_brute_force(spark, sf001):
    points = seg.product_points(SalesTables(spark, sf001)).scaled.orderBy("product_id").toPandas()
    x = points[seg.z_cols(seg.PRODUCTS)].to_numpy()
    for r in jobs.product_eps_sweep(spark, sf001).collect():
        labels, roles, _ = bf.dbscan(x, r["eps"], 5)
        want = (len(set(labels) - {-1}), *[int((roles == kind).sum()) for kind in ("core", "border", "noise")])
        assert (r["clusters"], r["core"], r["border"], r["noise"]) == want
    for r in jobs.product_k_sweep(spark, sf001).collect():
        curve = np.sort(bf.knn(x, r["k"])[:, r["k"] - 1])
        assert (r["knee_index"], r["eps"]) == (bf.knee(curve)[0], pytest.approx(bf.knee(curve)[1]))
        assert r["mean_k_distance"] == pytest.approx(curve.mean())


def test_outlier_review_names_the_farthest_feature(spark, sf001):
    t = SalesTables(spark, sf001)
    got = {(r["entity"], r["entity_key"]): r for r in jobs.sales_outlier_review(spark, sf001).collect()}
    clean = jobs.clean_order_lines(spark, sf001)
    for points in (seg.product_points(t, clean), seg.supplier_points(t, clean), seg.country_points(t, clean)):
        preset = points.preset
        z = points.scaled.orderBy(preset.key).toPandas()
        x = z[seg.z_cols(preset)].to_numpy()
        labels, _, _ = bf.dbscan(x, seg.choose_eps(points).eps, preset.k)
        for key, row, label in zip(z[preset.key], x, labels):
            found = got.pop((preset.name, None if key is None else str(key)), None)
            assert (found is not None) == (label == -1)
            if found is not None:
                assert found["cause"] == preset.features[int(np.argmax(np.abs(row)))]
                assert found["z"] == pytest.approx(row[np.argmax(np.abs(row))])
    assert not got
