"""Sizes of orders, their tiles, and changes of customers' habits."""

from __future__ import annotations

import tempfile
from collections import Counter
from fractions import Fraction

import numpy as np

from shop import TS, write_shop
from tessera.plans import orders
from tessera.sources.tables import SalesTables


def test_features_of_the_shop(spark):
    t = SalesTables(spark, write_shop(spark, tempfile.mkdtemp(prefix="shop-")))
    got = {r["order_id"]: tuple(r)[1:] for r in orders.order_features(t.customers, t.order_headers, t.order_lines).collect()}
    assert got == {100: ("DE", 60.0, 2), 101: ("DE", 80.0, 1), 102: ("DE", 27.0, 1), 103: ("FR", 35.0, 1)}
    older = t.order_headers.where("order_id in (101, 103)").withColumn("order_date", t.order_headers.order_date - orders.F.expr("interval 1 year"))
    headers = t.order_headers.where("order_id not in (101, 103)").unionByName(older)
    got = {r["customer_id"]: tuple(r)[1:] for r in orders.habit_changes(t.customers, headers, t.order_lines, TS.year - 1, TS.year).collect()}
    assert got == {"A": ("a co", 0, -20.0), "B": ("b co", 1, 27.0), "C": ("c co", -1, -35.0)}


def test_tiles_count_every_point(spark):
    rng = np.random.default_rng(3)
    points = [(round(float(x), 2), int(y), int(c)) for x, y, c in zip(rng.lognormal(3, 2, 500), rng.integers(1, 20, 500), rng.integers(-1, 2, 500))]
    df = spark.createDataFrame(points, "x double, y long, cluster long")
    got = {tuple(r)[:4]: r["orders"] for r in orders.plot_tiles(df, "x", "y").collect()}
    low = [min(Fraction(str(p[k])) for p in points) for k in (0, 1)]
    high = [max(Fraction(str(p[k])) for p in points) for k in (0, 1)]
    want = Counter()
    for p in points:
        for zoom in range(9):
            tile = [min(int((Fraction(str(p[k])) - low[k]) * 2**zoom / (high[k] - low[k])), 2**zoom - 1) for k in (0, 1)]
            want[zoom, *tile, p[2] == -1] += 1
    assert got == want
    flat = orders.plot_tiles(spark.createDataFrame([(1.0, 2, 0)] * 3, "x double, y long, cluster long"), "x", "y")
    assert {tuple(r) for r in flat.collect()} == {(zoom, 0, 0, False, 3) for zoom in range(9)}
