"""Scaling, rounding, the knee rule, neighbour search and DBSCAN against brute force."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from tessera.functions.columns import round_half_even
from tessera import session
from tessera.operators import blocks, boxes, components
from tessera.operators.blocks import weights_within
from tessera.operators.dbscan import PointSet
from tessera.operators.knee import knee_points
from tessera.operators.neighbors import range_pairs
from tessera.operators.scaling import standardize
from tessera.plans import segments as seg
from tessera.sources.tables import SalesTables


def points_df(spark, xs, cols=("x",)):
    rows = [(i, *[float(v) for v in (x if isinstance(x, (list, tuple, np.ndarray)) else [x])]) for i, x in enumerate(xs)]
    schema = "id long, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_standardize_population_sigma(spark):
    df = points_df(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    scaled, moments = standardize(df, ["id"], ["x"])
    got = [r["z_x"] for r in scaled.orderBy("id").collect()]
    assert got == [-1.5, -0.5, -0.5, -0.5, 0.0, 0.0, 1.0, 2.0]
    assert moments.stds == (2.0,)
    flat, _ = standardize(points_df(spark, [7, 7, 7]), ["id"], ["x"])
    assert [r["z_x"] for r in flat.collect()] == [0.0, 0.0, 0.0]


def test_constant_features_scale_to_zero(spark):
    """The mean of three times 0.1 isn't 0.1, but the feature is still constant."""
    rows = spark.createDataFrame([(i, "g", 0.1) for i in range(3)], "id int, g string, x double")
    scaled, moments = standardize(rows, ["id"], ["x"])
    assert [r["z_x"] for r in scaled.collect()] == [0.0, 0.0, 0.0]
    assert rows.select(moments.scaled("x", F.col("x") * 2).alias("z")).first()["z"] == 0.0
    grouped, _ = standardize(rows, ["id"], ["x"], group_cols=["g"])
    assert [r["z_x"] for r in grouped.collect()] == [0.0, 0.0, 0.0]


def test_moments_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.lognormal(0, 9, 900), -rng.random(900) / 3, [0.1] * 200])
    rows = points_df(spark, x)
    found = {standardize(rows.repartition(parts, F.rand(parts)), ["id"], ["x"])[1] for parts in (1, 4, 211)}
    mean = sum(map(Fraction, x)) / len(x)
    assert len(found) == 1
    assert found.pop().means[0] == float(mean)


def test_pairs_at_one_distance_are_clusters(spark):
    """Every k-distance is the same, so their mean is the radius and each pair lies exactly on it."""
    preset = seg.Preset("pair", "id", ("x",), 2, False, "mean")
    rows = spark.createDataFrame([(i, g, 0.1 * i) for g in "ab" for i in range(2)], "id long, g string, x double")
    labels, radii = seg.grouped_segmentation(rows, preset, ["g"])
    assert {r["g"]: r["eps"] for r in radii.collect()} == {"a": 2.0, "b": 2.0}
    assert {r["cluster"] for r in labels.collect()} == {0}
    flat = spark.createDataFrame([(i, 0.1 * (i % 2), float(i // 2)) for i in range(10)], "id long, z_x double, z_y double")
    two = seg.Points(seg.Preset("pair", "id", ("x", "y"), 2, False, "mean"), flat, flat, None)
    result = seg.segment(two)
    assert result.radius.eps == 0.1
    assert [r["cluster"] for r in result.labels.orderBy("id").collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("contract", [True, False])
def test_components_of_long_chain(spark, monkeypatch, contract):
    """The smallest node stands at the far end; with and without joining up partitions first."""
    if not contract:
        monkeypatch.setattr(components, "_contract", lambda batches: batches)
    n = 1000 if contract else 60
    chain = [(i, i + 1) for i in range(1, n)] + [(n, 0)] + [(5000, 5001), (7, 7)]
    edges = spark.createDataFrame(chain, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*range(n + 1), 5000, 5001, 9000]], "node long")
    roots = {r["node"]: r["root"] for r in components.connected_components(nodes, edges).collect()}
    assert roots == {i: 0 for i in range(n + 1)} | {5000: 5000, 5001: 5000, 9000: 9000}


def test_round_half_even_like_scaled_doubles(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, 2.675, 2.665, 1.015, 0.575]], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 2.68, 2.66, 1.01, 0.57]


CURVES = [
    ([1, 2, 4, 8, 16, 32, 64, 128], 5),
    ([1, 1, 1, 1, 1, 1, 1, 1, 2, 10], 7),
    ([1, 2, 3, 4, 5], None),
    ([3, 3, 3, 3], None),
    ([0, 0, 0, 0, 0, 0, 9], 5),
]


@pytest.mark.parametrize("curve,knee", CURVES)
def test_knee_fixtures(spark, curve, knee):
    df = spark.createDataFrame([(i, float(y)) for i, y in enumerate(curve)], "rank long, k_distance double")
    row = knee_points(df).first()
    assert row["knee_index"] == knee
    assert bf.knee(curve)[0] == knee
    if knee is not None:
        assert row["eps"] == float(curve[knee])


def test_knee_of_repeated_values(spark):
    """Runs of equal values have the knee that their single rows have."""
    rng = np.random.default_rng(9)
    curves = [np.sort(rng.integers(0, high, n) ** 2.0) for high, n in ((3, 9), (4, 40), (9, 60), (30, 60), (2, 7), (5, 5)) for _ in range(12)]
    df = spark.createDataFrame([(g, float(v)) for g, c in enumerate(curves) for v in c], "g int, k_distance double")
    for block in (1 << 18, 2):
        got = {r["g"]: (r["knee_index"], r["eps"]) for r in knee_points(df, ["g"], block_size=block).collect()}
        assert got == {g: bf.knee(c) for g, c in enumerate(curves)}


def test_knee_blocks_match_single_block(spark):
    rng = np.random.RandomState(3)
    curves = [np.sort(rng.gamma(2.0, 1.0, size=n)) for n in (7, 40, 333)]
    rows = [(g, i, float(y)) for g, c in enumerate(curves) for i, y in enumerate(c)]
    df = spark.createDataFrame(rows, "g int, rank long, k_distance double")
    for block in (1, 3, 50, 1 << 18):
        got = {r["g"]: (r["knee_index"], r["eps"]) for r in knee_points(df, ["g"], block_size=block).collect()}
        for g, c in enumerate(curves):
            idx, val = bf.knee(c)
            assert got[g][0] == idx, (block, g)


POINT_SETS = [
    ([0, 1, 2, 10, 11, 12, 50], 1, 3, [0, 0, 0, 1, 1, 1, -1]),
    ([8, 9, 10, 10, 6, 4, 3, 2, 2], 2, 4, [0, 0, 0, 0, 0, 1, 1, 1, 1]),
    ([0, 10, 11, 12, 1, 2], 1, 3, [1, 0, 0, 0, 1, 1]),
    ([5, 5, 5, 9], 0.5, 3, [0, 0, 0, -1]),
    ([0, 10, 20], 1, 2, [-1, -1, -1]),
    ([0, 1, 10, 11], 1, 2, [0, 0, 1, 1]),
]


@pytest.mark.parametrize("xs,eps,k,labels", POINT_SETS)
def test_dbscan_fixtures(spark, xs, eps, k, labels):
    ps = PointSet(points_df(spark, xs), "id", ["x"])
    got = {r["id"]: r["cluster"] for r in ps.dbscan(float(eps), k).collect()}
    assert [got[i] for i in range(len(xs))] == labels
    kd = {r["id"]: r["k_distance"] for r in ps.k_distances(k).collect()}
    want = bf.knn(np.array(xs, dtype=float).reshape(-1, 1), k)[:, k - 1]
    assert [kd[i] for i in range(len(xs))] == list(want)


def test_long_chain_is_one_cluster(spark):
    """The smallest key stands at the far end of the chain."""
    xs = [*range(1, 1000), 0]
    chain = points_df(spark, [float(x) for x in xs]).withColumn("id", F.when(F.col("x") == 999, -1).otherwise(F.col("id")))
    assert {r["cluster"] for r in PointSet(chain, "id", ["x"]).dbscan(1.0, 3).collect()} == {0}


@pytest.mark.parametrize("gap,clusters", [(1.0, 1), (1.0 + 1e-9, 2)])
def test_dense_clusters_a_radius_apart(spark, gap, clusters):
    """Two dense curves that come as close as the radius at one point only."""
    t = np.linspace(-1, 1, 201)
    xs = np.concatenate([np.column_stack([t, -t * t]), np.column_stack([t, gap + t * t])])
    got = {r["id"]: r["cluster"] for r in PointSet(points_df(spark, xs, ("x", "y")), "id", ["x", "y"]).dbscan(1.0, 4).collect()}
    labels, _, _ = bf.dbscan(xs, 1.0, 4)
    assert [got[i] for i in range(len(xs))] == list(labels)
    assert len(set(labels)) == clusters


@pytest.fixture
def stored_rows(monkeypatch):
    """Numbers of rows of all tables that the box search stores."""
    sizes, store = [], boxes.materialize

    def count(df):
        out = store(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(boxes, "materialize", count)
    return sizes


def test_nearest_search_is_near_linear(spark, stored_rows):
    """A dense middle, a sparse ring and one point in a hundred far away: no part meets all others."""
    rng = np.random.default_rng(1)
    angle = rng.uniform(0, 7, 300)
    xs = np.concatenate([rng.normal(size=(3000, 2)) * 1e-3, np.column_stack([np.cos(angle), np.sin(angle)]), rng.normal(size=(33, 2)) * 1e4])
    got = {(r["id"], r["rank"]): r["distance"] for r in PointSet(points_df(spark, xs, ("x", "y")), "id", ["x", "y"]).knn(5).collect()}
    want = bf.knn(xs, 5)
    assert [got[i, k + 1] for i in range(len(xs)) for k in range(5)] == list(want.ravel())
    assert sum(stored_rows) < 100 * len(xs)


def test_nearest_search_stores_few_rows_in_four_dimensions(spark, stored_rows, monkeypatch):
    monkeypatch.setattr(session, "materialize", boxes.materialize)
    xs = np.random.default_rng(8).normal(size=(3000, 4))
    cols = ["a", "b", "c", "d"]
    got = {(r["id"], r["rank"]): r["distance"] for r in PointSet(points_df(spark, xs, cols), "id", cols).knn(5).collect()}
    assert [got[i, k + 1] for i in range(len(xs)) for k in range(5)] == list(bf.knn(xs, 5).ravel())
    assert sum(stored_rows) < 60 * len(xs)


def test_pairs_and_counts_across_blocks(spark):
    """Ties on one axis, repeated points and two groups."""
    rng = np.random.default_rng(10)
    xs = np.column_stack([rng.integers(0, 300, 2600) / 10, rng.poisson(0.3, 2600)])
    group = rng.integers(0, 2, len(xs))
    rows = [(int(g), i, *map(float, x)) for i, (g, x) in enumerate(zip(group, xs, strict=True))]
    ps = PointSet(spark.createDataFrame(rows, "g int, id long, x double, y double"), "id", ["x", "y"], ["g"])
    near = (bf.pair_distances(xs) <= 0.5) & (group[:, None] == group[None, :])
    pairs = range_pairs(ps.points.withColumn("_r", F.lit(0.5)), "id", ["x", "y"], "_r", ["g"]).collect()
    assert sorted((r["src"], r["dst"]) for r in pairs) == [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i < j]
    counts = weights_within(ps.distinct.withColumn("_r", F.lit(0.5)), ["x", "y"], "_r", ["g"], full=100)
    held = {r["pid"]: r["held"] for r in counts.collect()}
    got = {r["id"]: held[r["pid"]] for r in ps.members.collect()}
    assert [got[i] for i in range(len(xs))] == list(near.sum(axis=1))


def test_counting_compares_a_point_with_those_near_the_edge_only(monkeypatch):
    rng = np.random.default_rng(12)
    xs, weight, radius = rng.normal(size=(2, 6000)).round(2), rng.integers(1, 4, 6000), 0.5
    compared, distances = [], blocks._distances

    def counted(*args):
        for rows, distance in distances(*args):
            compared.append(distance.size)
            yield rows, distance

    monkeypatch.setattr(blocks, "_distances", counted)
    points = pa.table({"p0": xs[0], "p1": xs[1], "w": weight})
    probes = pa.table({"src": np.arange(500), "a0": xs[0][:500], "a1": xs[1][:500], "r": np.full(500, radius)})
    held = blocks._search_counts(2)(probes, points).column("held").to_pylist()
    near = np.sqrt((xs[0][:500, None] - xs[0]) ** 2 + (xs[1][:500, None] - xs[1]) ** 2) <= radius
    assert held == list(near @ weight)
    assert sum(compared) < near.size / 4


def test_sparse_points_around_a_dense_cell_meet_few_boxes(spark, stored_rows):
    rng = np.random.default_rng(5)
    angle = rng.uniform(0, 7, 400)
    ring = np.column_stack([np.cos(angle), np.sin(angle)]) * rng.uniform(0.9, 1.2, (400, 1))
    xs = np.concatenate([rng.normal(size=(3000, 2)) * 0.01, ring, [[5.0, 5.0]]])
    got = {r["id"]: (r["cluster"], r["role"]) for r in PointSet(points_df(spark, xs, ("x", "y")), "id", ["x", "y"]).dbscan(1.0, 1500).collect()}
    labels, roles, _ = bf.dbscan(xs, 1.0, 1500)
    assert [got[i] for i in range(len(xs))] == list(zip(labels, roles))
    assert {"core", "border", "noise"} == set(roles)
    assert sum(stored_rows) < 60 * len(xs)


def test_approximate_clusters_lie_between_two_exact_ones(spark):
    """Two dense discs a little more than the radius apart, and chains of points with varied gaps."""
    rng = np.random.default_rng(6)
    disc = rng.normal(size=(300, 2)) * 0.05
    chain = np.column_stack([3 + np.cumsum(rng.uniform(0.9, 1.12, 40)), np.zeros(40)]).repeat(2, 0)
    xs = np.concatenate([disc, disc + [0.0, 1.05 + np.ptp(disc[:, 1])], chain])
    ps = PointSet(points_df(spark, xs, ("x", "y")), "id", ["x", "y"])
    for rho in (0.001, 0.1):
        got = {r["id"]: (r["cluster"], r["role"]) for r in ps.dbscan(1.0, 3, slack=rho).collect()}
        (low, roles, _), (high, _, _) = bf.dbscan(xs, 1.0, 3), bf.dbscan(xs, 1.0 + rho, 3)
        cores = np.flatnonzero(roles == "core")
        assert [i for i in got if got[i][1] == "core"] and {i for i in got if got[i][1] == "core"} == set(cores)
        assert len({(low[i], got[i][0]) for i in cores}) == len({low[i] for i in cores})
        assert len({(got[i][0], high[i]) for i in cores}) == len({got[i][0] for i in cores})
        dist = bf.pair_distances(xs)
        for i in set(range(len(xs))) - set(cores):
            near = {c: {got[j][0] for j in cores if dist[i, j] <= c} for c in (1.0, 1.0 + rho)}
            assert got[i][0] in near[1.0 + rho] or (got[i][0] == -1 and not near[1.0])


def test_approximate_distances_are_never_too_small(spark):
    xs = np.random.default_rng(7).lognormal(0, 3, (600, 2))
    got = {(r["id"], r["rank"]): r["distance"] for r in PointSet(points_df(spark, xs, ("x", "y")), "id", ["x", "y"]).knn(5, slack=0.1).collect()}
    for i, exact in enumerate(bf.knn(xs, 5)):
        near = np.array([got[i, k + 1] for k in range(5)])
        assert (near >= exact).all() and (near <= 1.1 * exact + 1e-12).all() and (np.diff(near) >= 0).all()


def test_dbscan_rejects_zero_radius(spark):
    ps = PointSet(points_df(spark, [1, 2, 3]), "id", ["x"])
    with pytest.raises(ValueError, match="radius"):
        ps.dbscan(0.0, 2)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.generate])
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=6, max_size=40),
    st.sampled_from([1.0, 1.5, 2.5]),
    st.integers(2, 4),
)
@example([(0, 0)] * 6, 1.0, 2)
def test_dbscan_random_against_brute_force(spark, pts, eps, k):
    # Coarse integer grids make duplicates, ties and points exactly eps apart common.
    xs = np.array(pts, dtype=float) / 2.0
    df = points_df(spark, xs, ("x", "y")).repartition(3)
    ps = PointSet(df, "id", ["x", "y"])
    got = {r["id"]: (r["cluster"], r["role"]) for r in ps.dbscan(eps, k).collect()}
    labels, roles, _ = bf.dbscan(xs, eps, k)
    assert [got[i][0] for i in range(len(xs))] == list(labels)
    assert [got[i][1] for i in range(len(xs))] == list(roles)
    knn = {(r["id"], r["rank"]): r["distance"] for r in ps.knn(k).collect()}
    want = bf.knn(xs, k)
    for i in range(len(xs)):
        assert [knn[(i, j + 1)] for j in range(k)] == pytest.approx(list(want[i]), abs=1e-12)


def test_country_segments_match_brute_force(spark, sf001):
    points = seg.country_points(SalesTables(spark, sf001))
    result = seg.segment(points)
    f = points.features.toPandas()
    f = f.sort_values("country", key=lambda s: s.map(lambda v: (v is None, (v or "").encode()))).reset_index(drop=True)
    x = bf.standardize(f[list(seg.COUNTRIES.features)].to_numpy())
    idx, eps = bf.knee(np.sort(bf.knn(x, 3)[:, 2]))
    assert result.radius.knee_index == idx
    assert result.radius.eps == pytest.approx(eps, rel=1e-12)
    labels, _, _ = bf.dbscan(x, result.radius.eps, 3)
    got = {r["country"]: r["cluster"] for r in result.labels.collect()}
    assert [got[c] for c in f["country"]] == list(labels)


def test_product_dbscan_fixed_radius_matches_brute_force(spark, sf001):
    points = seg.product_points(SalesTables(spark, sf001))
    ps = points.point_set
    got = {r["product_id"]: (r["cluster"], r["role"], r["neighbours"]) for r in ps.dbscan(0.3, 5, counts=True).collect()}
    z = points.scaled.orderBy("product_id").toPandas()
    x = z[seg.z_cols(seg.PRODUCTS)].to_numpy()
    labels, roles, counts = bf.dbscan(x, 0.3, 5)
    ids = list(z["product_id"])
    assert [got[i][0] for i in ids] == list(labels)
    assert [got[i][1] for i in ids] == list(roles)
    assert [got[i][2] for i in ids] == list(counts)


def test_labels_do_not_depend_on_row_order_or_partitions(spark, sf001):
    points = seg.product_points(SalesTables(spark, sf001))
    base = {r["product_id"]: (r["cluster"], r["role"]) for r in points.point_set.dbscan(0.3, 5).collect()}
    shuffled = points.scaled.orderBy(F.rand(11)).repartition(5)
    again = PointSet(shuffled, "product_id", seg.z_cols(seg.PRODUCTS)).dbscan(0.3, 5)
    assert {r["product_id"]: (r["cluster"], r["role"]) for r in again.collect()} == base
    strings = points.scaled.withColumn("product_id", F.format_string("p%06d", F.col("product_id"))).repartition(3)
    as_text = PointSet(strings, "product_id", seg.z_cols(seg.PRODUCTS)).dbscan(0.3, 5)
    assert {int(r["product_id"][1:]): (r["cluster"], r["role"]) for r in as_text.collect()} == base


def test_grouped_segmentation_matches_brute_force_per_group(spark):
    """Every group has its own scaling and radius; a null group counts, and a tiny one is all noise."""
    rng = np.random.default_rng(4)
    rows = []
    for group, size in (("a", 40), ("b", 25), (None, 30), ("tiny", 2)):
        xs = np.concatenate([rng.normal(size=(size - size // 3, 3)), rng.normal(size=(size // 3, 3)) * 0.3 + 6])
        rows += [(group, len(rows) + i, *map(float, x)) for i, x in enumerate(xs)]
    names = seg.COUNTRIES.features
    table = spark.createDataFrame(
        [(g, f"k{i:04d}", *x) for g, i, *x in rows], "g string, country string, " + ", ".join(f"{n} double" for n in names))
    labels, radii = seg.grouped_segmentation(table, seg.COUNTRIES, ["g"])
    got = {r["country"]: r["cluster"] for r in labels.collect()}
    eps = {r["g"]: r["eps"] for r in radii.collect()}
    for group in ("a", "b", None):
        members = [r for r in rows if r[0] == group]
        x = bf.standardize(np.array([r[2:] for r in members]))
        curve = np.sort(bf.knn(x, 3)[:, 2])
        knee = bf.knee(curve)[1]
        assert eps[group] == pytest.approx(curve.mean() if knee is None else knee, rel=1e-12)
        want, _, _ = bf.dbscan(x, eps[group], 3)
        assert [got[f"k{r[1]:04d}"] for r in members] == list(want)
    assert {got[f"k{r[1]:04d}"] for r in rows if r[0] == "tiny"} == {-1}
