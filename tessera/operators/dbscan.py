"""Exact, deterministic DBSCAN over a keyed table of numeric columns.

The labels are defined without reference to a scan order:

1. a point's neighbourhood is every point at distance <= eps, itself included;
2. a point is *core* when its neighbourhood holds at least ``min_samples`` points;
3. clusters are the connected groups of core points (linked when within eps),
   numbered 0, 1, 2, ... by each group's smallest key;
4. a non-core point within eps of a core point is a *border* point and takes the
   smallest number among those cores' clusters; it never joins clusters;
5. every other point is noise, -1.

They equal the labels of a sequential DBSCAN that scans in key order, but do not
depend on row order or partitioning. Keys are numbered in binary order with nulls
last, so string keys (countries) number their clusters in code-point order.

:class:`PointSet` materializes the points once and shares them between the
k-distance search and the clustering, so a radius taken from one pair distance
compares bit-for-bit with that same distance in the range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.joins import join_on
from tessera.operators.blocks import weights_within
from tessera.operators.boxes import smallest_label
from tessera.operators.cells import boxes_around, cluster_cores, core_points, labelled_cells
from tessera.operators.neighbors import knn_distances
from tessera.operators.ranking import index_by_order
from tessera.session import materialize, reuse

CORE, BORDER, NOISE = "core", "border", "noise"


class ZeroRadiusError(ValueError):
    """Clustering was asked for with a radius that isn't positive."""


class PointSet:
    """Keyed numeric points, materialized once, with their weighted distinct points.

    ``points`` holds ``group_cols``, ``key`` and the feature ``cols``. Keys must be
    unique within a group and features finite. Groups never interact: neighbours,
    curves and clusters are all computed within a group.
    """

    def __init__(self, points: DataFrame, key: str, cols: Sequence[str], group_cols: Sequence[str] = ()):
        self.key = key
        self.cols = list(cols)
        self.group_cols = list(group_cols)
        g = self.group_cols
        base = points.select(*g, key, *[F.col(c).cast("double").alias(c) for c in self.cols])
        null_keys = _require_valid(base, [*g, key], self.cols)
        if isinstance(base.schema[key].dataType, T.IntegralType) and null_keys == 0 and not g:
            # Integral keys already sort like themselves: no ordering pass, and the
            # points are a projection of the input, with nothing new to store.
            self.points = base.select(*g, key, F.col(key).cast("long").alias("_kid"), *self.cols)
        else:
            indexed = index_by_order(base, [*[F.col(c).asc_nulls_last() for c in g], F.col(key).asc_nulls_last()], "_kid")
            self.points = indexed.select(*g, key, "_kid", *self.cols)
        distinct = self.points.groupBy(*g, *self.cols).agg(
            F.min("_kid").alias("pid"), F.count(F.lit(1)).alias("w")
        )
        self.distinct = reuse(distinct.select(*g, "pid", "w", *self.cols))
        # -0.0 and 0.0 are one grouping and join key, as Spark normalizes them.
        self._knn: dict[int, DataFrame] = {}
        self.members = reuse(
            join_on(self.points.select(*g, key, "_kid", *self.cols), self.distinct.select(*g, *self.cols, "pid"),
                    [*g, *self.cols]).select(*g, key, "_kid", "pid")
        )

    # -- sizes -------------------------------------------------------------

    def group_sizes(self) -> DataFrame:
        return self.points.groupBy(*self.group_cols).agg(F.count(F.lit(1)).alias("n"))

    def count(self) -> int:
        return self.points.count()

    # -- k-nearest distances -------------------------------------------------

    def knn(self, k: int, eligible: DataFrame | None = None, slack: float = 0.0) -> DataFrame:
        """Per key, the distances to its k nearest points, itself first: (groups..., key, rank, distance).

        ``eligible`` optionally restricts the search to some groups (those with at
        least k points); by default every group must hold k points. ``slack`` is the
        share by which distances may be too large.
        """
        g = self.group_cols
        if eligible is None and not slack and k in self._knn:
            return self._knn[k]
        distinct = self.distinct
        if eligible is not None and g:
            distinct = join_on(distinct, eligible.select(*g), g, "left_semi")
        result = self._per_key(knn_distances(distinct, self.cols, k, g, slack=slack))
        if eligible is None and not slack:
            self._knn[k] = result
        return result

    def _per_key(self, per_point: DataFrame) -> DataFrame:
        g = self.group_cols
        joined = join_on(self.members.select(*g, self.key, "pid"), per_point.select("pid", "rank", "distance"), ["pid"])
        return joined.select(*g, self.key, "rank", "distance")

    def k_distances(self, k: int, knn: DataFrame | None = None) -> DataFrame:
        """Per key, the distance at rank k: (groups..., key, k_distance)."""
        knn = self.knn(k) if knn is None else knn
        return knn.where(F.col("rank") == k).select(*self.group_cols, self.key, F.col("distance").alias("k_distance"))

    def curve(self, k: int, k_dist: DataFrame | None = None) -> DataFrame:
        """Sorted k-distance curve: (groups..., rank, k_distance), ranks 0..n-1 per group."""
        kd = self.k_distances(k) if k_dist is None else k_dist
        # Many points can share a distance; their keys spread them over the range partitions.
        ranked = index_by_order(kd, [F.col("k_distance").asc(), F.col(self.key).asc()], "rank", self.group_cols)
        return ranked.select(*self.group_cols, "rank", "k_distance")

    # -- clustering ----------------------------------------------------------

    def dbscan(self, eps, min_samples: int, counts: bool = False, slack: float = 0.0) -> DataFrame:
        """Label every key: (groups..., key, cluster, role), and neighbours if ``counts`` is set.

        ``eps`` is a positive float, or a DataFrame (groups..., eps) giving each
        group its own radius; groups with a null or non-positive radius are all
        noise. With ``slack``, clusters may be joined, and border points reached, over
        distances of up to ``eps * (1 + slack)``; core points stay exact.
        """
        g = self.group_cols
        if isinstance(eps, DataFrame):
            radii = eps.select(*g, F.col("eps").cast("double").alias("_r"))
            pts = join_on(self.distinct, radii, g)
            pts = pts.where(F.col("_r").isNotNull() & (F.col("_r") > 0))
        else:
            if eps is None or not float(eps) > 0:
                raise ZeroRadiusError(f"DBSCAN needs a positive radius, got eps={eps!r}; pass an explicit eps")
            pts = self.distinct.withColumn("_r", F.lit(float(eps)))
        labels = label_points(pts, self.cols, "_r", min_samples, g, slack)
        if counts:
            labels = join_on(labels, neighbour_counts(pts, self.cols, "_r", g), ["pid"], null_safe=False)
        extra = ["neighbours"] if counts else []
        joined = join_on(self.members.select(*g, self.key, "pid"), labels.select("pid", "cluster", "role", *extra),
                         ["pid"], "left", null_safe=False)
        return joined.select(
            *g,
            self.key,
            F.coalesce(F.col("cluster"), F.lit(-1)).cast("long").alias("cluster"),
            F.coalesce(F.col("role"), F.lit(NOISE)).alias("role"),
            *extra,
        )


def neighbour_counts(pts: DataFrame, cols: Sequence[str], radius: str, g: Sequence[str]) -> DataFrame:
    """(pid, neighbours): the points within the radius, itself included. Blocks of points are counted, not pairs."""
    return weights_within(pts, cols, radius, g).select("pid", F.col("held").alias("neighbours"))


def label_points(pts: DataFrame, cols: Sequence[str], radius: str, min_samples: int, g: Sequence[str], slack: float = 0.0) -> DataFrame:
    """DBSCAN labels (pid, role, cluster) of weighted distinct points (groups..., pid, w, cols..., radius)."""
    g = list(g)
    marked = materialize(core_points(pts, cols, radius, min_samples, g))
    cores = marked.where("is_core")
    rooted = materialize(cluster_cores(cores, cols, radius, g, slack))
    # A root belongs to one group, so it identifies the cluster by itself.
    roots = rooted.select("root").distinct()
    if g:
        roots = join_on(roots.withColumnRenamed("root", "pid"), marked.select("pid", *g), ["pid"], null_safe=False).withColumnRenamed("pid", "root")
    numbered = index_by_order(roots, [F.col("root").asc()], "cluster", g)
    labelled = join_on(rooted, numbered.select("root", "cluster"), ["root"], null_safe=False)
    # Border points take the smallest cluster number among the core points around them.
    others = marked.where("not is_core")
    placed, cells = labelled_cells(join_on(cores, labelled.select("pid", F.col("cluster").alias("label")), ["pid"], null_safe=False), cols, radius, g)
    border = smallest_label(boxes_around(others, cells, cols, radius, g, "label"), placed, cols, slack)
    rest = join_on(others.select("pid"), border, ["pid"], "left", null_safe=False)
    return labelled.select("pid", F.lit(CORE).alias("role"), "cluster").unionByName(rest.select(
        "pid", F.when(F.col("label").isNull(), NOISE).otherwise(BORDER).alias("role"), F.coalesce("label", F.lit(-1)).alias("cluster")))


def _require_valid(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> int:
    """Fail on a null or non-finite feature, or on a key that occurs twice, in one pass.

    Returns the number of rows whose last key column is null.
    """
    bad = None
    for c in cols:
        cond = F.col(c).isNull() | F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
        bad = cond if bad is None else bad | cond
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(bad.cast("int")).alias("_bad"))
    summary = per_key.agg(
        F.max_by(F.struct(*keys, "_n"), F.when((F.col("_n") > 1) | (F.col("_bad") == 1), F.lit(1)).otherwise(F.lit(0))).alias("_worst"),
        F.max(((F.col("_n") > 1) | (F.col("_bad") == 1)).cast("int")).alias("_any"),
        F.sum(F.when(F.col(keys[-1]).isNull(), F.col("_n")).otherwise(F.lit(0))).alias("_null_keys"),
    ).first()
    if not summary["_any"]:
        return int(summary["_null_keys"] or 0)
    row = summary["_worst"]
    key = tuple(row[k] for k in keys)
    if row["_n"] > 1:
        raise ValueError(f"duplicate point key {key!r}")
    raise ValueError(f"point {key!r} has a null or non-finite feature")
