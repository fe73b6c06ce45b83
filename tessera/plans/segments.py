"""Segmentation pipelines: features -> z-scores -> radius at the knee -> DBSCAN.

One pipeline serves products, suppliers and countries; the presets differ only in
their feature table, the neighbour count k (= DBSCAN's min_samples), whether
missing features are zero-filled, and what happens when the curve has no knee
(products and countries fail and ask for an explicit radius, suppliers fall back
to the mean k-distance).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.exact_sums import exact_sum, fraction, mean_of, spread_columns
from tessera.functions.joins import join_on
from tessera.operators.dbscan import PointSet
from tessera.operators.knee import knee_points
from tessera.operators.neighbors import require_points
from tessera.operators.scaling import Moments, first_sums, incomplete, standardize
from tessera.plans import features as feat
from tessera.session import materialize_with, own_stages, reuse
from tessera.sources.tables import SalesTables


class NoRadiusError(ValueError):
    """No usable radius could be chosen automatically; an explicit eps is needed."""


@dataclass(frozen=True)
class Preset:
    """How one kind of entity is segmented."""

    name: str
    key: str
    features: tuple[str, ...]
    k: int
    fill_zero: bool
    fallback: str  # 'error' or 'mean'


PRODUCTS = Preset("product", "product_id", tuple(feat.PRODUCT_FEATURES), 5, True, "error")
SUPPLIERS = Preset("supplier", "supplier_id", tuple(feat.SUPPLIER_FEATURES), 2, False, "mean")
COUNTRIES = Preset("country", "country", tuple(feat.COUNTRY_FEATURES), 3, False, "error")


def z_cols(preset: Preset) -> list[str]:
    return [f"z_{f}" for f in preset.features]


@dataclass
class Points:
    """A feature table, its standardized points and the moments used to scale them."""

    preset: Preset
    features: DataFrame
    scaled: DataFrame
    moments: Moments | None
    _set: PointSet | None = None

    @property
    def point_set(self) -> PointSet:
        if self._set is None:
            self._set = PointSet(self.scaled, self.preset.key, z_cols(self.preset))
        return self._set


def build_points(preset: Preset, features: DataFrame) -> Points:
    """Materialize the feature table and standardize it into clustering points.

    Completeness and means come from aggregates taken while the table is written.
    """
    names = list(preset.features)
    features, sums = materialize_with(features, *first_sums(names), F.count_if(incomplete(names)).alias("_incomplete"))
    scaled, moments = standardize(features, [preset.key], names, fill_zero=preset.fill_zero, sums=sums)
    return Points(preset, features, scaled, moments)


def product_points(tables: SalesTables, lines: DataFrame | None = None) -> Points:
    return build_points(PRODUCTS, feat.product_features(tables, lines))


def supplier_points(tables: SalesTables, lines: DataFrame | None = None) -> Points:
    return build_points(SUPPLIERS, feat.supplier_features(tables, lines))


def country_points(tables: SalesTables, lines: DataFrame | None = None) -> Points:
    return build_points(COUNTRIES, feat.country_features(tables, lines))


@dataclass
class Radius:
    eps: float
    method: str
    knee_index: int | None


def choose_eps(points: Points, k: int | None = None, fallback: str | None = None) -> Radius:
    """Radius at the knee of the sorted k-distance curve, or the curve mean as a fallback.

    Fails with :class:`NoRadiusError` when there is no knee and no fallback, or
    when the chosen radius is 0 (many identical points), since DBSCAN needs a
    positive radius.
    """
    preset = points.preset
    k = k or preset.k
    fallback = fallback or preset.fallback
    ps = points.point_set
    require_points(ps.count(), k, f"{preset.name} k-distance")
    curve = ps.k_distances(k)
    row = knee_points(curve).first()
    if row["knee_index"] is not None:
        radius = Radius(float(row["eps"]), "knee", int(row["knee_index"]))
    elif fallback == "mean":
        sums = curve.agg(F.count(F.lit(1)).alias("n"), *exact_sum(F.col("k_distance"), "total")).first()
        radius = Radius(float(fraction(sums, "total") / sums["n"]), "mean", None)
    else:
        raise NoRadiusError(f"{preset.name}: the k-distance curve has no knee; pass an explicit eps")
    if not radius.eps > 0:
        raise NoRadiusError(f"{preset.name}: the chosen radius is 0 ({radius.method}); pass an explicit eps")
    return radius


@dataclass
class Segmentation:
    """Result of a segmentation run: labelled features plus what produced them."""

    points: Points
    radius: Radius
    labels: DataFrame  # key, cluster, role

    @property
    def labelled(self) -> DataFrame:
        """The feature table with a ``cluster`` column (-1 = outlier)."""
        key = self.points.preset.key
        f = self.points.features
        return join_on(f, self.labels.select(key, "cluster"), [key], "left")


def segment(points: Points, eps: float | None = None, min_samples: int | None = None) -> Segmentation:
    """Cluster the points with DBSCAN at ``eps``, or at an automatically chosen radius.

    Of all the tables stored on the way, only the labels stay.
    """
    k = min_samples or points.preset.k
    if eps is not None and not float(eps) > 0:
        raise ValueError(f"eps must be positive, got {eps!r}")
    with own_stages() as keep:
        own = replace(points, _set=None)  # its point set is stored here, and goes with the other stages
        radius = choose_eps(own, k) if eps is None else Radius(float(eps), "given", None)
        labels = keep(reuse(own.point_set.dbscan(radius.eps, k)))
    return Segmentation(points, radius, labels)


def write_segmentation(seg: Segmentation, out_dir: str) -> None:
    """Store the labelled table and a one-row record of the radius used."""
    spark = seg.labels.sparkSession
    seg.labelled.write.mode("overwrite").parquet(f"{out_dir}/labelled")
    spark.createDataFrame(
        [(seg.points.preset.name, seg.radius.eps, seg.radius.method, seg.radius.knee_index)],
        "entity string, eps double, method string, knee_index bigint",
    ).write.mode("overwrite").parquet(f"{out_dir}/radius")


def grouped_segmentation(
    features: DataFrame,
    preset: Preset,
    group_cols: Sequence[str],
    k: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Segment each group on its own: scaling, knee radius (else curve mean) and DBSCAN.

    Groups with fewer than k points, or whose radius comes out 0, are all noise.
    Returns (labels: groups..., key, cluster, role; radii: groups..., eps).
    """
    k = k or preset.k
    g = list(group_cols)
    features = reuse(features)
    scaled, _ = standardize(features, [preset.key], list(preset.features), fill_zero=preset.fill_zero, group_cols=g)
    with own_stages() as keep:
        return _grouped_labels(PointSet(reuse(scaled), preset.key, z_cols(preset), g), k, keep)


def _grouped_labels(ps: PointSet, k: int, keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Labels and radii of `grouped_segmentation`, stored and kept."""
    g = ps.group_cols
    sizes = ps.group_sizes()
    eligible = reuse(sizes.where(F.col("n") >= k))
    knn = ps.knn(k, eligible=eligible)
    curve = ps.k_distances(k, knn)
    knees = knee_points(curve, g)
    sums = curve.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), *spread_columns(["k_distance"]))
    means = sums.select(*g, mean_of("_s_k_distance", "_n", "_lo_k_distance", "_hi_k_distance").alias("_mean"))
    radii = join_on(knees.select(*g, "eps"), means, g).select(*g, F.coalesce(F.col("eps"), F.col("_mean")).alias("eps"))
    all_groups = join_on(sizes.select(*g), radii, g, "left")
    radii = keep(reuse(all_groups))
    return keep(reuse(ps.dbscan(radii, k))), radii
