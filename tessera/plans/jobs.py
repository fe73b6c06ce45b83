"""Ready-to-run jobs over a folder of sales extracts.

Each job takes a SparkSession and the folder holding the extracts, reads the
tables with their declared schemas, and returns its result as a DataFrame.
Jobs that store tables or state write under a fresh folder inside the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import utc_year
from tessera.functions.joins import join_on
from tessera.operators.knee import knee_points
from tessera.operators.dbscan import PointSet
from tessera.operators.neighbors import knn_distances, range_pairs, require_points
from tessera.operators.ranking import index_by_order
from tessera.operators.scoring import assign, load_model, save_model
from tessera.plans import analysis as an
from tessera.plans import features as feat
from tessera.plans import quality as qa
from tessera.plans import segments as seg
from tessera.plans.baskets import companion_lift
from tessera.plans.customers import CUSTOMER_FEATURES, country_names, customer_features
from tessera.plans.orders import (
    CHANGE_FEATURES,
    ORDER_FEATURES,
    habit_changes,
    order_features,
    plot_tiles,
)
from tessera.session import reuse, work_dir
from tessera.sources.tables import SalesTables, store_sales_tables

# Fixed radii and neighbour counts of the exploratory product and supplier jobs.
PRODUCT_EPS = 0.3
SUPPLIER_EPS = 0.5
COUNTRY_EPS = 1.0
# The ten radii of the product sweep: the doubles nearest 0.1, 0.2, ..., 1.0.
SWEEP_EPS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
SWEEP_K = list(range(2, 11))
BASKETS = seg.Preset("product basket", "product_id", ("avg_lift",), 5, False, "error")
CUSTOMERS = seg.Preset("customer", "customer_id", tuple(CUSTOMER_FEATURES), 3, False, "error")
HABITS = seg.Preset("customer", "customer_id", tuple(CHANGE_FEATURES), 3, False, "error")
ORDERS = seg.Preset("order", "order_id", tuple(ORDER_FEATURES), 3, False, "error")
# Lines recorded before this instant train the product model; later ones are scored.
SCORING_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)
# Slices of the incremental product-feature merge, by recorded_at.
MERGE_BOUNDS = [datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)]


def _tables(spark: SparkSession, base_dir: str) -> SalesTables:
    return SalesTables(spark, base_dir)


# -- loading -------------------------------------------------------------------


def sales_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the six extracts against their declared schemas and store each unchanged."""
    return store_sales_tables(spark, base_dir, work_dir(spark, "sales-tables"))


def sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.sales_lines(_tables(spark, base_dir))


# -- features ------------------------------------------------------------------


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.product_features(_tables(spark, base_dir))


def supplier_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.supplier_features(_tables(spark, base_dir))


def country_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.country_features(_tables(spark, base_dir))


def product_features_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.product_features_approx(_tables(spark, base_dir))


def product_features_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.product_points(_tables(spark, base_dir)).scaled


def supplier_features_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.supplier_points(_tables(spark, base_dir)).scaled


def country_features_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.country_points(_tables(spark, base_dir)).scaled


# -- quality -------------------------------------------------------------------


def order_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined order lines with one reason each, also written to a folder."""
    t = _tables(spark, base_dir)
    q_path, _ = qa.write_split(t.order_lines, t.order_headers, t.products, work_dir(spark, "order-line-quarantine"))
    return spark.read.parquet(q_path)


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of every good order line, written as a table beside its quarantine."""
    t = _tables(spark, base_dir)
    _, c_path = qa.write_split(t.order_lines, t.order_headers, t.products, work_dir(spark, "clean-order-lines"))
    return spark.read.parquet(c_path)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return qa.referential_integrity(t.order_lines, t.order_headers, t.customers, t.products, t.suppliers, t.categories)


def order_lines_by_day(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lines in one folder per recorded day below ``out_dir``; a rerun leaves the same rows."""
    t = _tables(spark, base_dir)
    return qa.store_lines_by_day(t.order_lines, out_dir or work_dir(spark, "order-lines-by-day"))


def country_name_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standard name for every stored spelling of a customer's country."""
    return country_names(_tables(spark, base_dir).customers)


# -- neighbours and curves -----------------------------------------------------


def _knn(points: seg.Points) -> DataFrame:
    ps = points.point_set
    k = points.preset.k
    require_points(ps.count(), k, f"{points.preset.name} neighbour search")
    return ps.knn(k)


def product_knn_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return _knn(seg.product_points(_tables(spark, base_dir)))


def product_knn_approx(spark: SparkSession, base_dir: str, slack: float = 0.1) -> DataFrame:
    """Distances to the five nearest products, too large by a tenth at most and never too small.

    Blocks of products are left out that could make a distance smaller by less than that.
    """
    points = seg.product_points(_tables(spark, base_dir))
    return points.point_set.knn(points.preset.k, slack=slack)


def supplier_knn_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return _knn(seg.supplier_points(_tables(spark, base_dir)))


def country_knn_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return _knn(seg.country_points(_tables(spark, base_dir)))


def _curve(points: seg.Points) -> DataFrame:
    ps = points.point_set
    k = points.preset.k
    require_points(ps.count(), k, f"{points.preset.name} k-distance")
    return ps.curve(k)


def product_k_distance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curve(seg.product_points(_tables(spark, base_dir)))


def supplier_k_distance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curve(seg.supplier_points(_tables(spark, base_dir)))


def country_k_distance_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curve(seg.country_points(_tables(spark, base_dir)))


def product_knee(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = reuse(_curve(seg.product_points(_tables(spark, base_dir))))
    return knee_points(curve).select("knee_index", "eps")


def _eps_row(spark: SparkSession, points: seg.Points) -> DataFrame:
    r = seg.choose_eps(points)
    return spark.createDataFrame([(r.eps, r.method)], "eps double, method string")


def product_eps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _eps_row(spark, seg.product_points(_tables(spark, base_dir)))


def supplier_eps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _eps_row(spark, seg.supplier_points(_tables(spark, base_dir)))


def country_eps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _eps_row(spark, seg.country_points(_tables(spark, base_dir)))


def most_isolated_products(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The products with the largest fifth-neighbour distance, a top-k report."""
    points = seg.product_points(_tables(spark, base_dir))
    kd = points.point_set.k_distances(points.preset.k, _knn(points))
    named = join_on(kd, points.features.select("product_id", "product_name"), ["product_id"])
    top_rows = named.orderBy(F.col("k_distance").desc(), F.col("product_id").asc()).limit(top)
    ranked = index_by_order(top_rows, [F.col("k_distance").desc(), F.col("product_id").asc()], "_pos", num_partitions=1)
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("isolation_rank"), "product_id", "product_name", "k_distance"
    )


def product_eps_from_sample(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Radius from the knee of the k-distance curve of a random sample of products.

    The sampled points' k-distances are exact (searched against all points); only
    the curve is thinned. One row: eps, method, sample_size, fraction.
    """
    points = seg.product_points(_tables(spark, base_dir))
    ps = points.point_set
    k = points.preset.k
    # Chosen by key, so that the sample doesn't depend on how the rows are partitioned.
    chosen = F.pmod(F.xxhash64(F.lit(seed), "product_id"), F.lit(1 << 20)) < F.lit(fraction * (1 << 20))
    sample = ps.points.where(chosen).select("_kid")
    probes = join_on(ps.members, sample, ["_kid"], "left_semi").select("pid").distinct()
    probes = join_on(ps.distinct, probes, ["pid"], "left_semi")
    per_point = knn_distances(ps.distinct, ps.cols, k, probes=reuse(probes))
    sampled_keys = join_on(ps.members, sample, ["_kid"], "left_semi")
    kd = join_on(sampled_keys.select("pid", "_kid"), per_point.where(F.col("rank") == k), ["pid"]).select(
        F.col("distance").alias("k_distance")
    )
    curve = reuse(kd)
    knee = knee_points(curve)
    mean = curve.agg(F.avg("k_distance").alias("_mean"), F.count(F.lit(1)).alias("sample_size"))
    out = join_on(knee, mean, [])
    return out.select(
        F.coalesce(F.col("eps"), F.col("_mean")).alias("eps"),
        F.when(F.col("eps").isNotNull(), F.lit("sample_knee")).otherwise(F.lit("sample_mean")).alias("method"),
        F.col("sample_size").cast("long"),
        F.lit(float(fraction)).alias("fraction"),
    )


# -- clustering at fixed radii ---------------------------------------------------


def product_eps_neighbors(spark: SparkSession, base_dir: str, eps: float = PRODUCT_EPS) -> DataFrame:
    """Every unordered pair of products within eps, identical points included."""
    ps = seg.product_points(_tables(spark, base_dir)).point_set
    return range_pairs(ps.points.withColumn("_r", F.lit(float(eps))), "product_id", ps.cols, "_r")


def product_dbscan_roles(spark: SparkSession, base_dir: str, eps: float = PRODUCT_EPS) -> DataFrame:
    labels = seg.product_points(_tables(spark, base_dir)).point_set.dbscan(eps, seg.PRODUCTS.k, counts=True)
    return labels.select("product_id", "neighbours", "role")


def product_dbscan(spark: SparkSession, base_dir: str, eps: float = PRODUCT_EPS) -> DataFrame:
    labels = seg.product_points(_tables(spark, base_dir)).point_set.dbscan(eps, seg.PRODUCTS.k)
    return labels.select("product_id", "cluster", "role")


def product_dbscan_approx(spark: SparkSession, base_dir: str, eps: float = PRODUCT_EPS, rho: float = 0.001) -> DataFrame:
    """Density clustering for a quick look: clusters less than ``rho`` beyond eps apart may merge.

    Core points are exact. Each cluster at eps lies within one cluster here, and each of these within
    one cluster at ``eps * (1 + rho)``. So two dense regions that almost touch need no search for the
    closest pair of their points.
    """
    labels = seg.product_points(_tables(spark, base_dir)).point_set.dbscan(eps, seg.PRODUCTS.k, slack=rho)
    return labels.select("product_id", "cluster")


def supplier_dbscan(spark: SparkSession, base_dir: str, eps: float = SUPPLIER_EPS) -> DataFrame:
    if not float(eps) > 0:
        raise ValueError(f"eps must be positive, got {eps!r}")
    labels = seg.supplier_points(_tables(spark, base_dir)).point_set.dbscan(eps, seg.SUPPLIERS.k)
    return labels.select("supplier_id", "cluster", "role")


def country_dbscan(spark: SparkSession, base_dir: str, eps: float = COUNTRY_EPS) -> DataFrame:
    labels = seg.country_points(_tables(spark, base_dir)).point_set.dbscan(eps, seg.COUNTRIES.k)
    return labels.select("country", "cluster", "role")


# -- whole segmentation jobs -------------------------------------------------------


def _run_segments(points: seg.Points, name: str, eps: float | None = None) -> seg.Segmentation:
    result = seg.segment(points, eps=eps)
    seg.write_segmentation(result, work_dir(points.features.sparkSession, name))
    return result


def product_segmentation(spark: SparkSession, base_dir: str) -> seg.Segmentation:
    return _run_segments(seg.product_points(_tables(spark, base_dir)), "product-segments")


def supplier_segmentation(spark: SparkSession, base_dir: str, eps: float | None = None) -> seg.Segmentation:
    return _run_segments(seg.supplier_points(_tables(spark, base_dir)), "supplier-segments", eps)


def country_segmentation(spark: SparkSession, base_dir: str) -> seg.Segmentation:
    return _run_segments(seg.country_points(_tables(spark, base_dir)), "country-segments")


def product_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_segmentation(spark, base_dir).labelled


def supplier_segments(spark: SparkSession, base_dir: str, eps: float | None = None) -> DataFrame:
    return supplier_segmentation(spark, base_dir, eps).labelled.orderBy("supplier_id")


def country_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_segmentation(spark, base_dir).labelled


# -- descriptions of the segmentations ---------------------------------------------


def product_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = product_segments(spark, base_dir)
    out = an.cluster_profile(labelled, feat.PRODUCT_FEATURES, "product_count", size_of="product_name")
    return out.select("cluster", "product_count", *feat.PRODUCT_FEATURES)


def supplier_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = supplier_segments(spark, base_dir)
    return an.cluster_profile(labelled, feat.SUPPLIER_FEATURES, "supplier_count")


def supplier_cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = supplier_segments(spark, base_dir)
    return an.cluster_stats(labelled, feat.SUPPLIER_FEATURES, ["product_count", "total_sales", "customer_count"])


def product_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_summary(product_segments(spark, base_dir))


def supplier_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_summary(supplier_segments(spark, base_dir))


def country_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_summary(country_segments(spark, base_dir))


def product_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.outliers(product_segments(spark, base_dir), ["product_id", "product_name", "avg_price", "order_count"])


def supplier_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.outliers(supplier_segments(spark, base_dir), ["supplier_id", "company_name", *feat.SUPPLIER_FEATURES])


def country_cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_members(country_segments(spark, base_dir), "country", "country_count", "countries")


def supplier_cluster_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_shares(supplier_segments(spark, base_dir), "suppliers")


def product_cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    result = product_segmentation(spark, base_dir)
    scaled = result.points.scaled.select(
        "product_id", F.col("z_avg_price").alias("x"), F.col("z_order_count").alias("y")
    )
    joined = join_on(scaled, result.labels.select("product_id", "cluster"), ["product_id"])
    return an.cluster_points(joined, "product_id", ["x", "y"])


def supplier_cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_points(
        supplier_segments(spark, base_dir), "supplier_id", ["total_sales", "avg_price", "product_count", "customer_count"]
    )


def country_cluster_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cluster_points(country_segments(spark, base_dir), "country", feat.COUNTRY_FEATURES)


def supplier_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    result = supplier_segmentation(spark, base_dir)
    return an.segment_report(
        result.labelled, "supplier_id", "company_name", feat.SUPPLIER_FEATURES, result.radius.eps, result.radius.method
    )


# -- sweeps and per-group segmentations ---------------------------------------------


def product_eps_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, core, border and noise counts of product DBSCAN at ten radii, in one job."""
    points = seg.product_points(_tables(spark, base_dir))
    radii = F.array(*[F.lit(e) for e in SWEEP_EPS])
    stacked = points.scaled.select(F.explode(radii).alias("eps"), "*")
    ps = PointSet(stacked, "product_id", seg.z_cols(seg.PRODUCTS), ["eps"])
    eps_table = spark.createDataFrame([(e,) for e in SWEEP_EPS], "eps double")
    labels = ps.dbscan(eps_table, seg.PRODUCTS.k)
    c, r = F.col("cluster"), F.col("role")
    return labels.groupBy("eps").agg(
        F.count_distinct(F.when(c != -1, c)).alias("clusters"),
        F.count_if(r == "core").alias("core"),
        F.count_if(r == "border").alias("border"),
        F.count_if(r == "noise").alias("noise"),
    )


def product_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knee radius and mean k-distance of the product curve for k = 2..10, from one search."""
    points = seg.product_points(_tables(spark, base_dir))
    ps = points.point_set
    kmax = max(SWEEP_K)
    require_points(ps.count(), kmax, "product k sweep")
    knn = reuse(ps.knn(kmax))
    kd = knn.where(F.col("rank") >= min(SWEEP_K)).select(
        F.col("rank").alias("k"), "product_id", F.col("distance").alias("k_distance")
    )
    curve = reuse(kd)
    knees = knee_points(curve, ["k"])
    means = curve.groupBy("k").agg(F.avg("k_distance").alias("mean_k_distance"))
    return join_on(knees, means, ["k"]).select(
        F.col("k").cast("int").alias("k"), "knee_index", "eps", "mean_k_distance"
    )


def product_segments_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category segmented on its own scaling, radius and DBSCAN."""
    t = _tables(spark, base_dir)
    features = join_on(feat.product_features(t), t.products.select("product_id", "category_id"), ["product_id"])
    labels, radii = seg.grouped_segmentation(features, seg.PRODUCTS, ["category_id"])
    out = join_on(labels.select("category_id", "product_id", "cluster"), radii, ["category_id"], "left")
    return out.select("category_id", "product_id", "eps", "cluster")


def _country_features_by_year(t: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    lines = t.order_lines if lines is None else lines
    headers = t.order_headers.where(F.col("order_date").isNotNull()).withColumn(
        "order_year", utc_year(F.col("order_date"))
    )
    per_order = feat.country_order_partials(lines)
    return feat.country_features_from_partials(t.customers, headers, per_order, extra_keys=["order_year"])


def country_segments_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    features = _country_features_by_year(t)
    labels, radii = seg.grouped_segmentation(features, seg.COUNTRIES, ["order_year"])
    out = join_on(join_on(features, labels.select("order_year", "country", "cluster"), ["order_year", "country"]),
                  radii, ["order_year"], "left")
    return out.select(
        F.col("order_year").cast("int").alias("order_year"), "country", *feat.COUNTRY_FEATURES, "eps", "cluster"
    )


def supplier_dbscan_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suppliers segmented within each product category, by their products and sales in it."""
    t = _tables(spark, base_dir)
    per_product, pairs = feat.supplier_line_partials(t.order_lines)
    features = reuse(feat.supplier_features_from_partials(t.suppliers, t.products, per_product, pairs, ["category_id"]))
    labels, radii = seg.grouped_segmentation(features, seg.SUPPLIERS, ["category_id"])
    keys = ["category_id", "supplier_id"]
    out = join_on(join_on(features, labels.select(*keys, "cluster"), keys), radii, ["category_id"], "left")
    return out.select(*keys, "company_name", *feat.SUPPLIER_FEATURES, "eps", "cluster")


# -- combinations, customers and a review of all outliers ------------------------------


def product_basket_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought in unusual combinations, each with its most unusual companion."""
    t = _tables(spark, base_dir)
    points = seg.build_points(BASKETS, companion_lift(t.order_lines, t.products))
    return _run_segments(points, "product-baskets").labelled.select(
        "product_id", "product_name", "companions", "avg_lift", "top_companion", "cluster")


def _clean_lines(t: SalesTables, out_dir: str) -> DataFrame:
    _, path = qa.write_split(t.order_lines, t.order_headers, t.products, out_dir)
    return t.spark.read.parquet(path)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers segmented by how recently, how often and for how much they order."""
    t = _tables(spark, base_dir)
    lines = _clean_lines(t, work_dir(spark, "customer-lines"))
    points = seg.build_points(CUSTOMERS, customer_features(t.customers, t.order_headers, lines))
    return _run_segments(points, "customer-segments").labelled


def order_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders clustered by amount and number of products; -1 marks unusual ones."""
    t = _tables(spark, base_dir)
    lines = _clean_lines(t, work_dir(spark, "order-lines"))
    points = seg.build_points(ORDERS, order_features(t.customers, t.order_headers, lines))
    return _run_segments(points, "order-segments").labelled


def order_plot_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """A scatter of all orders as counts per tile, at nine zoom levels."""
    return plot_tiles(reuse(order_segments(spark, base_dir)), "amount", "products")


def customer_habit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose orders changed unusually, in number or amount, from 2025 to 2026."""
    t = _tables(spark, base_dir)
    lines = _clean_lines(t, work_dir(spark, "habit-lines"))
    points = seg.build_points(HABITS, habit_changes(t.customers, t.order_headers, lines))
    return _run_segments(points, "customer-habits").labelled


def sales_outlier_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unusual product, supplier and country on clean lines, with the feature that sets it apart most."""
    t = _tables(spark, base_dir)
    lines = _clean_lines(t, work_dir(spark, "review-lines"))
    found = None
    for build in (seg.product_points, seg.supplier_points, seg.country_points):
        points = build(t, lines)
        preset = points.preset
        labels = _run_segments(points, f"review-{preset.name}").labels
        causes = an.outlier_causes(preset.name, preset.key, preset.features, points.features, points.scaled, labels)
        found = causes if found is None else found.unionByName(causes)
    return found


# -- stored models -------------------------------------------------------------------


def _save_segmentation_model(result: seg.Segmentation, path: str) -> None:
    preset = result.points.preset
    cores = join_on(
        result.points.scaled, result.labels.where(F.col("role") == "core").select(preset.key, "cluster"), [preset.key]
    )
    save_model(path, result.points.moments, result.radius.eps, preset.k, cores)


def country_year_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly country behaviour assigned to the all-years segments through the stored model."""
    t = _tables(spark, base_dir)
    result = seg.segment(seg.country_points(t))
    path = work_dir(spark, "country-model")
    _save_segmentation_model(result, path)
    model = load_model(spark, path)
    yearly = reuse(_country_features_by_year(t))
    scored = assign(model, yearly, ["order_year", "country"])
    out = join_on(yearly, scored, ["order_year", "country"])
    return out.select(F.col("order_year").cast("int").alias("order_year"), "country", *feat.COUNTRY_FEATURES, "cluster")


def product_segment_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products scored on recent lines against segments learned from earlier lines."""
    t = _tables(spark, base_dir)
    cutoff = F.lit(SCORING_CUTOFF)
    before = t.order_lines.where(F.col("recorded_at") < cutoff)
    since = t.order_lines.where(F.col("recorded_at") >= cutoff)
    result = seg.segment(seg.product_points(t, before))
    path = work_dir(spark, "product-model")
    _save_segmentation_model(result, path)
    model = load_model(spark, path)
    recent = feat.product_features(t, since)
    filled = recent.select("product_id", *[
        F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feat.PRODUCT_FEATURES
    ])
    return assign(model, filled, ["product_id"])



# Reference SQL (DuckDB dialect) of the fixed-radius product neighbour graph and
# roles, by comparing every pair of standardized products.
_PAIR_DISTANCE_SQL = (
    "sqrt((a.z_avg_price - b.z_avg_price) * (a.z_avg_price - b.z_avg_price)"
    " + (a.z_order_count - b.z_order_count) * (a.z_order_count - b.z_order_count)"
    " + (a.z_avg_quantity_per_order - b.z_avg_quantity_per_order)"
    " * (a.z_avg_quantity_per_order - b.z_avg_quantity_per_order)"
    " + (a.z_unique_customers - b.z_unique_customers) * (a.z_unique_customers - b.z_unique_customers))"
)

PRODUCT_EPS_NEIGHBORS_SQL = f"""
WITH s AS ({feat.PRODUCT_FEATURES_SCALED_SQL})
SELECT a.product_id AS src, b.product_id AS dst, {_PAIR_DISTANCE_SQL} AS distance
FROM s a JOIN s b ON a.product_id < b.product_id
WHERE {_PAIR_DISTANCE_SQL} <= {PRODUCT_EPS}
"""

PRODUCT_DBSCAN_ROLES_SQL = f"""
WITH s AS ({feat.PRODUCT_FEATURES_SCALED_SQL}),
d AS (SELECT a.product_id AS p, b.product_id AS q, {_PAIR_DISTANCE_SQL} AS dist FROM s a, s b),
n AS (SELECT p, COUNT(*) FILTER (WHERE dist <= {PRODUCT_EPS}) AS neighbours FROM d GROUP BY p),
core AS (SELECT p FROM n WHERE neighbours >= {seg.PRODUCTS.k}),
near_core AS (SELECT DISTINCT d.p FROM d JOIN core ON d.q = core.p WHERE d.dist <= {PRODUCT_EPS})
SELECT n.p AS product_id, n.neighbours,
       CASE WHEN n.neighbours >= {seg.PRODUCTS.k} THEN 'core'
            WHEN n.p IN (SELECT p FROM near_core) THEN 'border' ELSE 'noise' END AS role
FROM n
"""
