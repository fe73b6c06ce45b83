"""Per-entity feature tables: one row per product, supplier or customer country.

Plans are written so the large table (order lines) is reduced before it meets the
others, and so a hot key cannot pin a whole aggregation to one task:

* distinct counts run as two-level aggregations keyed by (entity, value), which
  Spark spreads by both columns before the per-entity merge;
* sums and counts are partially aggregated on the map side;
* dimension joins (products, suppliers) are left to Spark's size-checked join
  selection: they are broadcast only when their measured size is under the
  threshold, and sort-merge joined with skew splitting otherwise.

Means of money are exact: the decimal sum is divided by the count, then shown as
a double.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import exact_mean
from tessera.functions.joins import join_on
from tessera.sources.tables import SalesTables

PRODUCT_FEATURES = ["avg_price", "order_count", "avg_quantity_per_order", "unique_customers"]
SUPPLIER_FEATURES = ["product_count", "total_sales", "avg_price", "customer_count"]
COUNTRY_FEATURES = ["total_orders", "avg_order_amount", "avg_products_per_order"]
LINES_PER_TASK = 1 << 18


def sales_lines(tables: SalesTables) -> DataFrame:
    """Every stored order line with its order, customer, country, product and supplier.

    Left joins keep each line (copies included); an unmatched or null reference
    leaves the attached columns null. Customer ids match exactly as stored.
    """
    lines = tables.order_lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")
    headers = tables.order_headers.select("order_id", "customer_id", "order_date")
    customers = tables.customers.select("customer_id", "country")
    products = tables.products.select(
        "product_id", "supplier_id", F.col("unit_price").alias("list_price")
    )
    return enrich_lines(lines, headers, customers, products)


def enrich_lines(lines: DataFrame, headers: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Attach header, customer and product columns to ``lines`` with left joins."""
    joined = (
        lines.join(headers, "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(products, "product_id", "left")
    )
    return joined.select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "customer_id",
        "order_date",
        "country",
        "supplier_id",
        "list_price",
    )


def dealt_by_order(lines: DataFrame) -> DataFrame:
    """Lines partitioned by order, in parts of limited size, so that a task's memory doesn't grow with them.

    Spark chooses parts by their compressed bytes, which say little about the groups that a task will hold.
    """
    spark = lines.sparkSession
    parts = math.ceil(lines.count() / LINES_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return lines
    # With fewer parts than another table of a join has, Spark would shuffle the lines again.
    return lines.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "order_id")


def product_line_partials(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Mergeable per-(product, order) partials of the product features.

    One row per distinct (product_id, order_id) with the customer of that order,
    the exact sums and counts of price and quantity over its lines. The join on
    order_id partitions by order, and the grouping that follows reuses that
    partitioning, so the lines are shuffled once.
    """
    joined = lines.select("product_id", "order_id", "unit_price", "quantity").join(
        headers.select("order_id", "customer_id"), "order_id", "left"
    )
    return joined.groupBy("order_id", "product_id", "customer_id").agg(
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
        F.sum("quantity").alias("qty_sum"),
        F.count("quantity").alias("qty_n"),
    )


def product_features_from_partials(products: DataFrame, partials: DataFrame) -> DataFrame:
    """Product features from per-(product, order) partials; unsold products keep their row."""
    per_product = partials.groupBy("product_id").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("qty_sum").alias("qty_sum"),
        F.sum("qty_n").alias("qty_n"),
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    joined = products.select("product_id", "product_name").join(per_product, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        exact_mean(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        exact_mean(F.col("qty_sum"), F.col("qty_n")).alias("avg_quantity_per_order"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
    )


def product_features(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Per product: mean line price, distinct orders, mean line quantity, distinct customers.

    ``lines`` defaults to all stored order lines; pass a slice to compute the
    features of part of the history.
    """
    lines = tables.order_lines if lines is None else lines
    needed = lines.select("product_id", "order_id", "unit_price", "quantity")
    partials = product_line_partials(dealt_by_order(needed), tables.order_headers)
    return product_features_from_partials(tables.products, partials)


def product_features_approx(tables: SalesTables, precision: int = 14) -> DataFrame:
    """Product features with HyperLogLog distinct counts, for very large histories.

    Means stay exact. The sketches have ``2**precision`` registers, so by default the
    distinct counts are off by less than one percent as a rule, and an empty set still
    counts 0. A sketch of few values is a short list of them, and a task holds a limited
    number of sketches, however many products there are.
    """
    lines = tables.order_lines.select("product_id", "order_id", "unit_price", "quantity")
    joined = dealt_by_order(lines).join(tables.order_headers.select("order_id", "customer_id"), "order_id", "left")
    per_product = joined.groupBy("product_id").agg(
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
        F.sum("quantity").alias("qty_sum"),
        F.count("quantity").alias("qty_n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", precision)).alias("order_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("unique_customers"),
    )
    joined = tables.products.select("product_id", "product_name").join(per_product, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        exact_mean(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        exact_mean(F.col("qty_sum"), F.col("qty_n")).alias("avg_quantity_per_order"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
    )


def supplier_line_partials(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-product line totals and distinct (product, order) pairs of the supplier features."""
    lp = lines.select("product_id", "order_id", "quantity").where(F.col("product_id").isNotNull())
    per_product = lp.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_n"), F.sum("quantity").alias("qty_sum")
    )
    pairs = lp.where(F.col("order_id").isNotNull()).select("product_id", "order_id").distinct()
    return per_product, pairs


def supplier_features_from_partials(
    suppliers: DataFrame, products: DataFrame, per_product: DataFrame, pairs: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Supplier features from per-product totals and distinct (product, order) pairs.

    A product weighs in the mean list price once per stored line, or once when it
    has none, exactly as if every line were joined to its product. Suppliers with
    no products or sales keep their row with zeros. With ``extra_keys``, columns of the
    products, there is one row per supplier and each of their values among its products.
    """
    extra = list(extra_keys)
    owned = products.select("product_id", "supplier_id", "unit_price", *extra).where(
        F.col("supplier_id").isNotNull()
    )
    weighted = owned.join(per_product, "product_id", "left").select(
        "supplier_id",
        "product_id",
        F.col("qty_sum"),
        F.when(F.col("unit_price").isNotNull(), F.greatest(F.coalesce("line_n", F.lit(0)), F.lit(1))).alias("w"),
        F.col("unit_price"),
        *extra,
    )
    per_supplier = weighted.groupBy("supplier_id", *extra).agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum("qty_sum").alias("total_sales"),
        F.sum(F.col("unit_price") * F.col("w")).alias("price_wsum"),
        F.sum("w").alias("price_w"),
    )
    orders = (
        pairs.join(owned.select("product_id", "supplier_id", *extra), "product_id")
        .groupBy("supplier_id", *extra)
        .agg(F.count_distinct("order_id").alias("customer_count"))
    )
    totals = join_on(per_supplier, orders, ["supplier_id", *extra], "left", null_safe=bool(extra))
    joined = suppliers.select("supplier_id", "company_name").join(totals, "supplier_id", "inner" if extra else "left")
    return joined.select(
        *extra,
        "supplier_id",
        "company_name",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
        F.coalesce(exact_mean(F.col("price_wsum"), F.col("price_w")), F.lit(0.0)).alias("avg_price"),
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
    )


def supplier_features(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Per supplier: distinct products, units sold, line-weighted mean list price, distinct orders.

    customer_count counts distinct orders, not customers, and total_sales counts
    units; both follow the long-standing definition of this segmentation.
    """
    lines = tables.order_lines if lines is None else lines
    per_product, pairs = supplier_line_partials(lines)
    return supplier_features_from_partials(tables.suppliers, tables.products, per_product, pairs)


def country_order_partials(lines: DataFrame) -> DataFrame:
    """Per-order partials of the country features: line amounts and quantities, summed exactly."""
    amount = F.col("unit_price") * F.col("quantity")
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(amount).alias("amount_sum"),
            F.count(amount).alias("amount_n"),
            F.sum("quantity").alias("qty_sum"),
            F.count("quantity").alias("qty_n"),
        )
    )


def country_features_from_partials(
    customers: DataFrame, headers: DataFrame, per_order: DataFrame, extra_keys: list[str] | None = None
) -> DataFrame:
    """Country features from per-order partials; countries group exactly as stored, null included."""
    extra_keys = extra_keys or []
    orders = per_order.join(headers.select("order_id", "customer_id", *[
        k for k in extra_keys if k in headers.columns
    ]), "order_id").join(customers.select("customer_id", "country"), "customer_id")
    grouped = orders.groupBy(*extra_keys, "country").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"),
        F.sum("qty_sum").alias("qty_sum"),
        F.sum("qty_n").alias("qty_n"),
    )
    return grouped.select(
        *extra_keys,
        "country",
        F.col("total_orders").cast("long").alias("total_orders"),
        exact_mean(F.col("amount_sum"), F.col("amount_n")).alias("avg_order_amount"),
        exact_mean(F.col("qty_sum"), F.col("qty_n")).alias("avg_products_per_order"),
    )


def country_features(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Per customer country: distinct orders, mean line amount, mean line quantity.

    Only orders with lines count; means are per line, not per order, and the
    discount is ignored, as in the original segmentation.
    """
    lines = tables.order_lines if lines is None else lines
    per_order = country_order_partials(lines)
    return country_features_from_partials(tables.customers, tables.order_headers, per_order)


# Reference SQL (DuckDB dialect), used by the tests to check the plans above. Each
# aggregates the lines per entity first and then attaches the result to the entities.
PRODUCT_FEATURES_SQL = """
WITH sold AS (
  SELECT product_id, avg(unit_price) AS price, count(DISTINCT order_id) AS orders, avg(quantity) AS quantity
  FROM order_lines GROUP BY ALL
), buyers AS (
  SELECT product_id, count(*) AS n
  FROM (SELECT DISTINCT product_id, customer_id FROM order_lines JOIN order_headers USING (order_id))
  WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, product_name, price AS avg_price, coalesce(orders, 0) AS order_count,
       quantity AS avg_quantity_per_order, coalesce(n, 0) AS unique_customers
FROM products LEFT JOIN sold USING (product_id) LEFT JOIN buyers USING (product_id)
"""

SUPPLIER_FEATURES_SQL = """
WITH sold AS (
  SELECT product_id, count(*) AS lines, sum(quantity) AS units FROM order_lines GROUP BY ALL
), owned AS (
  -- An unsold product weighs as much as one line.
  SELECT supplier_id, count(*) AS products, sum(units) AS units,
         CAST(sum(unit_price * coalesce(lines, 1)) AS DOUBLE)
           / sum(coalesce(lines, 1)) FILTER (unit_price IS NOT NULL) AS price
  FROM products LEFT JOIN sold USING (product_id) GROUP BY ALL
), ordered AS (
  SELECT supplier_id, count(DISTINCT order_id) AS orders
  FROM order_lines JOIN products USING (product_id) GROUP BY ALL
)
SELECT supplier_id, company_name, coalesce(products, 0) AS product_count,
       CAST(coalesce(units, 0) AS BIGINT) AS total_sales, coalesce(price, 0.0) AS avg_price,
       coalesce(orders, 0) AS customer_count
FROM suppliers LEFT JOIN owned USING (supplier_id) LEFT JOIN ordered USING (supplier_id)
"""

COUNTRY_FEATURES_SQL = """
WITH per_order AS (
  SELECT order_id, sum(unit_price * quantity) AS amount, count(unit_price * quantity) AS priced,
         sum(quantity) AS units, count(quantity) AS counted
  FROM order_lines GROUP BY ALL
)
SELECT country, count(*) AS total_orders,
       CAST(sum(amount) AS DOUBLE) / nullif(sum(priced), 0) AS avg_order_amount,
       CAST(sum(units) AS DOUBLE) / nullif(sum(counted), 0) AS avg_products_per_order
FROM per_order JOIN order_headers USING (order_id) JOIN customers USING (customer_id) GROUP BY ALL
"""

SALES_LINES_SQL = """
SELECT ol.line_id, ol.order_id, ol.product_id, ol.quantity, ol.unit_price,
       oh.customer_id, oh.order_date, c.country, p.supplier_id, p.unit_price AS list_price
FROM order_lines ol
LEFT JOIN order_headers oh ON ol.order_id = oh.order_id
LEFT JOIN customers c ON oh.customer_id = c.customer_id
LEFT JOIN products p ON ol.product_id = p.product_id
"""

PRODUCT_FEATURES_SCALED_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL}),
filled AS (
  SELECT product_id,
         COALESCE(avg_price, 0.0) AS a, CAST(order_count AS DOUBLE) AS b,
         COALESCE(avg_quantity_per_order, 0.0) AS c, CAST(unique_customers AS DOUBLE) AS d
  FROM f
)
SELECT product_id,
  CASE WHEN stddev_pop(a) OVER () > 0 THEN (a - avg(a) OVER ()) / stddev_pop(a) OVER () ELSE 0.0 END AS z_avg_price,
  CASE WHEN stddev_pop(b) OVER () > 0 THEN (b - avg(b) OVER ()) / stddev_pop(b) OVER () ELSE 0.0 END AS z_order_count,
  CASE WHEN stddev_pop(c) OVER () > 0 THEN (c - avg(c) OVER ()) / stddev_pop(c) OVER () ELSE 0.0 END
      AS z_avg_quantity_per_order,
  CASE WHEN stddev_pop(d) OVER () > 0 THEN (d - avg(d) OVER ()) / stddev_pop(d) OVER () ELSE 0.0 END
      AS z_unique_customers
FROM filled
"""

PRODUCT_KNN_DISTANCES_SQL = f"""
WITH s AS ({PRODUCT_FEATURES_SCALED_SQL}),
d AS (
  SELECT a.product_id,
         sqrt((a.z_avg_price - b.z_avg_price) * (a.z_avg_price - b.z_avg_price)
            + (a.z_order_count - b.z_order_count) * (a.z_order_count - b.z_order_count)
            + (a.z_avg_quantity_per_order - b.z_avg_quantity_per_order)
              * (a.z_avg_quantity_per_order - b.z_avg_quantity_per_order)
            + (a.z_unique_customers - b.z_unique_customers) * (a.z_unique_customers - b.z_unique_customers))
           AS distance
  FROM s a, s b
),
r AS (SELECT product_id, distance, row_number() OVER (PARTITION BY product_id ORDER BY distance) AS rank FROM d)
SELECT product_id, CAST(rank AS INTEGER) AS rank, distance FROM r WHERE rank <= 5
"""

PRODUCT_K_DISTANCE_CURVE_SQL = f"""
WITH k AS ({PRODUCT_KNN_DISTANCES_SQL})
SELECT CAST(row_number() OVER (ORDER BY distance) - 1 AS BIGINT) AS rank, distance AS k_distance
FROM k WHERE rank = 5
"""
