"""Mergeable feature state: fold slices of order lines into stored per-entity totals.

The feature tables are sums, counts and distinct counts. Sums and counts merge
by addition. Distinct counts stay exact by storing the distinct pairs seen so
far ((product, order), (product, customer), (product, order) for suppliers) and
counting, per slice, only the pairs not stored before. Per-entity deltas are
stored per slice; the current table is the sum of the committed deltas, so a
merge reads only its slice and the stored state, never the line history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import exact_mean
from tessera.functions.joins import join_on
from tessera.plans import features as feat
from tessera.streaming.state import BatchLog

MONEY_SUM = T.DecimalType(38, 2)

PRODUCT_DELTA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("price_sum", MONEY_SUM),
    T.StructField("price_n", T.LongType()),
    T.StructField("qty_sum", T.LongType()),
    T.StructField("qty_n", T.LongType()),
    T.StructField("order_n", T.LongType()),
    T.StructField("customer_n", T.LongType()),
])
PRODUCT_ORDERS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("order_id", T.LongType())])
PRODUCT_CUSTOMERS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("customer_id", T.StringType())])
PRODUCT_LINES = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("line_n", T.LongType()), T.StructField("qty_sum", T.LongType())
])
ORDER_DELTA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("amount_sum", MONEY_SUM),
    T.StructField("amount_n", T.LongType()),
    T.StructField("qty_sum", T.LongType()),
    T.StructField("qty_n", T.LongType()),
])


def _new_pairs(log: BatchLog, name: str, schema: T.StructType, pairs: DataFrame, batch_id: int) -> DataFrame:
    seen = log.read(name, schema, before=batch_id)
    return join_on(pairs, seen, schema.fieldNames(), "left_anti", null_safe=False)


def merge_product_lines(log: BatchLog, batch_id: int, lines: DataFrame, headers: DataFrame) -> bool:
    """Fold one slice of lines into the product state; a committed slice is left alone."""
    if log.is_committed(batch_id):
        return False
    partials = feat.product_line_partials(lines, headers)
    orders = partials.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", "order_id").distinct()
    customers = partials.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", "customer_id").distinct()
    new_orders = _new_pairs(log, "orders", PRODUCT_ORDERS, orders, batch_id)
    new_customers = _new_pairs(log, "customers", PRODUCT_CUSTOMERS, customers, batch_id)
    log.write("orders", batch_id, new_orders)
    log.write("customers", batch_id, new_customers)
    sums = partials.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("price_sum").cast(MONEY_SUM).alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum("qty_sum").alias("qty_sum"), F.sum("qty_n").alias("qty_n"),
    )
    spark = lines.sparkSession
    stored = f"{log.root}/orders/batch={batch_id}"
    order_n = spark.read.schema(PRODUCT_ORDERS).parquet(stored).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_n"))
    stored = f"{log.root}/customers/batch={batch_id}"
    customer_n = spark.read.schema(PRODUCT_CUSTOMERS).parquet(stored).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("customer_n"))
    delta = join_on(join_on(sums, order_n, ["product_id"], "left"), customer_n, ["product_id"], "left")
    log.write("deltas", batch_id, delta.select(
        "product_id", "price_sum", "price_n", "qty_sum", "qty_n",
        F.coalesce("order_n", F.lit(0)).cast("long").alias("order_n"),
        F.coalesce("customer_n", F.lit(0)).cast("long").alias("customer_n"),
    ))
    log.commit(batch_id)
    return True


def product_features_from_state(log: BatchLog, products: DataFrame) -> DataFrame:
    """The product feature table from the committed deltas; products without lines keep their row."""
    deltas = log.read("deltas", PRODUCT_DELTA)
    totals = deltas.groupBy("product_id").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum("qty_sum").alias("qty_sum"), F.sum("qty_n").alias("qty_n"),
        F.sum("order_n").alias("order_n"), F.sum("customer_n").alias("customer_n"),
    )
    joined = join_on(products.select("product_id", "product_name"), totals, ["product_id"], "left")
    return joined.select(
        "product_id",
        "product_name",
        exact_mean(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
        F.coalesce("order_n", F.lit(0)).cast("long").alias("order_count"),
        exact_mean(F.col("qty_sum"), F.col("qty_n")).alias("avg_quantity_per_order"),
        F.coalesce("customer_n", F.lit(0)).cast("long").alias("unique_customers"),
    )


def merge_supplier_lines(log: BatchLog, batch_id: int, lines: DataFrame) -> bool:
    """Fold one slice of lines into the supplier state: per-product totals and new (product, order) pairs."""
    if log.is_committed(batch_id):
        return False
    per_product, pairs = feat.supplier_line_partials(lines)
    log.write("product_lines", batch_id, per_product.select("product_id", "line_n", "qty_sum"))
    log.write("orders", batch_id, _new_pairs(log, "orders", PRODUCT_ORDERS, pairs, batch_id))
    log.commit(batch_id)
    return True


def supplier_features_from_state(log: BatchLog, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    per_product = log.read("product_lines", PRODUCT_LINES).groupBy("product_id").agg(
        F.sum("line_n").alias("line_n"), F.sum("qty_sum").alias("qty_sum")
    )
    pairs = log.read("orders", PRODUCT_ORDERS)
    return feat.supplier_features_from_partials(suppliers, products, per_product, pairs)


def merge_country_lines(log: BatchLog, batch_id: int, lines: DataFrame) -> bool:
    """Fold one slice of lines into the per-order state of the country features."""
    if log.is_committed(batch_id):
        return False
    per_order = feat.country_order_partials(lines).select(
        "order_id", F.col("amount_sum").cast(MONEY_SUM).alias("amount_sum"), "amount_n", "qty_sum", "qty_n"
    )
    log.write("orders", batch_id, per_order)
    log.commit(batch_id)
    return True


def country_features_from_state(log: BatchLog, customers: DataFrame, headers: DataFrame) -> DataFrame:
    per_order = log.read("orders", ORDER_DELTA).groupBy("order_id").agg(
        F.sum("amount_sum").alias("amount_sum"), F.sum("amount_n").alias("amount_n"),
        F.sum("qty_sum").alias("qty_sum"), F.sum("qty_n").alias("qty_n"),
    )
    return feat.country_features_from_partials(customers, headers, per_order)
