"""Products in unusual combinations: how much more often two products share an order than by chance.

The lift of two products is the number of orders holding both, relative to what their own
frequencies suggest. Counting the pairs of one very large order in one task would hold up the
job, so an order's products are dealt into blocks of bounded size and each pair of blocks is its
own join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reuse

BLOCK_PRODUCTS = 256


def baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct (order_id, product_id) of the lines, for products in the catalogue."""
    known = products.select("product_id").distinct()
    return lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct().join(
        known, "product_id", "left_semi")


def pair_counts(held: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Orders holding both products: (a, b, both) with a < b, for pairs that share an order."""
    sizes = held.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_products)).cast("int").alias("_blocks")).where("_blocks > 0")
    dealt = held.join(sizes, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    left = dealt.select("order_id", F.col("product_id").alias("_p"), F.col("_own").alias("_i"),
                        F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"))
    right = dealt.select("order_id", F.col("product_id").alias("_q"), F.col("_own").alias("_j"),
                         F.explode(F.sequence(F.lit(0), F.col("_own"))).alias("_i"))
    met = left.join(right, ["order_id", "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_p") < F.col("_q")))
    return met.groupBy(F.least("_p", "_q").alias("a"), F.greatest("_p", "_q").alias("b")).agg(
        F.count(F.lit(1)).alias("both"))


def companion_lift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product that shares an order with another.

    ``companions`` counts the products it shares orders with, ``avg_lift`` is their mean lift
    weighted by shared orders, and ``top_companion`` has the highest lift (the smallest id of
    equals). Shares are compared and summed as decimals, so neither ties nor sums depend on the
    order of the rows.
    """
    held = reuse(baskets(lines, products))
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    orders = held.agg(F.count_distinct("order_id").alias("_orders"))
    pairs = reuse(pair_counts(held))
    both_ways = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("_other"), "both").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("_other"), "both"))
    shares = both_ways.join(alone.select(F.col("product_id").alias("_other"), F.col("_n").alias("_m")), "_other").select(
        "product_id", "_other", "both",
        # 26 decimal places tell any two shares of up to 10^12 orders apart.
        (F.col("both").cast("decimal(12,0)") / F.col("_m").cast("decimal(25,0)")).alias("_share"),
        (F.col("both").cast("double") * F.col("both") / F.col("_m")).cast("decimal(38,18)").alias("_weighed"))
    per_product = shares.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("companions"),
        F.sum("both").alias("_met"),
        F.sum("_weighed").cast("double").alias("_weighed"),
        F.max_by(-F.col("_other"), F.struct("_share", -F.col("_other"))).alias("_top"))
    return (
        per_product.join(alone, "product_id").crossJoin(F.broadcast(orders))  # one row
        .join(products.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "companions",
                (F.col("_weighed") * F.col("_orders") / (F.col("_n").cast("double") * F.col("_met"))).alias("avg_lift"),
                (-F.col("_top")).alias("top_companion"))
    )
