"""Single orders: their size, the unusual ones among them, and a map of all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import utc_year
from tessera.plans import features as feat

ORDER_FEATURES = ["amount", "products"]
CHANGE_FEATURES = ["orders_change", "amount_change"]
ZOOMS = 8


def order_features(customers: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with a line: its customer's country, exact amount and number of different products.

    ``lines`` should be free of repeats and rejected lines. The country is null where the order or
    its customer isn't known.
    """
    # An order has few lines, so its products fit together in one row of the aggregation.
    sizes = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("double").alias("amount"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"))
    countries = headers.select("order_id", "customer_id").join(customers.select("customer_id", "country"), "customer_id").select("order_id", "country")
    return sizes.join(countries, "order_id", "left").select("order_id", "country", *ORDER_FEATURES)


def habit_changes(customers: DataFrame, headers: DataFrame, lines: DataFrame, before: int = 2025, after: int = 2026) -> DataFrame:
    """Per customer with an order in either year: how much orders and amount grew from one to the other."""
    amounts = feat.country_order_partials(lines).select("order_id", "amount_sum")
    year = utc_year(F.col("order_date"))
    dated = headers.where(year.isin(before, after)).select("order_id", "customer_id", F.when(year == after, 1).otherwise(-1).alias("_sign"))
    changes = dated.join(amounts, "order_id").groupBy("customer_id").agg(
        F.sum("_sign").cast("long").alias("orders_change"),
        F.sum(F.when(F.col("_sign") > 0, F.col("amount_sum")).otherwise(-F.col("amount_sum"))).cast("double").alias("amount_change"))
    return changes.join(customers.select("customer_id", "company_name"), "customer_id").select("customer_id", "company_name", *CHANGE_FEATURES)


def plot_tiles(points: DataFrame, x: str, y: str, zooms: int = ZOOMS, places: int = 2) -> DataFrame:
    """How many points each tile of a scatter holds, with outliers apart: (zoom, tile_x, tile_y, is_noise, orders).

    At zoom z both axes are cut into 2^z equal tiles between their smallest and largest value, which
    belongs to the last tile. Values count with ``places`` decimal places, so tiles are exact. The
    finest tiles are counted first; coarser ones are sums of those, however many points there are.
    """
    unit = 10**places
    whole = {c: F.round(F.col(c).cast("decimal(38,6)") * unit).cast("long") for c in (x, y)}
    ends = points.agg(*[f(v) for v in whole.values() for f in (F.min, F.max)]).first()

    def tile(value: Column, low: int | None, high: int | None) -> Column:
        if low == high:
            return F.lit(0).cast("long")
        share = F.call_function("div", (value - low) * (1 << zooms), F.lit(high - low))
        return F.least(share, F.lit((1 << zooms) - 1)).cast("long")

    finest = points.groupBy(tile(whole[x], *ends[:2]).alias("tile_x"), tile(whole[y], *ends[2:]).alias("tile_y"),
                            (F.col("cluster") == -1).alias("is_noise")).agg(F.count(F.lit(1)).alias("orders"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms))))
    coarser = [F.floor(F.col(c) / F.pow(F.lit(2), zooms - F.col("zoom"))).cast("long").alias(c) for c in ("tile_x", "tile_y")]
    return levels.groupBy("zoom", *coarser, "is_noise").agg(F.sum("orders").alias("orders"))
