"""Customer behaviour, and one standard name for every spelling of a country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date
from tessera.plans import features as feat

CUSTOMER_FEATURES = ["days_since_order", "order_count", "total_amount"]


def customer_features(customers: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer with a dated order: days since the latest one, orders and exact amount.

    Days are counted to the latest order of any customer. ``lines`` should be free of repeats
    and rejected lines; orders without lines don't count.
    """
    amounts = feat.country_order_partials(lines).select("order_id", "amount_sum")
    dated = headers.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    per_customer = dated.join(amounts, "order_id").groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("order_count"),
        F.sum("amount_sum").cast("double").alias("total_amount"))
    known = per_customer.join(customers.select("customer_id", "company_name"), "customer_id")
    latest = known.agg(F.max("_last").alias("_latest"))
    return known.crossJoin(F.broadcast(latest)).select(  # one row
        "customer_id", "company_name",
        F.datediff(utc_date(F.col("_latest")), utc_date(F.col("_last"))).cast("long").alias("days_since_order"),
        "order_count", "total_amount")


def country_names(customers: DataFrame) -> DataFrame:
    """Every stored country text with the standard name of its country, and its customers.

    Texts name one country if they differ only in case and outer white space. Its most frequent
    trimmed spelling is the standard name (the first of equals); blank texts have none.
    """
    counted = customers.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    trimmed = F.regexp_replace("country", r"(?U)^\s+|\s+$", "")
    spelled = counted.withColumn("_trimmed", trimmed).withColumn("_folded", F.lower("_trimmed"))
    spellings = spelled.groupBy("_folded", "_trimmed").agg(F.sum("customers").alias("_n"))
    standard = spellings.groupBy("_folded").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_trimmed").alias("name")))["name"].alias("standard_country"))
    return spelled.join(standard, "_folded").select(
        "country", F.when(F.col("standard_country") != "", F.col("standard_country")).alias("standard_country"), "customers")
