"""Declared schemas of the six sales extracts.

Column names and types are part of the expected input format: a file that
differs is rejected before any job reads it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SUPPLIERS = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("homepage", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("quantity_per_unit", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("units_in_stock", T.IntegerType()),
        T.StructField("discontinued", T.BooleanType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("required_date", T.TimestampType()),
        T.StructField("shipped_date", T.TimestampType()),
        T.StructField("freight", MONEY),
        T.StructField("ship_country", T.StringType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SALES_SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}
