"""Copy the sales tables out of a relational database, reading each in parallel key ranges.

Connection details are parameters and are never stored. Each table is read with
Spark's partitioned JDBC reader: the key range [min, max] is split into strides,
one query per stride. Spark's first and last strides are open-ended, and rows
whose split key is null are read by a separate query, so no row is lost or read
twice. String-keyed tables (customers) are read in disjoint ranges of the key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import SALES_SCHEMAS
from tessera.sources.tables import check_schema

# Split column of each table; customers split on ranges of their text key.
SPLIT_KEYS = {
    "categories": "category_id",
    "suppliers": "supplier_id",
    "products": "product_id",
    "customers": None,
    "order_headers": "order_id",
    "order_lines": "line_id",
}


def _reader(spark: SparkSession, url: str, properties: dict[str, str]):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader


def read_table_in_ranges(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], partitions: int = 16
) -> DataFrame:
    """Read one table in parallel key ranges, nulls in the split key included."""
    key = SPLIT_KEYS[table]
    columns = ", ".join(f.name for f in SALES_SCHEMAS[table].fields)
    if key is None:
        # Disjoint ranges of the text key, plus its nulls: every row falls in exactly one.
        cuts = [chr(c) for c in range(ord("B"), ord("Z") + 1)]
        preds = [f"customer_id < '{cuts[0]}'"]
        preds += [f"customer_id >= '{a}' AND customer_id < '{b}'" for a, b in zip(cuts, cuts[1:])]
        preds += [f"customer_id >= '{cuts[-1]}'", "customer_id IS NULL"]
        return spark.read.jdbc(url, table, predicates=preds, properties=properties)
    bounds = (
        _reader(spark, url, properties)
        .option("dbtable", f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        ranged = _reader(spark, url, properties).option("dbtable", f"(SELECT {columns} FROM {table}) t").load()
    else:
        ranged = (
            _reader(spark, url, properties)
            .option("dbtable", f"(SELECT {columns} FROM {table} WHERE {key} IS NOT NULL) t")
            .option("partitionColumn", key)
            .option("lowerBound", str(int(bounds[0])))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(partitions))
            .load()
        )
        nulls = _reader(spark, url, properties).option(
            "dbtable", f"(SELECT {columns} FROM {table} WHERE {key} IS NULL) n"
        ).load()
        ranged = ranged.unionByName(nulls)
    return ranged


def copy_tables(
    spark: SparkSession, url: str, properties: dict[str, str], out_dir: str, partitions: int = 16
) -> DataFrame:
    """Copy every sales table into ``out_dir/<table>`` with its declared types; report row counts."""
    rows = []
    for table, schema in SALES_SCHEMAS.items():
        df = read_table_in_ranges(spark, url, table, properties, partitions)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        check_schema(typed.schema, schema, table)
        target = os.path.join(out_dir, table)
        typed.write.mode("overwrite").parquet(target)
        rows.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
