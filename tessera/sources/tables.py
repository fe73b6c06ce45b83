"""Read the sales extracts with their declared schemas.

Each extract is one Parquet file or folder named after its table. The file's own
schema is compared with the declared one (names and types, in order) before any
data is read, so a drifted extract fails fast with the table's name instead of
producing silently null columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import SALES_SCHEMAS


class SchemaMismatchError(ValueError):
    """An extract's columns or types differ from its declared schema."""


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a folder ``name`` if there is one, else ``name.parquet``.

    Spark's file system is asked, so this holds for shared stores as well as local paths.
    """
    folder = f"{base_dir.rstrip('/')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return folder
    return f"{folder}.parquet"


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found, declared, name: str) -> None:
    """Raise :class:`SchemaMismatchError` naming ``name`` unless columns and types agree."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(
            f"table {name}: columns {_shape(found)} differ from the declared {_shape(declared)}"
        )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one sales extract with its declared schema after checking the file's schema."""
    declared = SALES_SCHEMAS[name]
    path = table_path(spark, base_dir, name)
    found = spark.read.parquet(path).schema
    check_schema(found, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class SalesTables:
    """Lazily read sales tables under one folder; each table is read at most once."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")


def store_sales_tables(
    spark: SparkSession, base_dir: str, out_dir: str, names: list[str] | None = None
) -> DataFrame:
    """Check and copy each extract unchanged into ``out_dir/<table>``; report row counts.

    Nothing is filtered, trimmed or deduplicated. The count is read back from the
    stored copy, so it reports what was actually written.
    """
    rows = []
    for name in names or list(SALES_SCHEMAS):
        df = read_table(spark, base_dir, name)
        target = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(target)
        stored = spark.read.schema(SALES_SCHEMAS[name]).parquet(target)
        rows.append((name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint").select(
        F.col("table_name"), F.col("row_count")
    )
