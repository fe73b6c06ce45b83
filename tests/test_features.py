"""Feature tables: hand-made expectations and the reference SQL on sample data."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from shop import write_shop
from tessera.plans import features as feat
from tessera.sources.tables import SalesTables, SchemaMismatchError, read_table


@pytest.fixture(scope="module")
def shop(spark):
    return SalesTables(spark, write_shop(spark, tempfile.mkdtemp(prefix="shop-")))


def rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_product_features_keep_unsold(shop):
    got = rows(feat.product_features(shop), "product_id")
    assert got[1] == (1, "tea", 9.0, 3, 5.0, 2)
    assert got[2] == (2, "jam", 40.0, 1, 1.0, 1)
    assert got[3] == (3, "oil", 7.0, 1, 5.0, 1)
    assert got[4] == (4, "salt", None, 0, None, 0)
    assert got[5] == (5, None, None, 0, None, 0)


def test_supplier_features_weight_lines(shop):
    got = rows(feat.supplier_features(shop), "supplier_id")
    assert got[1] == (1, "Acme", 2, 16, 17.5, 3)
    assert got[2] == (2, "Borea", 2, 5, 5.0, 1)
    assert got[3] == (3, "Cinder", 0, 0, 0.0, 0)


def test_country_features_per_line(shop):
    got = rows(feat.country_features(shop), "country")
    assert set(got) == {"DE", "FR"}
    assert got["DE"] == ("DE", 3, 41.75, 4.0)
    assert got["FR"] == ("FR", 1, 35.0, 5.0)


def test_schema_mismatch_names_table(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "category_id int, category_name string").write.parquet(
        os.path.join(folder, "categories.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="categories"):
        read_table(spark, folder, "categories")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ["categories", "suppliers", "products", "customers", "order_headers", "order_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def same_rows(spark_df, sql: str, folder: str, key=None, tol=1e-9):
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    cols = list(got.columns)
    order = key or cols
    got = got.sort_values(order, na_position="last").reset_index(drop=True)
    want = want.sort_values(order, na_position="last").reset_index(drop=True)
    for c in cols:
        for a, b in zip(got[c], want[c]):
            if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
                assert b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or pd.isna(b), c
            elif isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
                assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a))), (c, a, b)
            elif isinstance(a, pd.Timestamp):
                b = pd.Timestamp(b)
                assert a.tz_localize("UTC") == (b if b.tzinfo else b.tz_localize("UTC")), (c, a, b)
            else:
                assert a == b or str(a) == str(b), (c, a, b)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_features_match_sql(spark, sf001, odd_dir, which):
    folder = sf001 if which == "sf" else odd_dir
    t = SalesTables(spark, folder)
    same_rows(feat.product_features(t), feat.PRODUCT_FEATURES_SQL, folder, ["product_id"])
    same_rows(feat.supplier_features(t), feat.SUPPLIER_FEATURES_SQL, folder, ["supplier_id"])
    same_rows(feat.country_features(t), feat.COUNTRY_FEATURES_SQL, folder, ["country"])


def test_sales_lines_match_sql(spark, odd_dir):
    t = SalesTables(spark, odd_dir)
    got = feat.sales_lines(t)
    assert got.count() == t.order_lines.count()
    same_rows(got.drop("order_date"), f"SELECT * EXCLUDE (order_date) FROM ({feat.SALES_LINES_SQL})", odd_dir,
              ["line_id", "order_id", "product_id", "quantity"])
