"""A tiny hand-made shop covering what sampled data rarely shows.

An unsold product, a supplier with no products, a product without a supplier, an
order without lines, and prices that differ per line. All rows are made up for
the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

from tessera.sources.schemas import SALES_SCHEMAS

TS = datetime(2025, 3, 1, tzinfo=timezone.utc)


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


ROWS = {
    "categories": [(1, "Drinks", None), (2, None, "misc")],
    "suppliers": [
        (1, "Acme", None, None, None, None, None),
        (2, "Borea", None, None, None, None, None),
        (3, "Cinder", None, None, None, None, None),
    ],
    "products": [
        (1, "tea", 1, 1, None, d(10), 5, False),
        (2, "jam", 1, 2, None, d(40), 5, False),
        (3, "oil", 2, None, None, d(7), 5, False),
        (4, "salt", 2, 1, None, d(3), 5, True),
        (5, None, None, 1, None, None, None, False),
    ],
    "customers": [
        ("A", "a co", None, None, "DE"),
        ("B", "b co", None, None, "DE"),
        ("C", "c co", None, None, "FR"),
        ("D", "d co", None, None, "PT"),
    ],
    "order_headers": [
        (100, "A", TS, None, None, None, None),
        (101, "A", TS, None, None, None, None),
        (102, "B", TS, None, None, None, None),
        (103, "C", TS, None, None, None, None),
        (104, "C", TS, None, None, None, None),
    ],
    "order_lines": [
        (1, 100, 1, d(10), 2, None, TS),
        (2, 100, 2, d(40), 1, None, TS),
        (3, 101, 1, d(8), 10, None, TS),
        (4, 102, 1, d(9), 3, None, TS),
        (5, 103, 3, d(7), 5, None, TS),
    ],
}


def write_shop(spark, folder: str) -> str:
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SALES_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
