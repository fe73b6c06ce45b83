"""Equi-joins on named keys, null-safe, that never leave two columns with one name.

Many jobs join a table with an aggregate of itself. Referring to columns through
``df["col"]`` after such a self-join is ambiguous, so the right side's keys are
renamed, matched with null-safe equality (a null key is a group of its own, as in
``GROUP BY``) and dropped, leaving the left side's key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            null_safe: bool = True) -> DataFrame:
    """Join on equal ``keys`` (null-safe by default); the output keeps ``left``'s keys.

    ``right`` must not share non-key column names with ``left``.
    """
    keys = list(keys)
    if not keys:
        lz = left.withColumn("__jz", F.lit(0))
        rz = right.withColumn("__jz_r", F.lit(0))
        return lz.join(rz, F.col("__jz") == F.col("__jz_r"), how).drop("__jz", "__jz_r")
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    if null_safe:
        cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    else:
        cond = [F.col(k) == F.col(f"__r_{k}") for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select every column, renaming those in ``mapping``."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])
