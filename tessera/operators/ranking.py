"""Global positions in a sort order without funnelling rows through one task.

A window with no partition key sorts everything in a single task. Instead the
rows are range-partitioned on the sort key, numbered within each range, and
shifted by the sizes of the earlier ranges. Only a table of (range, group, count)
rows is aggregated across ranges; it is as small as the partition count times
the groups that straddle ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.session import reuse


def index_by_order(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "idx",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within its group.

    Ties take consecutive positions in an unspecified order. With ``weight``, a row
    stands for so many rows, and ``<name>_before`` counts those in front of it.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_last() for g in group_cols]
    ranged = df.repartitionByRange(parts, *group_order, *order).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part", *group_cols).orderBy(*order)
    # Materialized so the counts and the rows see the same range partitions.
    held = F.lit(1) if weight is None else F.col(weight)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    numbered = reuse(ranged.withColumn("_local", F.row_number().over(local) - 1)
                     .withColumn("_held", F.coalesce(F.sum(held).over(earlier), F.lit(0))))
    sizes = numbered.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.sum(held).alias("_w"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_shift"))
    # Without groups the offsets table has one row per range partition, a proven
    # bound, so it is broadcast; with groups it is left to Spark's size check.
    joined = join_on(numbered, F.broadcast(offsets) if not group_cols else offsets, ["_part", *group_cols])
    placed = joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    if weight is not None:
        placed = placed.withColumn(f"{name}_before", (F.col("_shift") + F.col("_held")).cast("long"))
    return placed.drop("_part", "_local", "_held", "_offset", "_shift")
