"""Store a fitted segmentation and assign new rows to its clusters.

A model is the scaling moments, the radius, and the scaled core points with their
cluster numbers, stored as Parquet in one folder. A new row is scaled with the
stored moments and takes the smallest cluster among the core points within the
radius (inclusive), else -1: the rule by which DBSCAN labels a border point.
The lookup meets the core points cell by cell, as the clustering does for border
points, so a row in the middle of a dense cluster costs no more than another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.operators.boxes import smallest_label
from tessera.operators.cells import boxes_around, in_cells, labelled_cells
from tessera.operators.ranking import index_by_order
from tessera.operators.scaling import Moments, transform
from tessera.session import reuse


@dataclass
class SegmentModel:
    moments: Moments
    eps: float
    min_samples: int
    cores: DataFrame  # z_<feature>..., cluster


def save_model(path: str, moments: Moments, eps: float, min_samples: int, cores: DataFrame, prefix: str = "z_") -> None:
    """Write moments, radius and core points (``prefix + feature`` columns and ``cluster``)."""
    spark = cores.sparkSession
    spark.createDataFrame(
        [(f, m, s, i) for i, (f, m, s) in enumerate(zip(moments.features, moments.means, moments.stds))],
        "feature string, mean double, std double, position int",
    ).write.mode("overwrite").parquet(f"{path}/moments")
    spark.createDataFrame([(float(eps), int(min_samples))], "eps double, min_samples int").write.mode(
        "overwrite"
    ).parquet(f"{path}/radius")
    cores.select(*[prefix + f for f in moments.features], "cluster").write.mode("overwrite").parquet(f"{path}/cores")


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    rows = spark.read.parquet(f"{path}/moments").orderBy("position").collect()
    moments = Moments(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows))
    radius = spark.read.parquet(f"{path}/radius").first()
    cores = spark.read.parquet(f"{path}/cores")
    return SegmentModel(moments, float(radius["eps"]), int(radius["min_samples"]), cores)


def assign(model: SegmentModel, rows: DataFrame, keys: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Scale ``rows`` with the model and label each with its nearest-cluster rule: (keys..., cluster)."""
    feats = [prefix + f for f in model.moments.features]
    scaled = transform(rows, keys, model.moments, prefix)
    # Row ids come from the key order, so a recomputed partition gets the same ids.
    probes = reuse(index_by_order(scaled, [F.col(k).asc_nulls_last() for k in keys], "pid").withColumn("r", F.lit(model.eps)))
    cores = index_by_order(model.cores, [F.col(c).asc() for c in [*feats, "cluster"]], "pid").withColumn("w", F.lit(1))
    placed, cells = labelled_cells(cores.withColumn("r", F.lit(model.eps)).withColumnRenamed("cluster", "label"), feats, "r")
    best = smallest_label(boxes_around(in_cells(probes, feats, "r"), cells, feats, "r", (), "label"), placed, feats)
    out = join_on(probes.select("pid", *keys), best, ["pid"], "left", null_safe=False)
    return out.select(*keys, F.coalesce(F.col("label"), F.lit(-1)).cast("long").alias("cluster"))
