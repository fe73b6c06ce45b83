"""Stage tables: metrics taken while they are written, and their deletion."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tessera.plans import segments as seg
from tessera.session import checkpoint_dir, materialize, materialize_with, own_stages

POINTS = seg.Preset("point", "id", ("x", "y"), 2, False, "mean")


def stage_tables(spark):
    folder = os.path.join(urlparse(checkpoint_dir(spark)).path, "tessera-stages")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_metrics_of_stored_rows(spark):
    df = spark.range(10)
    stored, seen = materialize_with(df, F.count_if(F.col("id") > 6).alias("large"))
    assert (stored.count(), seen["large"]) == (10, 3)
    empty, seen = materialize_with(df.where("id < 0").groupBy("id").count(), F.count_if(F.col("id") > 6).alias("large"))
    assert (empty.count(), seen["large"]) == (0, 0)


def test_only_kept_stages_outlive_their_block(spark):
    before = stage_tables(spark)
    with own_stages():
        with own_stages() as keep:
            kept = keep(materialize(spark.range(3)))
            materialize(spark.range(4))
        assert kept.count() == 3 and len(stage_tables(spark) - before) == 1
    assert stage_tables(spark) == before
    with pytest.raises(KeyError), own_stages():
        materialize(spark.range(3))
        raise KeyError
    assert stage_tables(spark) == before


def test_incomplete_features_are_named(spark):
    rows = [(1, 0.5, 1.0), (2, float("nan"), 1.0), (3, 0.1, 2.0)]
    with pytest.raises(ValueError, match="id = 2"):
        seg.build_points(POINTS, spark.createDataFrame(rows, "id long, x double, y double"))
