"""Plan checks: neighbour search and clustering never fall back to a nested loop."""

from __future__ import annotations

from pyspark.sql import functions as F
from tessera.operators.dbscan import PointSet
from tessera.operators.neighbors import range_join, range_pairs
from tessera.plans import features
from tessera.sources.tables import SalesTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_joins_are_equi_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pts = spark.range(50).select(
            F.col("id").alias("pid"), F.lit(1).cast("long").alias("w"),
            (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 5).cast("double").alias("y"),
            F.lit(1.5).alias("_r"),
        )
        for df in (range_pairs(pts, "pid", ["x", "y"], "_r"), range_join(pts, pts, "pid", ["x", "y"], "_r")):
            text = plan_text(df)
            assert not any(f in text for f in FORBIDDEN), text
            assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dbscan_plan_has_no_nested_loop(spark):
    pts = spark.range(40).select(F.col("id"), (F.col("id") % 9).cast("double").alias("x"))
    labels = PointSet(pts, "id", ["x"]).dbscan(1.0, 3)
    text = plan_text(labels)
    assert not any(f in text for f in FORBIDDEN), text
    assert labels.count() == 40


def test_copies_for_adjacent_cells_are_not_broadcast(spark):
    """Spark takes them for as small as the points, though there are many times more."""
    pts = spark.range(50).select(
        F.col("id").alias("pid"), F.lit(1).cast("long").alias("w"), (F.col("id") % 7).cast("double").alias("x"), F.lit(1.5).alias("_r"))
    for df in (range_pairs(pts, "pid", ["x"], "_r"), range_join(pts, pts, "pid", ["x"], "_r")):
        text = plan_text(df)
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_tasks_hold_few_lines_and_sketches(spark, sf001, monkeypatch):
    tables = SalesTables(spark, sf001)
    want = {tuple(r) for r in features.product_features(tables).collect()}
    monkeypatch.setattr(features, "LINES_PER_TASK", 1000)
    dealt = features.product_features(tables)
    assert "REPARTITION_BY_NUM" in plan_text(dealt)
    assert {tuple(r) for r in dealt.collect()} == want
    # Only this aggregation sorts the rows when it meets many groups; others hold a sketch of each.
    assert "ObjectHashAggregate" in plan_text(features.product_features_approx(tables))
