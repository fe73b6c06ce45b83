"""Knee of a sorted k-distance curve (the Kneedle rule, no smoothing, first knee).

With the curve y[0..n-1] ascending, walk from the largest value:
``d[i] = (1 - (y[n-1-i] - min) / (max - min)) - i / (n-1)``. A local maximum of d
(an end uses itself as its missing neighbour) arms a threshold
``T = d[m] - S / (n-1)`` at m; a local minimum resets T to 0. The first i from the
first maximum on whose successor drops below T (by more than rounding) stops the walk, and the knee is at
index n-1-m, with eps = y[n-1-m]. A flat or one-point curve has no knee.

Equal values are one row with their number: d falls steadily along them, so only their first
and last place can be an extreme, and the walk stops among them if it would at the last.

The walk is sequential, but its state at i only depends on the last maximum and
the last event (maximum or minimum) at or before i. Both are running maxima of
index-ordered structs, computed in fixed-size blocks with windows and carried
across blocks through a per-block summary, so no single task ever holds the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.operators.ranking import index_by_order

DEFAULT_BLOCK = 1 << 18
# Values this close to the threshold equal it: rounding doesn't decide where a walk stops.
TIE = 1e-9


def knee_points(
    curve: DataFrame,
    group_cols: Sequence[str] = (),
    value_col: str = "k_distance",
    sensitivity: float = 1.0,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """One row per group: (groups..., n, knee_index, eps); knee_index and eps are null without a knee.

    ``curve`` holds the values of each group, in any order.
    """
    g = list(group_cols)
    counted = curve.groupBy(*g, F.col(value_col).cast("double").alias("_y")).agg(F.count(F.lit(1)).alias("_c"))
    runs = index_by_order(counted, [F.col("_y").desc()], "_run", g, weight="_c")
    stats = runs.groupBy(*g).agg(F.sum("_c").alias("_n"), F.min("_y").alias("_ymin"), F.max("_y").alias("_ymax"))
    base = join_on(runs, F.broadcast(stats) if not g else stats, g).where((F.col("_n") >= 2) & (F.col("_ymax") > F.col("_ymin")))
    norm = (F.col("_y") - F.col("_ymin")) / (F.col("_ymax") - F.col("_ymin"))

    def height(i: Column) -> Column:
        return (F.lit(1.0) - norm) - i.cast("double") / (F.col("_n") - 1).cast("double")

    start, end = F.col("_run_before"), F.col("_run_before") + F.col("_c") - 1
    pts = base.select(*g, "_run", "_y", "_n", "_c", start.alias("_i"), end.alias("_last"), height(start).alias("_d"), height(start + 1).alias("_second"),
                      height(end).alias("_low"))

    # Neighbours: runs on a block's edge are copied into the adjacent block so that lag and lead
    # see across the edge.
    bsz = F.lit(block_size)
    blk = F.floor(F.col("_run") / bsz)
    own = pts.withColumn("_b", blk).withColumn("_own", F.lit(True))
    nxt = pts.where((F.col("_run") % bsz == 0) & (F.col("_run") > 0)).withColumn("_b", blk - 1).withColumn("_own", F.lit(False))
    prv = pts.where(F.col("_run") % bsz == bsz - 1).withColumn("_b", blk + 1).withColumn("_own", F.lit(False))
    spread = own.unionByName(nxt).unionByName(prv)
    w = Window.partitionBy(*g, "_b").orderBy("_i")
    # Within a run, d falls steadily: only its first value can be a maximum, only its last a minimum.
    several = F.col("_c") > 1
    beside = spread.withColumn("_dp", F.coalesce(F.lag("_low").over(w), F.col("_d"))).withColumn("_after", F.lead("_d").over(w)).where("_own")
    follower = F.when(several, F.col("_second")).otherwise(F.coalesce("_after", "_d"))
    first = F.struct(
        F.col("_i").alias("_i"), ((F.col("_d") >= F.col("_dp")) & (F.col("_d") >= follower)).alias("_max"),
        ((F.col("_d") <= F.col("_dp")) & (F.col("_d") <= follower)).alias("_min"), F.when(several, F.col("_low")).otherwise(F.col("_after")).alias("_dn"))
    last = F.struct(F.col("_last").alias("_i"), F.lit(False).alias("_max"), (F.col("_low") <= F.coalesce("_after", "_low")).alias("_min"), F.col("_after").alias("_dn"))
    flagged = beside.select(*g, "_b", "_n", "_y", "_d", F.explode(F.when(several, F.array(first, last)).otherwise(F.array(first))).alias("_at")).select(
        *g, "_b", "_n", "_y", "_d", "_at.*")
    ev = F.when(F.col("_max") | F.col("_min"), F.struct(F.col("_i").alias("i"), F.col("_min").alias("is_min")))
    mx = F.when(F.col("_max"), F.struct(F.col("_i").alias("i"), F.col("_d").alias("d"), F.col("_y").alias("y")))
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_ev", F.max(ev).over(run)).withColumn("_mx", F.max(mx).over(run))

    summary = flagged.groupBy(*g, "_b").agg(F.max(ev).alias("_bev"), F.max(mx).alias("_bmx"))
    prior = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *g, "_b", F.max("_bev").over(prior).alias("_cev"), F.max("_bmx").over(prior).alias("_cmx")
    )
    joined = join_on(flagged.select(*g, "_b", "_i", "_n", "_dn", "_ev", "_mx"), carry, [*g, "_b"])
    state = joined.select(
        *g,
        "_i",
        "_n",
        "_dn",
        F.greatest("_ev", "_cev").alias("ev"),
        F.greatest("_mx", "_cmx").alias("mx"),
    )
    thr = F.when(F.col("ev.is_min"), F.lit(0.0)).otherwise(
        F.col("mx.d") - F.lit(float(sensitivity)) / (F.col("_n") - 1).cast("double")
    )
    stops = state.where(
        F.col("mx").isNotNull() & (F.col("_dn") < thr - TIE)
    ).groupBy(*g).agg(F.min_by(F.struct(F.col("mx.i").alias("m"), F.col("mx.y").alias("y")), F.col("_i")).alias("_stop"))
    joined = join_on(stats.select(*g, "_n"), stops, g, "left")
    return joined.select(
        *g,
        F.col("_n").alias("n"),
        (F.col("_n") - 1 - F.col("_stop.m")).cast("long").alias("knee_index"),
        F.col("_stop.y").cast("double").alias("eps"),
    )
