"""Neighbourhood questions answered by boxes around points instead of by the points.

Most points of a dense region lie well inside or well outside of any distance that is asked for.
So a point first meets boxes, each with the number of points in it and their exact extent, which
gives the smallest and the largest distance they can have. Only boxes that leave the answer open
are replaced by the smaller boxes in them, level by level, until it is certain; a box with few
points is replaced by those. A point therefore costs a bounded number of rows at each level,
however many points surround it or however far away it lies.

A box distance is computed with the same operations as a distance of points, which keep their
order under rounding. A box of one point has exactly that point's distance.

Two questions are answered in this way: whether at least a given weight of points lies within the
radius, and which is the smallest label there. For searches that need the points themselves, `cut`
makes blocks of limited size, and `visits` tells which of them a point has to look into.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.session import materialize, materialize_with

#: Parts of a box along each axis, one level down.
SPLIT = 8
#: Boxes with at most so many different points are opened completely.
FEW = 64
#: Beyond this level doubles can't tell the parts of a box apart.
DEEPEST = 16
#: Blocks with more different points than this are cut.
FULL = 1024
#: Parts of a block in one cut, at most.
MOST_PARTS = 64


def extent(cols: Sequence[str]) -> list[Column]:
    """Aggregates for the exact box around points."""
    return [f(c).alias(f"{name}{j}") for j, c in enumerate(cols) for name, f in (("lo", F.min), ("hi", F.max))]


def reach(dims: int) -> tuple[Column, Column]:
    """Smallest and largest distance from point a0... to the points of a box."""
    least = most = None
    for j in range(dims):
        up, down = F.col(f"lo{j}") - F.col(f"a{j}"), F.col(f"a{j}") - F.col(f"hi{j}")
        gap = F.greatest(up, down, F.lit(0.0))
        far = F.greatest(F.col(f"hi{j}") - F.col(f"a{j}"), F.col(f"a{j}") - F.col(f"lo{j}"))
        least = gap * gap if least is None else least + gap * gap
        most = far * far if most is None else most + far * far
    return F.sqrt(least), F.sqrt(most)


def cell(level: int, dims: int) -> Column:
    """Key of a point's box at a level: the box it started from, and its place in that."""
    return F.array("root", *[F.floor(F.col(f"y{j}") * F.lit(float(SPLIT**level))).cast("long") for j in range(dims)])


def open_boxes(pairs: DataFrame, points: DataFrame, cols: Sequence[str], level: int) -> DataFrame:
    """Put the smaller boxes in it in place of each box of ``pairs``.

    ``pairs`` has a point a0..., its id ``src``, and a box: ``cell``, ``n`` different points, their
    weight ``w``, ``least`` and ``most`` distance, and ``dst``, the smallest id in it. Other columns
    stay. ``points`` has pid, w, cols..., root and the places y0... in units of the first boxes.
    """
    dims = len(cols)
    wanted = pairs.groupBy(F.col("cell").alias("_cell")).agg((F.max("n") <= FEW).alias("_few"))
    inside = points.select("pid", "w", *cols, cell(level, dims).alias("_whole"), cell(level + 1, dims).alias("_part")).join(
        wanted, F.col("_whole") == F.col("_cell"))
    one_by_one = F.lit(True) if level >= DEEPEST else F.col("_few")
    smaller = inside.groupBy("_whole", F.when(one_by_one, F.array("pid")).otherwise(F.col("_part")).alias("_inner")).agg(
        F.sum("w").alias("w"), F.count(F.lit(1)).alias("n"), F.min("pid").alias("dst"), *extent(cols))
    least, most = reach(dims)
    kept = [c for c in pairs.columns if c not in ("cell", "n", "w", "dst", "least", "most")]
    return pairs.select(*kept, "cell").join(smaller, F.col("cell") == F.col("_whole")).select(
        *kept, F.col("_inner").alias("cell"), "n", "w", "dst", least.alias("least"), most.alias("most"))


@dataclass
class Blocks:
    """``points`` (pid, w, cols..., block, wide) and the boxes around them.

    ``wide`` is a distance within which every point of the block has more than ``FULL`` points, or
    infinity. ``levels`` has the boxes after each cut: (parent, block, w, lo0, hi0...).
    """

    points: DataFrame
    levels: list[DataFrame]
    cols: list[str]


def cut(points: DataFrame, cols: Sequence[str], groups: Sequence[str] = (), full: int = FULL) -> Blocks:
    """Cut different points (groups..., pid, w, cols...) into blocks; a block's points are of one group."""
    cols, groups = list(cols), list(groups)
    dims = len(cols)
    first = points.groupBy(*groups).agg(F.min("pid").cast("string").alias("block"))
    placed = join_on(points, materialize(first), groups, null_safe=bool(groups)).select(
        "pid", "w", *cols, "block", F.col("block").alias("parent"), F.lit(float("inf")).alias("wide"))
    levels, done = [], 0
    while True:
        placed = materialize(placed)
        boxes, seen = materialize_with(
            placed.groupBy("parent", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), *extent(cols)), F.max("n").alias("most"))
        levels.append(boxes)
        if (seen["most"] or 0) <= full:
            return Blocks(placed.drop("parent"), levels, cols)
        # Equal shares for the axes that are still to come; afterwards only ties are left to cut.
        parts = min(MOST_PARTS, max(2, math.ceil((seen["most"] / full) ** (1 / max(dims - done, 1)))))
        axis = done % dims
        span = [F.col(f"hi{j}") - F.col(f"lo{j}") for j in range(dims)]
        large = boxes.where(F.col("n") > full).select(
            F.col("block").alias("_whole"), F.col(f"lo{axis}").alias("_low"), _length(span).alias("_wide"))
        value = F.col(cols[axis])
        inside = placed.join(large, F.col("block") == F.col("_whole"))
        quantiles = F.percentile_approx(value, [i / parts for i in range(1, parts)], 1000)
        edges = materialize(inside.groupBy("_whole", "_low", "_wide").agg(quantiles.alias("_q")).select(
            "_whole", "_low", "_wide", F.array_distinct(F.filter("_q", lambda q: q > F.col("_low"))).alias("_edges")))
        # Where most points have the lowest value, they are parted from the others.
        part = F.when(F.size("_edges") == 0, (value > F.col("_low")).cast("int")).otherwise(
            F.size(F.filter("_edges", lambda e: value >= e)))
        placed = placed.drop("parent").join(edges, F.col("block") == F.col("_whole"), "left").select(
            "pid", "w", *cols, F.when(F.col("_whole").isNull(), F.col("block")).otherwise(F.concat_ws(".", "block", part)).alias("block"),
            F.col("block").alias("parent"), F.coalesce("_wide", "wide").alias("wide"))
        done += 1


def _length(gaps: Sequence[Column]) -> Column:
    total = gaps[0] * gaps[0]
    for gap in gaps[1:]:
        total = total + gap * gap
    return F.sqrt(total)


def visits(probes: DataFrame, blocks: Blocks) -> DataFrame:
    """``probes`` (src, a0..., r, home) with every block that may hold a point within ``r``, their own included.

    Adds ``block``, its weight ``w`` and the ``least`` and ``most`` distance of its points. Whole
    blocks of probes look for their surroundings first, from the widest boxes to the narrowest.
    """
    dims = len(blocks.cols)
    axes = [f"{e}{j}" for j in range(dims) for e in ("lo", "hi")]
    around = probes.groupBy("home").agg(
        F.max("r").alias("_r"), *[f(f"a{j}").alias(f"_{e}{j}") for j in range(dims) for e, f in (("lo", F.min), ("hi", F.max))])
    near = materialize(around.withColumn("block", F.element_at(F.split("home", r"\."), 1)))
    gaps = [F.greatest(F.col(f"lo{j}") - F.col(f"_hi{j}"), F.col(f"_lo{j}") - F.col(f"hi{j}"), F.lit(0.0)) for j in range(dims)]
    for level in blocks.levels:
        near = near.withColumnRenamed("block", "_from").join(level, F.col("_from") == F.col("parent")).where(_length(gaps) <= F.col("_r")).select(
            *around.columns, "block", "w", *axes)
        if level is not blocks.levels[-1]:
            near = near.drop("w", *axes)
    near = materialize(near.select(F.col("home").alias("_home"), "block", "w", *axes))
    least, most = reach(dims)
    return probes.join(near, F.col("home") == F.col("_home")).select(
        *probes.columns, "block", "w", least.alias("least"), most.alias("most")).where("least <= r")


def dense(pairs: DataFrame, points: DataFrame, cols: Sequence[str], least_weight: int) -> DataFrame:
    """(pid,) of the points of ``pairs`` that have at least that weight of points within their radius ``r``.

    ``pairs`` holds for each point all boxes that its radius may reach.
    """
    of_point, level, found = Window.partitionBy("src"), 0, None
    pairs = pairs.withColumn("need", F.lit(least_weight).cast("long"))
    while True:
        sure = F.sum(F.when(F.col("most") <= F.col("r"), F.col("w")).otherwise(0)).over(of_point)
        able = F.sum("w").over(of_point)
        judged = pairs.where("least <= r").withColumn("_sure", sure).withColumn("_able", able).withColumn("_one", F.min("dst").over(of_point))
        # One row tells that a point is dense; otherwise only the boxes on the edge matter further on.
        judged, seen = materialize_with(
            judged.where("_able >= need and ((_sure >= need and dst = _one) or (_sure < need and most > r))"),
            F.count_if(F.col("_sure") < F.col("need")).alias("open"))
        done = judged.where("_sure >= need").select(F.col("src").alias("pid")).distinct()
        found = done if found is None else found.union(done)
        still = judged.where("_sure < need").withColumn("need", F.col("need") - F.col("_sure")).drop("_sure", "_able", "_one")
        if not seen["open"]:
            return found
        pairs, level = open_boxes(still, points, cols, level), level + 1


def smallest_label(pairs: DataFrame, points: DataFrame, cols: Sequence[str], slack: float = 0.0) -> DataFrame:
    """(pid, label): the smallest ``label`` of a box of ``pairs`` that has a point within the radius ``r``.

    All points of a box share its label. With ``slack``, points up to ``r * (1 + slack)`` away may
    count as well, and any label found so is good enough.
    """
    level, found = 0, None
    best = F.min(F.when(F.col("most") <= F.col("r") * (1 + slack), F.col("label"))).over(Window.partitionBy("src"))
    while True:
        judged = pairs.where("least <= r").withColumn("_best", best).withColumn("_one", F.min("dst").over(Window.partitionBy("src")))
        better = F.col("_best").isNull() if slack else F.col("_best").isNull() | (F.col("label") < F.col("_best"))
        open_still = better & (F.col("most") > F.col("r") * (1 + slack))
        judged, seen = materialize_with(
            judged.withColumn("_open", open_still).where("_open or (_best is not null and dst = _one)"), F.count_if("_open").alias("open"))
        done = judged.where("_best is not null").select(F.col("src").alias("pid"), F.col("_best").alias("label"))
        found = done if found is None else found.union(done)
        still = judged.where("_open").drop("_best", "_one", "_open")
        if not seen["open"]:
            return found.groupBy("pid").agg(F.min("label").alias("label"))
        pairs, level = open_boxes(still, points, cols, level), level + 1
