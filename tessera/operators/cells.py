"""Density clusters from grid cells instead of from pairs of points.

Space is cut into cells so small that two points in one cell, or in two cells that share a
face, always lie within the radius. A cell that holds ``min_samples`` points makes all of them
core points at once; only points of thinner cells count their neighbours, cell by cell. Cells, not
points, are then linked into clusters: the boxes
around two cells' core points show whether all pairs are near enough, or none. Boxes that leave
it open are halved until they tell, and only where they could still join two clusters.

A box distance is computed with the same operations as a distance of points, which keep their
order under rounding, so cells decide exactly as their points would.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.operators.boxes import dense, extent, reach
from tessera.operators.components import connected_components, spanning_stars
from tessera.operators.neighbors import CELL_SLACK, explode_offsets, grid_dims
from tessera.session import materialize, release


def core_points(points: DataFrame, cols: Sequence[str], radius: str, min_samples: int, groups: Sequence[str] = ()) -> DataFrame:
    """``points`` (groups..., pid, w, cols..., radius) with their cell and ``is_core``.

    A cell is ``_f0``..., its id ``root`` (the smallest pid in it), and the places ``y0``... in it.
    """
    dims = len(cols)
    fine = _fine(dims)
    placed = in_cells(points.select(*groups, "pid", "w", *cols, radius), cols, radius)
    cells = materialize(placed.groupBy(*groups, *fine).agg(
        F.min("pid").alias("root"), F.sum("w").alias("held"), F.count(F.lit(1)).alias("n"), F.max(radius).alias(radius), *extent(cols)))
    placed = materialize(join_on(placed, cells.select(*groups, *fine, "root", "held"), [*groups, *fine], null_safe=bool(groups)))
    thin = placed.where(F.col("held") < min_samples)
    crowded = dense(boxes_around(thin, cells.withColumnRenamed("held", "w"), cols, radius, groups), placed, cols, min_samples)
    return join_on(placed, crowded.withColumn("_dense", F.lit(True)), ["pid"], "left", null_safe=False).select(
        *groups, "pid", "w", *cols, radius, *fine, "root", *[f"y{j}" for j in range(dims)],
        ((F.col("held") >= min_samples) | F.col("_dense").isNotNull()).alias("is_core"))


def in_cells(points: DataFrame, cols: Sequence[str], radius: str) -> DataFrame:
    """``points`` with their cell ``_f0``... and their places ``y0``..., in cells."""
    side = F.col(radius) * F.lit(CELL_SLACK / _splits(len(cols)))
    placed = points.select("*", *[(F.col(c) / side).alias(f"y{j}") for j, c in enumerate(cols)])
    return placed.select("*", *[F.floor(f"y{j}").cast("long").alias(f) for j, f in enumerate(_fine(len(cols)))])


def labelled_cells(points: DataFrame, cols: Sequence[str], radius: str, groups: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Points (groups..., pid, w, cols..., radius, label) with their cells, and those cells.

    Both are as `smallest_label` takes them. Points of one cell with different labels are in
    different boxes.
    """
    fine = _fine(len(cols))
    placed = in_cells(points.select(*groups, "pid", "w", *cols, radius, "label"), cols, radius)
    cells = materialize(placed.groupBy(*groups, *fine, "label").agg(
        F.min("pid").alias("root"), F.sum("w").alias("w"), F.count(F.lit(1)).alias("n"), *extent(cols)))
    return join_on(placed, cells.select(*groups, *fine, "label", "root"), [*groups, *fine, "label"], null_safe=bool(groups)), cells


def _fine(dims: int) -> list[str]:
    return [f"_f{j}" for j in range(dims)]


def boxes_around(probes: DataFrame, cells: DataFrame, cols: Sequence[str], radius: str, groups: Sequence[str] = (), *extra: str) -> DataFrame:
    """Every probe with each cell that its radius ``r`` may reach, as `open_boxes` takes them.

    ``cells`` has groups..., _f0..., root, n, w and the extent of its points. Cells are matched
    through a coarser grid as wide as the radius, so a probe meets those of the adjacent places only.
    """
    dims = len(cols)
    grid = grid_dims(cols)
    wide = [f"_c{j}" for j in range(grid)]
    coarse = [F.floor(F.col(f"_f{j}") / F.lit(_splits(dims))).cast("long").alias(c) for j, c in enumerate(wide)]
    around = explode_offsets(probes.select(*groups, F.col("pid").alias("src"), F.col(radius).alias("r"),
                                           *[F.col(c).alias(f"a{j}") for j, c in enumerate(cols)], *coarse), "_c", grid, half=False)
    boxes = cells.select(*[F.col(g).alias(f"b_{g}") for g in groups], F.array("root", *_fine(dims)).alias("cell"), "n", "w",
                         F.col("root").alias("dst"), *extra, *_edges(dims), *[c.alias(f"b_c{j}") for j, c in enumerate(coarse)])
    matched = [F.col(c) == F.col(f"b{c}") for c in wide] + [F.col(g).eqNullSafe(F.col(f"b_{g}")) for g in groups]
    least, most = reach(dims)
    return around.hint("merge").join(boxes, matched).select(
        "src", "r", *[f"a{j}" for j in range(dims)], "cell", "n", "w", "dst", *extra, least.alias("least"), most.alias("most")).where("least <= r")


def _splits(dims: int) -> int:
    """Cells to a radius such that two that share a face fit into the radius."""
    return math.isqrt(dims + 3) + 1


def _side(boxes: DataFrame, side: str, dims: int, *others: str) -> DataFrame:
    """The boxes' columns under names of their own, for one side of a join."""
    return boxes.select(*[F.col(c).alias(side + c) for c in (*others, *[f"{e}{j}" for j in range(dims) for e in ("lo", "hi")])])


def _distances(dims: int) -> tuple[Column, Column]:
    """The smallest and the largest distance that points of box a and box b can have."""
    least = most = None
    for j in range(dims):
        up, down = F.col(f"blo{j}") - F.col(f"ahi{j}"), F.col(f"alo{j}") - F.col(f"bhi{j}")
        gap, reach = F.greatest(up, down, F.lit(0.0)), F.greatest(F.col(f"bhi{j}") - F.col(f"alo{j}"), F.col(f"ahi{j}") - F.col(f"blo{j}"))
        least = gap * gap if least is None else least + gap * gap
        most = reach * reach if most is None else most + reach * reach
    return F.sqrt(least), F.sqrt(most)


def _near_cells(boxes: DataFrame, dims: int, radius: str, groups: Sequence[str], slack: float) -> DataFrame:
    """(a, b, sure) for cells whose boxes are within the radius; sure if all their points are, give or take the slack."""
    grid = min(dims, grid_dims(range(dims)))
    wide = [f"_c{j}" for j in range(grid)]
    based = boxes.select("*", *[F.floor(F.col(f"_f{j}") / F.lit(_splits(dims))).cast("long").alias(c) for j, c in enumerate(wide)])
    a = _side(explode_offsets(based, "_c", grid, half=True), "a", dims, *groups, "cell", radius, "_same", *wide)
    b = _side(based, "b", dims, *groups, "cell", *wide)
    matched = [F.col(f"a{c}") == F.col(f"b{c}") for c in wide] + [F.col(f"a{g}").eqNullSafe(F.col(f"b{g}")) for g in groups]
    least, most = _distances(dims)
    return (a.hint("merge").join(b, matched).where(~F.col("a_same") | (F.col("acell") < F.col("bcell"))).where(least <= F.col(f"a{radius}"))
            .select(F.col("acell").alias("a"), F.col("bcell").alias("b"), (most <= F.col(f"a{radius}") * (1 + slack)).alias("sure")))


def cluster_cores(cores: DataFrame, cols: Sequence[str], radius: str, groups: Sequence[str] = (), slack: float = 0.0) -> DataFrame:
    """(pid, root) of core points as `core_points` returns them; root is the cluster's smallest pid.

    With ``slack``, core points up to ``radius * (1 + slack)`` apart may be linked too, so boxes
    need to be halved only until they are small beside the slack.
    """
    dims = len(cols)
    fine = [f"_f{j}" for j in range(dims)]
    boxes = materialize(cores.groupBy(*groups, *fine).agg(F.min("pid").alias("cell"), F.max(radius).alias(radius), *extent(cols)))
    pairs = materialize(_near_cells(boxes, dims, radius, groups, slack))
    joined = materialize(connected_components(
        boxes.select(F.col("cell").alias("node")), pairs.where("sure").select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    placed = join_on(cores.select(*groups, "pid", *cols, *fine), boxes.select(*groups, *fine, "cell"), [*groups, *fine], null_safe=bool(groups))

    of_a, of_b = (joined.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    undecided = materialize(
        pairs.where("not sure").join(of_a, "a").join(of_b, "b").where("root_a != root_b")
        .select(F.least("root_a", "root_b").alias("src"), F.greatest("root_a", "root_b").alias("dst"),
                F.col("a").cast("string").alias("a"), F.col("b").cast("string").alias("b")))
    bridges = _bridges(undecided, placed.select(F.col("cell").cast("string").alias("part"), *cols),
                       boxes.select(F.col("cell").cast("string").alias("part"), radius, *_edges(dims)), cols, radius, slack)
    if bridges is not None:
        merged = spanning_stars(bridges).select(F.col("node").alias("_old"), F.col("root").alias("_new"))
        joined = joined.join(merged, F.col("root") == F.col("_old"), "left").select("node", F.coalesce("_new", "root").alias("root"))
    release(pairs, undecided)
    return placed.select("pid", "cell").join(joined, F.col("cell") == F.col("node")).select("pid", "root")


def _edges(dims: int) -> list[str]:
    return [f"{e}{j}" for j in range(dims) for e in ("lo", "hi")]


def _bridges(undecided: DataFrame, points: DataFrame, boxes: DataFrame, cols: Sequence[str], radius: str, slack: float) -> DataFrame | None:
    """(src, dst) clusters that have points within the radius, found by halving undecided boxes.

    Every halving separates at least two points of a box, and a pair of single points is always
    decided, so this ends. A pair of clusters is done with as soon as one bridge is found.
    """
    dims, found = len(cols), None
    while not undecided.isEmpty():
        parts = undecided.select(F.col("a").alias("part")).union(undecided.select("b")).distinct()
        halves = None
        for j, c in enumerate(cols):
            low, high = F.col(f"lo{j}"), F.col(f"hi{j}")
            # The middle of two neighbouring numbers may be the upper one.
            upper = ((F.col(c) > (low + high) / 2) | ((F.col(c) == high) & (low < high))).cast("int") * F.lit(1 << j)
            halves = upper if halves is None else halves + upper
        points = materialize(
            join_on(join_on(points, parts, ["part"], "left_semi", null_safe=False), boxes, ["part"], null_safe=False)
            .select(F.col("part").alias("whole"), F.concat_ws(".", "part", halves.cast("string")).alias("part"), *cols, radius))
        boxes = materialize(points.groupBy("whole", "part").agg(F.max(radius).alias(radius), *extent(cols)))
        points = points.select("part", *cols)
        a, b = _side(boxes, "a", dims, "whole", "part", radius), _side(boxes, "b", dims, "whole", "part")
        least, most = _distances(dims)
        closer = materialize(
            undecided.join(a, F.col("a") == F.col("awhole")).join(b, F.col("b") == F.col("bwhole")).where(least <= F.col(f"a{radius}"))
            .select("src", "dst", F.col("apart").alias("a"), F.col("bpart").alias("b"), (most <= F.col(f"a{radius}") * (1 + slack)).alias("sure")))
        boxes = boxes.drop("whole")
        linked = closer.where("sure").select("src", "dst").distinct()
        found = linked if found is None else found.union(linked)
        undecided = join_on(closer.where("not sure").drop("sure"), linked, ["src", "dst"], "left_anti", null_safe=False)
    return found
