"""Neighbour search in blocks of points that lie together.

Points are cut along one axis after the other, at quantiles, until a block has few of them. Blocks
are small where points are dense and wide where they are sparse. A point is compared with its own
block first. It then visits only those other blocks whose box may hold something for it, which are
few, so the rows that are sent grow with the points. All comparisons of a block's points with its
visitors are made in one task, on arrays. Neighbours are counted there by halving the block, so that
a point is compared only with those near the edge of its radius.

Distances are computed with the same operations in the same order as `euclidean`, so they are equal to
the last bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.joins import join_on
from tessera.operators.boxes import FULL, Blocks, cut, visits
from tessera.session import materialize

#: Distances that a task holds at once.
AT_ONCE = 1 << 20
#: So few points are compared one by one when neighbours are counted.
SINGLE = 32
#: Blocks in which neighbours are counted, roughly.
MOST_BLOCKS = 128


def _axes(table: pa.Table, name: str, dims: int) -> list[np.ndarray]:
    return [table.column(f"{name}{j}").to_numpy() for j in range(dims)]


def _distances(points: Sequence[np.ndarray], seekers: Sequence[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """Distances of some probes after the other (rows) to all points (columns); both have an array for each axis."""
    step = max(1, AT_ONCE // max(len(points[0]), 1))
    for start in range(0, len(seekers[0]), step):
        rows, total = slice(start, start + step), None
        for p, a in zip(points, seekers, strict=True):
            gap = a[rows, None] - p[None, :]
            gap *= gap
            total = gap if total is None else np.add(total, gap, out=total)
        yield rows, np.sqrt(total, out=total)


def _in_blocks(probes: DataFrame, blocks: Blocks, search, schema: str) -> DataFrame:
    """Run ``search`` on the probes and the points of each block."""
    points = blocks.points.select("block", F.col("pid").alias("dst"), F.col("w"), *[F.col(c).alias(f"p{j}") for j, c in enumerate(blocks.cols)])
    return probes.groupBy("block").cogroup(points.groupBy("block")).applyInArrow(search, schema)


def _search_nearest(dims: int, k: int):
    def search(probes: pa.Table, points: pa.Table) -> pa.Table:
        src, limit = probes.column("src").to_numpy(), probes.column("r").to_numpy()
        dst, w = points.column("dst").to_numpy(), points.column("w").to_numpy()
        found = []
        few = min(k, len(dst))
        for rows, distance in _distances(_axes(points, "p", dims), _axes(probes, "a", dims)) if few else ():
            # A point comes first in its own neighbourhood, also where others are too close to tell apart.
            distance[src[rows, None] == dst[None, :]] = -1.0
            best = np.argpartition(distance, few - 1, axis=1)[:, :few]
            near = np.take_along_axis(distance, best, axis=1)
            order = np.argsort(near, axis=1)
            best, near = np.take_along_axis(best, order, axis=1), np.maximum(np.take_along_axis(near, order, axis=1), 0.0)
            enough = np.cumsum(w[best], axis=1) >= k
            r = np.where(enough.any(axis=1), near[np.arange(len(near)), enough.argmax(axis=1)], np.inf)
            r = np.minimum(r, limit[rows])
            at, rank = np.nonzero(near <= r[:, None])
            found.append((src[rows][at], dst[best[at, rank]], near[at, rank], w[best[at, rank]], r[at]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, t) for t in ("i8", "i8", "f8", "i8", "f8")]
        return pa.table(dict(zip(("src", "dst", "distance", "w", "r"), columns, strict=True)))

    return search


def nearest(probes: DataFrame, points: DataFrame, cols: Sequence[str], k: int, groups: Sequence[str] = (), slack: float = 0.0) -> DataFrame:
    """(src, dst, distance, w): for each probe the points that can be among its k nearest, itself included.

    ``points`` is (groups..., pid, w, cols...) with different points only; ``probes`` are some of its
    rows. Every group must hold a weight of k. With ``slack``, a probe doesn't visit blocks that could
    make its distances smaller by that share at most.
    """
    dims, blocks = len(cols), cut(points, cols, groups)
    coordinates = [F.col(c).alias(f"a{j}") for j, c in enumerate(cols)]
    seekers = blocks.points if probes is points else join_on(blocks.points, probes.select("pid"), ["pid"], "left_semi", null_safe=False)
    seekers = seekers.select(F.col("pid").alias("src"), *coordinates, F.col("wide").alias("r"), "block")
    schema = "src long, dst long, distance double, w long, r double"
    own = materialize(_in_blocks(seekers, blocks, _search_nearest(dims, k), schema))
    reached = own.where("src = dst").select(F.col("src").alias("_src"), F.col("r").alias("_r"))
    widened = seekers.join(reached, F.col("src") == F.col("_src")).select("src", *[f"a{j}" for j in range(dims)], F.col("_r").alias("r"), F.col("block").alias("home"))
    others = visits(widened, blocks).where((F.col("block") != F.col("home")) & (F.col("least") * (1 + slack) <= F.col("r")))
    found = _in_blocks(others.select("src", *[f"a{j}" for j in range(dims)], "r", "block"), blocks, _search_nearest(dims, k), schema)
    return own.drop("r").unionByName(found.drop("r"))


def _add_weights(held: np.ndarray, seekers: Sequence[np.ndarray], radius: np.ndarray, points: Sequence[np.ndarray], w: np.ndarray) -> None:
    """Add to ``held`` the weight of the points within each probe's radius.

    Points that lie inside as a whole, or outside, aren't compared one by one. Otherwise they are
    halved along their longest side, for those probes that need it.
    """
    least, most = np.zeros(len(held)), np.zeros(len(held))
    for p, a in zip(points, seekers, strict=True):
        below, above = p.min() - a, a - p.max()
        least += np.maximum(np.maximum(below, above), 0.0) ** 2
        most += np.maximum(-below, -above) ** 2
    inside = np.sqrt(most) <= radius
    held[inside] += w.sum()
    edge = np.flatnonzero(~inside & (np.sqrt(least) <= radius))
    if not len(edge):
        return
    seekers, radius, found = [a[edge] for a in seekers], radius[edge], np.zeros(len(edge), "i8")
    if len(w) <= SINGLE:
        for rows, distance in _distances(points, seekers):
            found[rows] = (distance <= radius[rows, None]) @ w
    else:
        order = np.argpartition(max(points, key=np.ptp), len(w) // 2)
        for half in (order[:len(w) // 2], order[len(w) // 2:]):
            _add_weights(found, seekers, radius, [p[half] for p in points], w[half])
    held[edge] += found


def _search_counts(dims: int):
    def search(probes: pa.Table, points: pa.Table) -> pa.Table:
        held = np.zeros(probes.num_rows, "i8")
        if points.num_rows:
            _add_weights(held, _axes(probes, "a", dims), probes.column("r").to_numpy(), _axes(points, "p", dims), points.column("w").to_numpy())
        return pa.table({"src": probes.column("src"), "held": held})

    return search


def weights_within(points: DataFrame, cols: Sequence[str], radius: str, groups: Sequence[str] = (), full: int = FULL) -> DataFrame:
    """(pid, held): the weight of all points within ``radius`` of each point, itself included.

    A block that lies inside the radius counts as a whole. Blocks have ``full`` points, or more if
    there would be too many of them otherwise, so a point visits a limited number.
    """
    dims = len(cols)
    blocks = cut(points, cols, groups, max(full, points.count() // MOST_BLOCKS))
    probes = join_on(blocks.points, points.select("pid", F.col(radius).alias("r")), ["pid"], null_safe=False).select(
        F.col("pid").alias("src"), *[F.col(c).alias(f"a{j}") for j, c in enumerate(cols)], "r", F.col("block").alias("home"))
    met = visits(probes, blocks)
    inside = met.where("most <= r").select("src", F.col("w").alias("held"))
    edge = met.where("most > r").select("src", *[f"a{j}" for j in range(dims)], "r", "block")
    counted = _in_blocks(edge, blocks, _search_counts(dims), "src long, held long")
    return inside.unionByName(counted).groupBy(F.col("src").alias("pid")).agg(F.sum("held").alias("held"))
