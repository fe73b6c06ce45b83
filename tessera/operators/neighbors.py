"""Exact neighbour search over numeric points: range joins and k-nearest distances.

Catalyst plans a bare distance predicate as a nested loop, so neighbour search is
written as an equi-join. Pairs are searched in blocks of limited size (see `blocks`),
so crowded regions are spread over many tasks. `range_join` uses a grid: every point
falls in a cell of side slightly wider than the radius, only adjacent cells can hold
points within the radius, and the exact distance filter runs on the candidates.

Points are *weighted distinct points*: identical feature vectors are collapsed
into one row carrying their multiplicity (``w``) and their smallest id. This keeps
a pile of identical points (for example every never-sold product, all zero after
filling) from turning into a quadratic number of pairs.

The k-nearest search has no known radius. It compares points within blocks of about
equal numbers of points (see `blocks`), so outliers and dense regions cost no more
than other points.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import euclidean
from tessera.functions.joins import join_on
from tessera.operators.blocks import nearest
from tessera.operators.boxes import cut, visits
from tessera.session import materialize, materialize_with

# Cells are this much wider than the radius so that rounding in the division can
# never put two points within the radius two cells apart.
CELL_SLACK = 1.0 + 1e-9


def _offsets(dims: int, half: bool) -> list[tuple[int, ...]]:
    """Cell offsets to probe: all 3^d, or only the zero offset and the positive half."""
    every = list(itertools.product((-1, 0, 1), repeat=dims))
    if not half:
        return every
    return [o for o in every if o >= tuple([0] * dims)]


def _cell_cols(prefix: str, dims: int) -> list[str]:
    return [f"{prefix}{j}" for j in range(dims)]


def _with_cells(df: DataFrame, cols: Sequence[str], radius_col: str, prefix: str, dims: int) -> DataFrame:
    width = F.col(radius_col) * F.lit(CELL_SLACK)
    return df.select(
        "*", *[F.floor(F.col(c) / width).cast("long").alias(f"{prefix}{j}") for j, c in enumerate(cols[:dims])]
    )


def explode_offsets(df: DataFrame, prefix: str, dims: int, half: bool) -> DataFrame:
    """Every row once for each adjacent cell.

    Spark takes the result for as small as ``df`` and would broadcast it, so joins with it ask for a merge.
    """
    # One expression text: thousands of single literals take seconds to hand over to Spark.
    rows = (", ".join([*(f"{v} AS o{j}" for j, v in enumerate(o)), f"{not any(o)} AS same"]) for o in _offsets(dims, half))
    arr = F.expr(f"array({', '.join(f'struct({row})' for row in rows)})")
    exploded = df.select("*", F.explode(arr).alias("_off"))
    return exploded.select(
        *[c for c in df.columns if not c.startswith(prefix)],
        *[(F.col(f"{prefix}{j}") + F.col(f"_off.o{j}")).alias(f"{prefix}{j}") for j in range(dims)],
        F.col("_off.same").alias("_same"),
    )


def grid_dims(cols: Sequence[str], max_dims: int = 4) -> int:
    return max(1, min(len(cols), max_dims))


def range_pairs(
    points: DataFrame,
    id_col: str,
    cols: Sequence[str],
    radius_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Every unordered pair of distinct rows within the row's radius, found once.

    ``points`` holds ``id_col`` (unique), the feature ``cols``, ``radius_col`` (the
    same value within a group) and any ``group_cols``; pairs never cross groups.
    Returns (groups..., src, dst, distance) with src < dst.
    """
    g = list(group_cols)
    distinct = points.groupBy(*g, *cols).agg(F.min(id_col).alias("pid"), F.count(F.lit(1)).alias("w"))
    blocks = cut(distinct, cols, g)
    held = distinct.select(*g, *cols, "pid")
    keyed = join_on(points.select(*g, F.col(id_col).alias("_id"), *cols, F.col(radius_col).alias("r")), held, [*g, *cols])
    placed = materialize(join_on(keyed, blocks.points.select("pid", "block"), ["pid"], null_safe=False))
    coordinates = [F.col(c).alias(f"a{j}") for j, c in enumerate(cols)]
    met = visits(placed.select(*g, F.col("_id").alias("src"), *coordinates, "r", F.col("block").alias("home")), blocks)
    targets = placed.select(F.col("block").alias("_at"), F.col("_id").alias("dst"), *[F.col(c).alias(f"_b{j}") for j, c in enumerate(cols)])
    # Two blocks meet once. The larger side never passes through the driver: it is dealt by block.
    once = met.where("block <= home").join(targets.hint("shuffle_hash"), F.col("block") == F.col("_at")).where("block < home or src < dst")
    distance = euclidean([F.col(f"a{j}") for j in range(len(cols))], [F.col(f"_b{j}") for j in range(len(cols))])
    return once.select(*g, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), distance.alias("distance"), "r").where(
        "distance <= r").drop("r")


def range_join(
    probes: DataFrame,
    targets: DataFrame,
    id_col: str,
    cols: Sequence[str],
    radius_col: str,
    group_cols: Sequence[str] = (),
    target_extra: Sequence[str] = (),
    max_grid_dims: int = 4,
) -> DataFrame:
    """For each probe row, every target row within the probe's radius (same group).

    Probes carry ``radius_col``; targets are gridded at the same width through the
    group's radius, which ``targets`` must also carry. Returns (groups..., src,
    dst, distance, *target_extra) where src is the probe id and dst the target id;
    a probe meets itself when it is also a target.
    """
    dims = grid_dims(cols, max_grid_dims)
    cells = _cell_cols("_c", dims)
    pb = _with_cells(probes.select(*group_cols, id_col, *cols, radius_col), cols, radius_col, "_c", dims)
    probe = explode_offsets(pb, "_c", dims, half=False)
    a = probe.select(
        *[F.col(g).alias(f"_ga{i}") for i, g in enumerate(group_cols)],
        F.col(id_col).alias("_ida"),
        *[F.col(c).alias(f"_a{j}") for j, c in enumerate(cols)],
        F.col(radius_col).alias("_ra"),
        *cells,
    )
    tb = _with_cells(
        targets.select(*group_cols, id_col, *cols, radius_col, *target_extra), cols, radius_col, "_c", dims
    )
    b = tb.select(
        *[F.col(g).alias(f"_gb{i}") for i, g in enumerate(group_cols)],
        F.col(id_col).alias("_idb"),
        *[F.col(c).alias(f"_b{j}") for j, c in enumerate(cols)],
        *[F.col(c).alias(f"_d{c}") for c in cells],
        *[F.col(c).alias(f"_x_{c}") for c in target_extra],
    )
    cond = [F.col(c) == F.col(f"_d{c}") for c in cells]
    cond += [F.col(f"_ga{i}").eqNullSafe(F.col(f"_gb{i}")) for i in range(len(group_cols))]
    dist = euclidean([F.col(f"_a{j}") for j in range(len(cols))], [F.col(f"_b{j}") for j in range(len(cols))])
    joined = a.hint("merge").join(b, cond).select(
        *[F.col(f"_ga{i}").alias(g) for i, g in enumerate(group_cols)],
        F.col("_ida").alias("src"),
        F.col("_idb").alias("dst"),
        dist.alias("distance"),
        F.col("_ra"),
        *[F.col(f"_x_{c}").alias(c) for c in target_extra],
    )
    return joined.where(F.col("distance") <= F.col("_ra")).drop("_ra")


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """(src, distance, _from, _upto): the ranks up to k that each candidate (src, dst, distance, w) fills.

    A point of weight w fills w ranks, so the k nearest different points are enough. Fails if a
    point has fewer than k.
    """
    order = Window.partitionBy("src").orderBy(F.col("src") != F.col("dst"), "distance", "dst")
    near = candidates.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k)
    upto = F.sum("w").over(Window.partitionBy("src").orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0))
    filled = near.withColumn("_cum", upto).where(F.col("_cum") - F.col("w") < k).select(
        "src", "distance", (F.col("_cum") - F.col("w") + 1).cast("int").alias("_from"), F.least("_cum", F.lit(k)).cast("int").alias("_upto"))
    stored, seen = materialize_with(filled, F.count_if(F.col("_from") == 1).alias("begun"), F.count_if(F.col("_upto") == k).alias("full"))
    if seen["begun"] != seen["full"]:
        raise TooFewPointsError(f"k-nearest search: a group has fewer than {k} points")
    return stored


def knn_distances(distinct: DataFrame, cols: Sequence[str], k: int, group_cols: Sequence[str] = (), probes: DataFrame | None = None,
                  slack: float = 0.0) -> DataFrame:
    """Distances from each weighted distinct point to its k nearest points, itself first.

    ``distinct`` is (groups..., pid, w, cols...). Returns (groups..., pid, rank,
    distance) for ranks 1..k: a point of multiplicity w holds distance 0 at ranks
    1..w, and a neighbour of multiplicity m fills m consecutive ranks. Every group
    must hold at least k points in total. ``probes`` (rows of ``distinct``)
    limits which points are searched for; they are still compared with all. With
    ``slack``, a distance may be too large by that share of it, but never too small.
    """
    g = list(group_cols)
    wanted = distinct if probes is None else join_on(distinct, probes.select(*g, "pid"), ["pid", *g], "left_semi")
    found = _ranked(nearest(wanted, distinct, cols, k, g, slack), k)
    out = found.select(F.col("src").alias("pid"), F.explode(F.sequence("_from", "_upto")).alias("rank"), "distance")
    if g:
        out = join_on(out, distinct.select("pid", *g), ["pid"], null_safe=False)
    return out.select(*g, "pid", "rank", "distance")


class TooFewPointsError(ValueError):
    """There are fewer points than neighbours asked for."""


def require_points(n: int, k: int, what: str) -> None:
    if n < k:
        raise TooFewPointsError(f"{what}: {n} points, fewer than the {k} the neighbour search needs")
