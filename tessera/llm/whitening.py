"""Whitened embeddings: uncorrelated components of equal variance, from a Cholesky factor.

Three passes over the vectors collect sums, the scatter of the centred vectors, and the covariance
of the finished result, which shows how exact it is. Each task returns one small matrix, and these
are added up in rounds; only the last few reach the driver. There the scatter is factorised by a
Cholesky decomposition that takes the largest remaining variance first, and ends where none is left.
Jacobi rotations then make the columns of the triangular factor orthogonal: their squared lengths are
the scatter's eigenvalues and their directions its eigenvectors. Working on the factor, not on the
scatter itself, keeps small eigenvalues accurate.

Vectors become whole numbers first, so that all sums are exact and any partitioning gives the
same components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import map_batches, narrow
from tessera.session import materialize

SCALE, SHIFT = 64, 1_000_000
#: Matrices that one task adds up, and the most that the driver receives.
FAN_IN = 64
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Everything needed to whiten a vector of whole numbers."""

    rows: int
    sums: np.ndarray  # exact, per dimension
    components: np.ndarray  # unit eigenvectors as columns, largest eigenvalue first
    variances: np.ndarray  # their eigenvalues
    trace: float

    @property
    def middle(self) -> np.ndarray:
        """Whole numbers next to the mean."""
        return np.rint(self.sums / max(self.rows, 1)).astype(np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the mean, times the number of rows, has beyond `middle`; exact."""
        return self.sums - self.rows * self.middle

    def apply(self, near: np.ndarray) -> np.ndarray:
        """Whiten vectors from which `middle` has been taken."""
        return (near - self.rest / self.rows) @ (self.components / np.sqrt(self.variances))


def whole(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors of a batch as whole numbers floor(64 * c) + 1000000, and their rows.

    Left out are null vectors, those with a null or non-finite entry, and those of another length.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    size = np.diff(vectors.offsets.to_numpy())
    flat = vectors.values.slice(vectors.offsets[0].as_py(), int(size.sum())).to_numpy(zero_copy_only=False)
    fine = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
    ends = np.cumsum(size)
    good = vectors.is_valid().to_numpy(zero_copy_only=False) & (size == width) & (fine[ends] == fine[ends - size])
    rows = np.flatnonzero(good)
    entries = flat[((ends - size)[rows][:, None] + np.arange(width)).ravel()].reshape(len(rows), width)
    return np.floor(SCALE * entries).astype(np.int64) + SHIFT, rows


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors have; of equally common ones the largest."""
    row = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return row["width"] if row else 0


def add_up(df: DataFrame, width: int, one: Callable[[np.ndarray], np.ndarray]) -> tuple[int, np.ndarray | None]:
    """Number of vectors, and the sum of ``one`` over all batches of them (column ``vector``)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            x, _ = whole(batch.column(0), width)
            for at in range(0, len(x), ROWS):
                part = one(x[at:at + ROWS])
                n, total = n + len(x[at:at + ROWS]), part if total is None else total + part
        if n:
            yield pa.record_batch({"n": pa.array([n]), "total": pa.array([total.ravel()], pa.list_(pa.float64()))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).sum(0)
                n, total = n + sum(batch.column(0).to_pylist()), part if total is None else total + part
        if n:
            yield pa.record_batch({"n": pa.array([n]), "total": pa.array([total], pa.list_(pa.float64()))})

    kind = "n long, total array<double>"
    parts = materialize(df.select("vector").mapInArrow(partial, kind))
    left = parts.count()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        parts = materialize(parts.repartition(left).mapInArrow(merge, kind))
    rows = parts.collect()
    return sum(r["n"] for r in rows), np.sum([r["total"] for r in rows], axis=0) if rows else None


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """F with F @ F.T = a for a symmetric, non-negative matrix; as many columns as a has rank.

    Each step takes the largest remaining diagonal entry. Rows stay in a's order, so F is a lower
    triangle but for the order of its rows.
    """
    left, factor = a.astype(np.float64).copy(), []
    least = np.finfo(float).eps * len(a) * max(np.diag(a).max(initial=0.0), 0.0)
    for _ in range(len(a)):
        p = int(np.argmax(np.diag(left)))
        if left[p, p] <= least:
            break
        column = left[:, p] / np.sqrt(left[p, p])
        factor.append(column)
        left -= np.outer(column, column)
        left[p, :] = left[:, p] = 0
    return np.array(factor).T.reshape(len(a), len(factor))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; F @ F.T stays as it is.

    Every column meets every other one in a round robin, in which all pairs of a round are disjoint
    and rotate at once.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack((columns, np.zeros(columns.shape[1])))
    n = len(columns)
    order, moved = np.arange(n), n > 1
    while moved:
        moved = False
        for _ in range(n - 1):
            i, j = order[:n // 2], order[n // 2:][::-1]
            u, v = columns[i], columns[j]
            a, b, c = (u * u).sum(1), (v * v).sum(1), (u * v).sum(1)
            turn = np.abs(c) > 1e-15 * len(factor) * np.sqrt(a * b)
            if turn.any():
                moved = True
                i, j, u, v, a, b, c = i[turn], j[turn], u[turn], v[turn], a[turn], b[turn], c[turn]
                z = (b - a) / (2 * c)
                t = np.where(z < 0, -1.0, 1.0) / (np.abs(z) + np.hypot(1, z))
                cos = 1 / np.hypot(1, t)
                columns[i], columns[j] = cos[:, None] * (u - t[:, None] * v), cos[:, None] * (v + t[:, None] * u)
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
    return columns[:factor.shape[1]].T


def fit(df: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Learn the whitening of all usable vectors; None where there are none.

    Only vectors of the table's usual length count. Where they vary in fewer directions than they have dimensions,
    there are only that many components.
    """
    vectors = df.select(F.col(f"`{vector}`").alias("vector"))
    width = usual_length(vectors)
    n, sums = add_up(vectors, width, lambda x: x.sum(0).astype(np.float64))
    if not n:
        return None
    start = Whitening(n, np.rint(sums).astype(np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    middle, rest = start.middle, start.rest

    def scatter(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(np.float64)
        return near.T @ near

    _, total = add_up(vectors, width, scatter)
    # The vectors were centred at whole numbers, to keep the sums exact; less than half a unit is left.
    covariance = total.reshape(len(sums), -1) / n - np.outer(rest / n, rest / n)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > 0]
    return Whitening(n, start.sums, columns[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def whiten(df: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding", keep: int = 32) -> DataFrame:
    """(key, deviation, values): each usable vector's squared distance from the mean, and its components.

    ``deviation`` is the exact sum over the dimensions of (rows * x - sums)^2, and ``values`` holds
    the whitened vector's first ``keep`` components. Rows without a usable vector are left out;
    repeated rows and null keys are rows like any others.
    """
    kind = df.schema[key].dataType.simpleString()
    if model is None:
        return df.select(F.col(f"`{key}`"), F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("values")).limit(0)
    first = Whitening(model.rows, model.sums, model.components[:, :keep], model.variances[:keep], model.trace)
    middle, rest = model.middle, model.rest

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        x, rows = whole(batch.column(1), len(middle))
        if len(rows):
            near = x - middle
            values = first.apply(near)
            starts = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield {"id": batch.column(0).take(pa.array(rows)), "square": (near * near).sum(1), "cross": near @ rest,
                   "values": pa.ListArray.from_arrays(pa.array(starts), pa.array(values.ravel()))}

    done = map_batches(narrow(df, key, vector), run, f"id {kind}, square long, cross long, values array<double>")
    # rows * x - sums = rows * near - rest, so its square needs more than 64 bits only here.
    n, square, cross = (c.cast("decimal(19,0)") for c in (F.lit(model.rows), F.col("square"), F.col("cross")))
    fixed = F.lit(str(sum(int(r) ** 2 for r in rest))).cast("decimal(38,0)")
    deviation = (n * (n * square).cast("decimal(30,0)")).cast("decimal(38,0)") - (2 * n * cross).cast("decimal(38,0)") + fixed
    return done.select(F.col("id").alias(key), deviation.cast("decimal(38,0)").alias("deviation"), "values")


def identity_error(df: DataFrame, model: Whitening | None, vector: str = "embedding", keep: int = 32) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    if model is None:
        return 0.0
    first = Whitening(model.rows, model.sums, model.components[:, :keep], model.variances[:keep], model.trace)
    middle, size = model.middle, len(first.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        done = first.apply(x - middle)
        return np.vstack((done.T @ done, done.sum(0)))

    n, total = add_up(df.select(F.col(f"`{vector}`").alias("vector")), len(middle), moments)
    products, sums = total.reshape(size + 1, size)[:-1], total.reshape(size + 1, size)[-1]
    return float(np.abs(products / n - np.outer(sums / n, sums / n) - np.eye(size)).max(initial=0.0))
