"""A uniform random order of all rows, dealt into shards of exactly known sizes.

Shuffling rows by a random key leaves shards of uneven size. Here the numbers come first: how many
rows each stored partition gives to each target is drawn from the law that a random permutation of
all rows would follow (a hypergeometric matrix, whose row and column sums are fixed). Every
partition then permutes its rows and deals them out by its row of the matrix, and every target
permutes what it receives. Together this is a uniform permutation, though no task ever sees more
than one partition or one target.

No task needs the whole matrix. The partitions are the leaves of a tree, and each branching splits
the targets' seats between its two halves with a random generator of its own. A task walks from the
root to its partition and draws only what it meets on the way. All draws depend on the seed and on
stored positions alone, so a task that runs again deals the same rows to the same places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: numpy draws hypergeometric numbers for populations below this; larger ones are halved first.
POPULATION = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from good + bad ones are good, for populations of any size.

    Inverts the distribution within 12 standard deviations of its mean; the rest is below what a
    double can tell from 0.
    """
    total = good + bad
    mean = draws * good / total
    reach = 12 * math.sqrt(mean * (bad / total) * (total - draws) / max(total - 1, 1)) + 2
    k = np.arange(max(0, draws - bad, int(mean - reach)), min(good, draws, int(mean + reach)) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    upto = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(np.searchsorted(upto, rng.random() * upto[-1], "right"), len(k) - 1)])


def _split(rng: np.random.Generator, seats: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows take seats of each target, when all free seats are equally likely."""
    total = int(seats.sum())
    if len(seats) == 1:
        return np.array([rows])
    if total < POPULATION:
        return rng.multivariate_hypergeometric(seats, rows, method="marginals")
    middle = len(seats) // 2
    first = int(seats[:middle].sum())
    left = _draw(rng, first, total - first, rows)
    return np.concatenate((_split(rng, seats[:middle], left), _split(rng, seats[middle:], rows - left)))


def dealt(sizes: np.ndarray, seats: np.ndarray, source: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that partition ``source`` gives to each target, and rows that earlier partitions give."""
    upto = np.concatenate(([0], np.cumsum(sizes)))
    low, high, before = 0, len(sizes), np.zeros_like(seats)
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(np.random.default_rng([seed, 0, low, high]), seats, int(upto[middle] - upto[low]))
        if source < middle:
            high, seats = middle, left
        else:
            low, seats, before = middle, seats - left, before + left
    return seats, before


def even(total: int, parts: int) -> np.ndarray:
    """``total`` as ``parts`` whole numbers that differ by one at most, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts)


def shuffle(df: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot``, their place in it, gapless from 0.

    Every permutation of the rows over all places is equally likely; shards differ by one row at
    most. Rows come partitioned by shard and ordered by slot, in ``spark.sql.shuffle.partitions``
    targets or a few more, so that the shards can be written as they are. Nulls, empty texts and
    repeated rows are rows like any others. An empty table gives an empty result. Columns called
    shard or slot are replaced.
    """
    spark = df.sparkSession
    # Positions are stored with the rows: a partition that is read again may come in other splits.
    number = F.monotonically_increasing_id()
    stored = materialize(df.select(F.struct("*").alias("row"), number.alias("number")).select(
        "row", F.shiftright("number", 33).cast("int").alias("part"), F.col("number").bitwiseAND((1 << 33) - 1).alias("place")))
    # One number for each partition comes to the driver, and goes to all tasks.
    counted = sorted((r["part"], r["count"]) for r in stored.groupBy("part").count().collect())
    parts = np.array([p for p, _ in counted], np.int64)
    sizes = np.array([n for _, n in counted], np.int64)
    each = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    seats = np.concatenate([even(n, each) for n in even(int(sizes.sum()), shards)])
    starts = np.concatenate([np.cumsum(s) - s for s in seats.reshape(shards, each)])

    # A task reads its rows in order, so it only remembers the partition and the target it is at.
    at_part, at_target = {}, {}

    def source(part: int) -> tuple[np.ndarray, ...]:
        if part not in at_part:
            at_part.clear()
            index = int(np.searchsorted(parts, part))
            gives, before = dealt(sizes, seats, index, seed)
            upto = np.cumsum(gives)
            at_part[part] = np.random.default_rng([seed, 1, part]).permutation(sizes[index]), upto, before - (upto - gives)
        return at_part[part]

    @F.arrow_udf("target int, seat long")
    def deal(part: pa.Array, place: pa.Array) -> pa.Array:
        part, place = part.to_numpy(), place.to_numpy()
        target, seat = np.zeros(len(part), np.int32), np.zeros(len(part), np.int64)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            order, upto, shift = source(int(p))
            at = order[place[rows]]
            target[rows] = np.searchsorted(upto, at, "right")
            seat[rows] = at + shift[target[rows]]
        return pa.StructArray.from_arrays([pa.array(target), pa.array(seat)], ["target", "seat"])

    def order_of(target: int) -> np.ndarray:
        if target not in at_target:
            at_target.clear()
            at_target[target] = np.random.default_rng([seed, 2, target]).permutation(seats[target])
        return at_target[target]

    @F.arrow_udf("long")
    def settle(target: pa.Array, seat: pa.Array) -> pa.Array:
        target, seat = target.to_numpy(), seat.to_numpy()
        slot = np.zeros(len(seat), np.int64)
        for t in np.unique(target):
            rows = np.flatnonzero(target == t)
            slot[rows] = starts[t] + order_of(int(t))[seat[rows]]
        return pa.array(slot)

    given = stored.select("row", deal("part", "place").alias("to")).select("row", "to.target", "to.seat")
    placed = given.repartitionById(len(seats), F.col("target")).select("row", "target", settle("target", "seat").alias("slot"))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")]
    return placed.sortWithinPartitions("target", "slot").select(*kept, F.floor(F.col("target") / each).cast("int").alias("shard"), "slot")
