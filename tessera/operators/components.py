"""Connected components of an undirected graph given as an edge DataFrame.

Every round rewires the edges in two steps. First each node connects its larger
neighbours to its smallest one; then each node connects its smaller neighbours, and
itself, to the smallest. Both keep the components as they are, and together they about
halve the distance to a component's smallest node, so long chains take few rounds. At the
end every node hangs on the smallest node of its component. A step is a minimum per node
(aggregated before the shuffle) joined back to the edges, so hubs and large components cost
no more than their edges.

Between rounds each partition replaces its edges by stars, which are fewer. What lies
together in a partition is thereby settled in one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, release


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _to_smallest(around: DataFrame) -> DataFrame:
    """(u, v, m): every edge with the smallest node among u and its neighbours."""
    smallest = around.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))
    return around.join(smallest, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "m").alias("m"))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by stars: its nodes, each with the smallest one it reaches."""
    parts = [(b.column(0), b.column(1)) for b in batches if b.num_rows]
    if not parts:
        return
    u, v = (pa.chunked_array(c).combine_chunks() for c in zip(*parts, strict=True))
    nodes = pa.chunked_array([u, v]).unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(c, value_set=nodes).to_numpy() for c in (u, v))
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        ra, rb = root[a], root[b]
        np.minimum.at(root, ra, rb)
        np.minimum.at(root, rb, ra)
        while (root != (up := root[root])).any():
            root = up
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(root[moved]))], ["u", "v"])


def _finished(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node that has none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        edges.select("v", F.lit(0), F.lit(1)))
    crossed = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1")
    return crossed.isEmpty()


def spanning_stars(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; ``root`` is its component's smallest node.

    ``edges`` has ``src`` and ``dst`` of one ordered type. Loops and repeated edges don't matter.
    """
    pairs = edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    kind = f"u {pairs.schema['u'].dataType.simpleString()}, v {pairs.schema['u'].dataType.simpleString()}"
    current = materialize(pairs.distinct().mapInArrow(_contract, kind))
    while not _finished(current):
        large = _to_smallest(_both_ways(current)).where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = _to_smallest(large.distinct())
        small = down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            down.select("u", F.col("m").alias("v")))
        following = materialize(small.where("u != v").distinct().mapInArrow(_contract, kind))
        release(current)
        current = following
    roots = current.select("v").distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        roots.select(F.col("v").alias("node"), F.col("v").alias("root")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a unique column ``node``; ``edges`` has ``src`` and ``dst`` between listed
    nodes. Returns (node, root); a node without edges is its own root.
    """
    found = spanning_stars(edges).select(F.col("node").alias("_node"), "root")
    return nodes.select("node").join(found, F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("root", "node").alias("root"))
