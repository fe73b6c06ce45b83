"""The best documents for each query by shared words, found exactly in trees of balls.

A document is a sparse vector with a weight for each of its terms, and its score for a query is an
inner product of whole numbers. Tasks arrange their documents in trees. Every node keeps the
centroid of its documents and, for each group of terms, the radius of the ball around the centroid
that holds them all. No document below a node can score more than the centroid does, plus radius
times query length in every group. The search opens the node with the highest such bound first and
ends when no bound reaches the worst of the best documents found so far, also in earlier trees of
the task. One radius for all terms would hardly exclude anything, since documents lie far apart in
thousands of dimensions.

Queries are taken in blocks of a bounded number of different terms, and documents are read once
for the statistics and once for the search of each block.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.flat import owners, runs, slices, span_hashes
from tessera.llm.frames import map_batches, narrow
from tessera.session import materialize, work_dir

#: Different terms that a block of queries may have; a single longer query is a block of its own.
TERMS = 8192
#: Entries of the dense matrix that a tree is built from, which bounds a task's memory.
CELLS = 1 << 24
LEAF = 16
GROUPS = 1024

#: Letters and digits, and every byte of a character beyond ASCII.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
IS_TERM[128:] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term, with A-Z as lower case, and each text's first term."""
    starts, stops, first = runs(IS_TERM[data], offsets)
    return span_hashes(LOWER[data], starts, stops), first


def query_blocks(queries: DataFrame, text: str, key: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and different terms of the queries, in blocks, read through the driver one by one."""
    keys, terms, seen = [], [], set()
    for row in narrow(queries, key, text).toLocalIterator():
        for _, _, data, offsets in slices(pa.array([row[1]], pa.string())):
            own = np.unique(term_hashes(data, offsets)[0])
            if keys and len(seen.union(own.tolist())) > TERMS:
                yield keys, terms
                keys, terms, seen = [], [], set()
            keys.append(row[0])
            terms.append(own)
            seen.update(own.tolist())
    if keys:
        yield keys, terms


def term_counts(docs: DataFrame, vocabulary: np.ndarray, text: str, key: str) -> DataFrame:
    """(id, n, terms, counts): how many terms a text has, and how often it has those of the vocabulary."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, last, data, offsets in slices(batch.column(1)):
            hashes, at = term_hashes(data, offsets)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            pairs, counts = np.unique(owners(at)[known] * len(vocabulary) + place[known], return_counts=True)
            starts = pa.array(np.searchsorted(pairs, np.arange(last - first + 1) * len(vocabulary)).astype(np.int32))
            yield {"id": batch.column(0)[first:last], "n": np.diff(at),
                   "terms": pa.ListArray.from_arrays(starts, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                   "counts": pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))}

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(narrow(docs, key, text), run, f"id {kind}, n long, terms array<int>, counts array<int>")


@dataclass
class Tree:
    """Balls around documents that lie in ``rows`` in the order of the leaves."""

    rows: np.ndarray
    spans: list[tuple[int, int]]
    children: list[tuple[int, int] | None]
    centroids: np.ndarray
    radii: np.ndarray


def grow(vectors: np.ndarray, weights: np.ndarray, group: np.ndarray) -> Tree:
    """Halve the documents between two that lie far apart, until few are left together.

    A term's distance counts by the root of its weight, which spreads the weight evenly over the
    two sides of a product.
    """
    scale = np.sqrt(np.maximum(weights, 1)).astype(np.float32)
    scaled = vectors * scale
    length = np.einsum("ij,ij->i", scaled, scaled)
    by_group = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    rows = np.arange(len(vectors))
    spans, children, centroids, radii = [(0, len(rows))], [], [], []
    while len(children) < len(spans):
        low, high = spans[len(children)]
        own = rows[low:high]
        centre = scaled[own].mean(0, dtype=np.float64)
        away = np.square(scaled[own] - centre.astype(np.float32))[:, by_group]
        # A little more than measured covers the rounding of single precision.
        radii.append(np.sqrt(np.add.reduceat(away, cuts, axis=1).max(0)) * 1.0001 + float(scale.max()))
        centroids.append(centre)
        if high - low <= LEAF:
            children.append(None)
            continue
        one = own[np.argmax(length[own] - 2 * (scaled[own] @ scaled[own[0]]))]
        from_one = length[own] - 2 * (scaled[own] @ scaled[one])
        two = own[np.argmax(from_one)]
        rows[low:high] = own[np.argsort(from_one - length[own] + 2 * (scaled[own] @ scaled[two]), kind="stable")]
        middle = (low + high) // 2
        children.append((len(spans), len(spans) + 1))
        spans += [(low, middle), (middle, high)]
    return Tree(rows, spans, children, np.array(centroids), np.array(radii))


def search_tree(tree: Tree, vectors: np.ndarray, ids: list, bounds: np.ndarray, terms: np.ndarray,
                weights: np.ndarray, best: list[tuple[int, object]], k: int) -> None:
    """Put documents into ``best``, the sorted (minus score, id) of the k best so far."""
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        if len(best) == k and -bound < -best[-1][0]:
            return
        if tree.children[node] is not None:
            for child in tree.children[node]:
                heapq.heappush(open_nodes, (-bounds[child], child))
            continue
        low, high = tree.spans[node]
        scores = vectors[low:high, terms].astype(np.int64) @ weights
        for at in np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1)):
            entry = (-int(scores[at]), ids[low + at])
            if len(best) < k or entry < best[-1]:
                insort(best, entry)
                del best[k:]


def _search_block(docs: DataFrame, keys: list, terms: list[np.ndarray], k: int, text: str, key: str) -> DataFrame:
    """(query, score, id): the best of every task for each query, by the query's number in the block."""
    vocabulary = np.unique(np.concatenate(terms))
    kind = docs.schema[key].dataType.simpleString()
    if not len(vocabulary):
        return docs.select(F.lit(0).alias("query"), F.lit(0).cast("long").alias("score"), F.col(f"`{key}`").alias("id")).limit(0)
    stored = materialize(term_counts(docs, vocabulary, text, key))
    rows, total = stored.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * rows + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # Frequent terms share their group with rare ones only.
    group = np.argsort(np.argsort(-holding, kind="stable")) % GROUPS
    wanted = [np.searchsorted(vocabulary, own) for own in terms]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in wanted]
        root = np.sqrt(np.maximum(weights, 1).astype(np.float64))
        # A query's entries, divided by what the documents' entries are multiplied with.
        queries, lengths = np.zeros((len(wanted), len(weights))), np.zeros((len(wanted), int(group.max()) + 1))
        for q, own in enumerate(wanted):
            queries[q, own] = weights[own] / root[own]
            lengths[q] = np.sqrt(np.bincount(group[own], queries[q, own] ** 2, lengths.shape[1]))
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column("id").is_valid(), pc.greater(pc.list_value_length(batch.column("terms")), 0)))
            step = max(LEAF, CELLS // len(weights))
            for part in (batch[at:at + step] for at in range(0, batch.num_rows, step)):
                n, ids = part.column("n").to_numpy(), part.column("id").to_pylist()
                owner = np.repeat(np.arange(len(n)), pc.list_value_length(part.column("terms")).to_numpy())
                times = part.column("counts").flatten().to_numpy().astype(np.int64)
                norm = 10 + (90 * n * rows) // total
                vectors = np.zeros((len(n), len(weights)), np.float32)
                # Below 2^24, so single precision holds these whole numbers exactly.
                vectors[owner, part.column("terms").flatten().to_numpy()] = (10**9 * times) // (1000 * times + 8 * norm[owner])
                tree = grow(vectors, weights, group)
                vectors, ids = vectors[tree.rows], [ids[i] for i in tree.rows]
                bounds = (queries @ tree.centroids.T + lengths @ tree.radii.T) * (1 + 1e-9)
                for q, own in enumerate(wanted):
                    search_tree(tree, vectors, ids, bounds[q], own, weights[own], best[q], k)
        found = [(q, -score, i) for q, entries in enumerate(best) for score, i in entries]
        if found:
            columns = list(zip(*found, strict=True))
            yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], batch.schema.field("id").type)],
                                  ["query", "score", "id"])

    return stored.mapInArrow(run, f"query int, score long, id {kind}")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
           query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """(query key, rank, key, score): the k documents that score highest for each query.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z as lower
    case. Rare terms weigh more, repeats add less and less, and long texts count less. Equal scores
    rank by ascending key, repeated documents one by one. Documents that share no term with a query
    don't appear, nor do those without a key, though they count in the statistics. Null and empty
    texts have no terms, and empty tables give an empty result. Repeated queries are answered each.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "search")
    types = (queries.schema[query_key].dataType.simpleString(), docs.schema[key].dataType.simpleString())
    schema = f"query_key {types[0]}, rank int, id {types[1]}, score long"
    paths = []
    for number, (keys, terms) in enumerate(query_blocks(queries, query_text, query_key)):
        found = _search_block(docs, keys, terms, k, text, key)
        # Each task's best first meet in some share of the tasks, so that no query gathers them all at once.
        first = ["score", "id"]
        order = [F.desc("score"), F.asc("id")]
        shares = found.withColumn("share", F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(64)))
        some = shares.withColumn("at", F.row_number().over(Window.partitionBy("query", "share").orderBy(*order))).where(F.col("at") <= k)
        ranked = some.select("query", *first).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(keys)), f"number int, query_key {types[0]}")
        paths.append(f"{folder}/{number}")
        ranked.join(F.broadcast(names), F.col("query") == F.col("number")).select("query_key", "rank", "id", "score").write.parquet(paths[-1])
    result = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return result.select(F.col("query_key").alias(query_key), "rank", F.col("id").alias(key), "score")
