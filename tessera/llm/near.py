"""Near duplicates: a similarity join on word n-grams through MinHash bands.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.8.

1. Texts with the same set of shingles form one class; only its representative goes on.
2. Each band is a short sequence of MinHash values. Representatives with an equal band stand next
   to each other in sorted order, so a sorted pass links them, and no group is ever gathered.
   `prefix_length` chooses the longest sequence with which texts at the threshold still meet in
   some band with the wanted probability; it is the same for all texts.
3. Connected candidates form clusters. A cluster is cut into blocks of bounded size, and every
   pair of blocks is compared exactly in a task of its own, by products of shingle matrices. A
   task returns each text's number of links and its group, never the pairs.
4. Connected links give the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow
from tessera.operators.components import spanning_stars
from tessera.session import materialize, release

SHINGLE = 5
TREES = 32
LONGEST_PREFIX = 12
#: A block's shingles, each text counting as `TEXT_COST` more: this bounds both the shingles that a
#: task compares and the texts, whose number squared is the size of its matrices.
BLOCK_SHINGLES = 1 << 17
TEXT_COST = 256
HASH_BITS = 44


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix with which texts of this similarity meet with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text begins in them.

    A text with fewer words than a shingle has one shingle, of all its words; one without words
    has none.
    """
    starts, stops, first = flat.words(data, offsets)
    word = flat.span_hashes(data, starts, stops)
    text = flat.owners(first)
    window = flat.windows(word, size)
    whole = text[:len(window)] == text[len(word) - len(window):]
    owner, value = text[:len(window)][whole], window[whole]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(short):
        spans = flat.span_hashes(word, first[short], first[short + 1])
        owner, value = np.concatenate((owner, short)), np.concatenate((value, spans))
    keyed = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | value >> np.uint64(64 - HASH_BITS))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
    edges = np.searchsorted(keyed, np.arange(len(offsets), dtype=np.uint64) << np.uint64(HASH_BITS))
    return (keyed & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64), edges


def _minima(values: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values for every text that has shingles."""
    x = (flat.mix(values.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(5).integers(0, 1 << 31, (2, count)).astype(np.uint32)
    out = np.empty((len(first), count), np.uint32)
    hashed = np.empty_like(x)
    for k in range(count):
        np.multiply(x, factors[0, k] * np.uint32(2) + np.uint32(1), out=hashed)
        hashed ^= factors[1, k]
        out[:, k] = np.minimum.reduceat(hashed, first)
    return out


def signatures(df: DataFrame, text: str, key: str, prefix: int, trees: int = TREES) -> DataFrame:
    """(id, n, digest, labels): number and digest of a text's shingles, and its prefix in every tree."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            values, first = shingles(data, offsets)
            n = np.diff(first)
            full = np.flatnonzero(n)
            labels = np.zeros((b - a, trees), np.int64)
            if len(full):
                minima = _minima(values, first[:-1][full], trees * prefix).astype(np.uint64).reshape(len(full), trees, prefix)
                label = np.arange(trees, dtype=np.uint64)[None, :].repeat(len(full), 0)
                for k in range(prefix):
                    label = flat.mix(label * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, k])
                labels[full] = label.astype(np.int64)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(flat.mix(values.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)))
            yield {"id": batch.column("id")[a:b], "n": n, "digest": (total[first[1:]] - total[first[:-1]]).astype(np.int64),
                   "labels": pa.ListArray.from_arrays(np.arange(0, trees * (b - a) + 1, trees, dtype=np.int32), labels.ravel())}

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("id"), F.col(text).alias("text")), run,
                       f"id {kind}, n long, digest long, labels array<long>")


def _link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link rows of one label, in sorted order, to the first of them in this partition.

    The partition's first and last labels may go on in others: their first rows are returned
    with the label, and linked afterwards.
    """
    label = head = None
    for batch in batches:
        labels, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(ids):
            continue
        new = np.append(labels[0] != label, labels[1:] != labels[:-1])
        at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        heads = np.where(at < 0, head if head is not None else 0, ids[at])
        same = heads != ids
        edges = [(ids[same], heads[same], np.zeros(same.sum(), np.int64), np.zeros(same.sum(), bool))]
        if label is None:
            edges.append((ids[:1], ids[:1], labels[:1], np.ones(1, bool)))
        label, head = labels[-1], heads[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*edges, strict=True)], ["src", "dst", "label", "open"])
    if label is not None:
        yield pa.RecordBatch.from_arrays([pa.array([head]), pa.array([head]), pa.array([label]), pa.array([True])], ["src", "dst", "label", "open"])


def candidates(labelled: DataFrame) -> DataFrame:
    """(src, dst) edges that connect all rows of (label, id) with a common label."""
    linked = materialize(
        labelled.select("label", "id").repartitionByRange("label", "id").sortWithinPartitions("label", "id")
        .mapInArrow(_link_neighbours, "src long, dst long, label long, open boolean"))
    # Two rows a partition at most.
    ends = linked.where("open")
    first = ends.groupBy(F.col("label").alias("_label")).agg(F.min("dst").alias("first"))
    return linked.where("not open").select("src", "dst").unionAll(
        ends.join(first, F.col("label") == F.col("_label")).select("src", F.col("first").alias("dst")))


def links(values: np.ndarray, first: np.ndarray, similarity: float) -> np.ndarray:
    """Matrix of the texts that are similar enough, from their distinct shingles."""
    n = len(first) - 1
    size = np.diff(first)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    text = flat.owners(first)
    shared = count[column] > 1
    # Number the shared shingles anew, and go through them a bounded number at a time.
    number = np.cumsum(count > 1) - 1
    column, text = number[column[shared]], text[shared]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    common = np.zeros((n, n), np.float32)
    width = max(256, (1 << 21) // n)
    total = int((count > 1).sum())
    for a in range(0, total, width):
        i, j = np.searchsorted(column, (a, a + width))
        part = np.zeros((n, min(width, total - a)), np.float32)
        part[text[i:j], column[i:j] - a] = 1
        common += part @ part.T
    # c >= s * (a + b - c), written so that only one more matrix is made.
    common *= np.float32(1 + similarity)
    scaled = (similarity * size).astype(np.float32)
    near = common + np.float32(0.01) >= scaled[:, None] + scaled[None, :]
    np.fill_diagonal(near, False)
    return near


def _groups(near: np.ndarray) -> np.ndarray:
    """The smallest text that each one is connected to."""
    n = len(near)
    label = np.arange(n)
    while True:
        after = np.minimum(label, np.where(near, label[None, :], n).min(1))
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _compare(similarity: float):
    """Compare the texts of every run of rows with one (cluster, i, j)."""

    def group(rows: pa.Table) -> Iterator[dict]:
        texts = rows["text"].combine_chunks()
        parts = [shingles(data, offsets) for _, _, data, offsets in flat.slices(texts)]
        first = np.concatenate([[0], *(np.diff(f) for _, f in parts)]).cumsum()
        near = links(np.concatenate([v for v, _ in parts]), first, similarity)
        if rows["i"][0] != rows["j"][0]:  # each block is compared with itself elsewhere
            block = rows["block"].to_numpy()
            near &= block[:, None] != block[None, :]
        linked = np.flatnonzero(near.any(1))
        if len(linked):
            ids = rows["id"].to_numpy()
            yield {"id": ids[linked], "root": ids[_groups(near)[linked]],
                   "texts": near.sum(1)[linked], "links": (near @ rows["copies"].to_numpy())[linked]}

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("cluster", "i", "j")])
            if not len(keys):
                continue
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if held and tuple(keys[a]) != last:
                    yield from finish(held)
                    held = []
                held.append(batch[a:b])
                last = tuple(keys[a])
        if held:
            yield from finish(held)

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in group(pa.Table.from_batches(held)):
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in out.values()], list(out))

    return over


def classes(df: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8,
            recall: float = 0.9999) -> DataFrame:
    """One row per text: key, class_id, n_links, n_texts.

    class_id is the smallest key among the texts connected by links; n_links is the number of
    other rows at ``similarity`` or more, and n_texts the number of different shingle sets among
    them. Keys are integers. Texts without words (null and empty ones included) have no links and
    are their own class. A row without a key takes part in nothing and has a null class; rows that
    repeat a key and its text count as copies.
    """
    docs = narrow(df, key, text)
    signed = materialize(signatures(docs, text, key, prefix_length(similarity, recall)))
    full = signed.where("n > 0 and id is not null")
    sets = materialize(full.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    chosen = full.join(sets.select(F.col("first")), F.col("id") == F.col("first")).select("id", F.explode("labels").alias("label"))
    clusters = materialize(spanning_stars(candidates(chosen)).select("node", F.col("root").alias("cluster")))

    member = clusters.join(sets, F.col("node") == F.col("first")).select("node", "cluster", "n", "copies")
    blocks = member.groupBy(F.col("cluster").alias("_cluster")).agg(F.ceil(F.sum(F.col("n") + TEXT_COST) / BLOCK_SHINGLES).alias("blocks"))
    placed = member.join(blocks, F.col("cluster") == F.col("_cluster")).select(
        "node", "cluster", "copies", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    # A block meets itself (only if it is alone, or as i = j) and every other block.
    paired = (
        placed.join(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), F.col("node") == F.col("id"))
        .select("id", "text", "cluster", "copies", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "id")
        .select("id", "text", "cluster", "copies", "block", "i", "j")
    )
    linked = materialize(paired.mapInArrow(_compare(similarity), "id long, root long, texts long, links long"))
    counted = linked.groupBy(F.col("id").alias("_id")).agg(F.sum("texts").alias("texts"), F.sum("links").alias("links"))
    joined = spanning_stars(linked.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    of_set = (
        sets.join(counted, F.col("first") == F.col("_id"), "left").join(joined, F.col("first") == F.col("node"), "left")
        .select(F.col("digest").alias("_digest"), F.col("n").alias("_n"), F.coalesce("root", "first").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("texts", F.lit(0)).alias("n_texts"))
    )
    with_words = full.select("id", "digest", "n").join(of_set, (F.col("digest") == F.col("_digest")) & (F.col("n") == F.col("_n")))
    without = signed.where("n = 0 or id is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(0).cast("long").alias("n_texts"))
    release(clusters)
    return with_words.select("id", "class_id", "n_links", "n_texts").unionAll(without).withColumnRenamed("id", key)
