"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a language, a sequence of words and an end. The model spells every word out, with a
space behind it, in bits of a Huffman code of bytes. What it expects depends on the language and
the word's beginning only, so each word of a language is scored once, in the corpus vocabulary,
and a text's log probability is a sum over its words.

* Counts: for every bit, four predictors look at what came before it in the word (the last one,
  two or three bytes, or the whole beginning; before a word stands its language) and at how often
  the bit was 0 and 1 there in the training words. All training words are counted. The tables for
  the last bytes have a fixed number of hashed slots. Whole beginnings need no table: with the
  vocabulary in the order of its codes, words that begin alike stand together. It is stored in
  blocks of neighbours, and only beginnings that go on in another block are summed up and shared.
* Mixing: the predictors' log odds are summed with weights, out of a set that the two longest
  contexts' counts choose. The weights are learned online over the vocabulary, leaving out
  the occurrence being predicted, in every partition; their mean is the model.
* Refinement: the mixed probability is corrected by how often it was right, per level and set.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.frames import map_batches
from tessera.llm.language import LanguageModel, classify
from tessera.session import materialize, release

SLOT_BITS = (16, 18, 19)
FIRST_SLOT = np.concatenate(([0], np.cumsum([1 << b for b in SLOT_BITS])))
BLOCK_WORDS = 1 << 12
BLOCK_BYTES = 1 << 18
HEAD = 1 << 20
LEVELS = 33
SETS = 12 * 4
_U = np.uint64


@dataclass(frozen=True)
class Mixer:
    """Byte codes, beginnings that several blocks share, bit counts (0s, then 1s), mixing weights and refinement."""

    lengths: np.ndarray
    codes: np.ndarray
    shared: np.ndarray = field(default_factory=lambda: np.zeros(0, _U))
    totals: np.ndarray = field(default_factory=lambda: np.zeros(0))
    counts: np.ndarray = field(default_factory=lambda: np.zeros((2, FIRST_SLOT[-1]), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((SETS, 5), [0.0, 0.05, 0.15, 0.8, 0.0]))
    refined: np.ndarray | None = None

    def aligned(self) -> np.ndarray:
        """Every byte's code from the highest bit on; their order is that of the words' codes."""
        return self.codes.astype(_U) << (64 - self.lengths).astype(_U)


@dataclass(frozen=True)
class Block:
    """Neighbours in the order of their codes: bytes, each word's first byte, languages and training occurrences."""

    data: np.ndarray
    first: np.ndarray
    language: np.ndarray
    n: np.ndarray


def huffman(frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length and bits of a Huffman code for every byte; the highest bit comes first."""
    heap = [(float(f) + 1e-3, k, [k]) for k, f in enumerate(frequency)]
    heapq.heapify(heap)
    lengths, codes = np.zeros(256, np.int64), np.zeros(256, np.int64)
    while len(heap) > 1:
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        codes[high[2]] |= 1 << lengths[high[2]]
        lengths[low[2] + high[2]] += 1
        heapq.heappush(heap, (low[0] + high[0], low[1], low[2] + high[2]))
    return lengths, codes


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, each with its space (the end of a text is a byte of its own)."""
    data = np.frombuffer(b"".join(w + b" " if w else b"\n" for w in words), np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))


def _contexts(data: np.ndarray, first: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
    """For every byte, a hash of each predictor's context."""
    size = np.diff(first)
    start = np.repeat(first[:-1], size)
    place = np.arange(len(data)) - start
    before = np.repeat(language.astype(_U) + _U(300), size)
    back = []
    for k in (1, 2, 3):
        earlier = np.concatenate((np.zeros(k, _U), data.astype(_U)))[:len(data)]
        back.append(np.where(place >= k, earlier, np.where(place == k - 1, before, _U(299))))
    prefix = flat.span_hashes(data, start, start + place) + before * _U(0xC2B2AE3D27D4EB4F)
    two = back[0] | back[1] << _U(20)
    return [flat.mix(c + _U((k + 1) << 61)) for k, c in enumerate((back[0], two, two | back[2] << _U(40), prefix))]


def _hashed(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    return (context + node * _U(0x9E3779B97F4A7C15)) * _U(0xD6E8FEB86659FD93)


def _beginnings(model: Mixer, block: Block, prefix: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each depth in the code: how many training words begin with the same bits.

    Yields the bytes whose code is that long, the code so far, the count for each of them, and
    hashes and counts of the beginnings of the block's first and last word, which may go on outside.
    """
    data, first = block.data, block.first
    size = np.diff(first)
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - first[word]
    # Compare each byte with the one at the same place of the word before.
    above = np.maximum(word - 1, 0)
    beside = (word > 0) & (block.language[word] == block.language[above]) & (place < size[above])
    aligned = model.aligned()
    apart = aligned[data] ^ aligned[data[np.where(beside, first[above] + place, 0)]]
    differs = np.concatenate(([0], np.cumsum(~beside | (apart != 0))))
    broken = ~beside | (differs[:-1] > differs[first[word]])
    apart[broken] = ~_U(0)
    length, code, n = model.lengths[data], model.codes[data], block.n.astype(float)[word]
    outer = (word == 0) | (word == len(size) - 1)
    at = np.argsort(place, kind="stable")
    for depth in range(int(model.lengths.max()) + 1):
        at = at[length[at] >= depth]
        if not len(at):
            return
        run = np.cumsum(apart[at] >> _U(64 - depth) != 0 if depth else broken[at]) - 1
        total = np.bincount(run, n[at])
        node = (code[at] >> (length[at] - depth) | 1 << depth).astype(_U)
        edge = np.flatnonzero(outer[at])
        edge = edge[np.unique(run[edge], return_index=True)[1]]
        hashes = _hashed(prefix[at[edge]], node[edge])
        if len(model.shared):
            found = np.minimum(np.searchsorted(model.shared, hashes), len(model.shared) - 1)
            met = model.shared[found] == hashes
            total[run[edge[met]]] = model.totals[found[met]]
        yield at, node, total[run], hashes, total[run[edge]]


def _bits(model: Mixer, block: Block, contexts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each place in the code: byte positions, bits, slot per hashed predictor, and how often
    training words with the same beginning went on with a 0 and with a 1."""
    length, code = model.lengths[block.data], model.codes[block.data]
    before, last = np.zeros(len(block.data)), np.zeros(len(block.data), _U)
    for depth, (at, node, total, _, _) in enumerate(_beginnings(model, block, contexts[3])):
        if depth:
            bit = code[at] >> (length[at] - depth) & 1
            slots = np.empty((3, len(at)), np.int64)
            for k in range(3):
                slots[k] = (_hashed(contexts[k][at], last[at]) >> _U(64 - SLOT_BITS[k])).astype(np.int64) + FIRST_SLOT[k]
            other = before[at] - total
            yield at, bit, slots, np.where(bit == 1, (other, total), (total, other))
        before[at], last[at] = total, node


def byte_codes(vocabulary: DataFrame) -> Mixer:
    """A model without counts: byte codes by frequency in all training words."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        data, first = _spelled(batch.column("word").to_pylist())
        if len(data):
            yield {"byte": np.arange(256), "n": np.bincount(data, np.repeat(batch.column("n").to_numpy(), np.diff(first)), 256)}

    found = map_batches(vocabulary.where("n > 0").select("word", "n"), run, "byte int, n double").groupBy("byte").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(256)
    frequency[found["byte"].to_numpy()] = found["n"].to_numpy()
    return Mixer(*huffman(frequency))


def blocks_of(vocabulary: DataFrame, model: Mixer, most: int = BLOCK_WORDS) -> DataFrame:
    """The vocabulary in the order of its codes, a block of up to ``most`` neighbours in each row.

    A word is stored as its bytes' ranks in that order. ``edges`` and ``totals`` are the beginnings
    of a block's first and last word, and their counts in the block. The blocks are shuffled, so
    that every partition gets words of all kinds.
    """
    rank = np.argsort(np.argsort(model.aligned())).astype(np.uint8)
    columns = {"path": "binary", "language": "int", "key": "long", "hash": "long", "n": "long"}

    def spell(batch: pa.RecordBatch) -> Iterator[dict]:
        data, first = _spelled(batch.column("word").to_pylist())
        buffers = [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(rank[data])]
        yield {c: batch.column(c) for c in columns if c != "path"} | {"path": pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)}

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        if not batch.num_rows:
            return
        starts = np.cumsum([0, *(len(p) for p in batch.column("path").to_pylist())])[:-1]
        number = np.arange(batch.num_rows) // most + starts // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = batch[a:b]
            block = _block(model, part)
            prefix = _contexts(block.data, block.first, block.language)[3]
            edges, totals = zip(*(found[3:] for found in _beginnings(model, block, prefix)), strict=True)
            yield {c: [part.column(c).to_pylist()] if c == "path" else [part.column(c).to_numpy()] for c in columns} | {
                "id": part.column("key")[:1], "edges": [np.concatenate(edges).astype(np.int64)], "totals": [np.concatenate(totals)]}

    rows = map_batches(vocabulary, spell, ", ".join(f"{c} {kind}" for c, kind in columns.items()))
    lists = ", ".join(f"{c} array<{kind}>" for c, kind in columns.items())
    return map_batches(
        rows.repartitionByRange("language", "path").sortWithinPartitions("language", "path"), pack,
        f"{lists}, id long, edges array<long>, totals array<double>",
    ).repartition("id").sortWithinPartitions("id")


def share_beginnings(blocks: DataFrame, model: Mixer) -> Mixer:
    """Sum up the beginnings that more than one block has: at most those of two words a block."""
    found = (
        blocks.select(F.explode(F.arrays_zip("edges", "totals")).alias("e")).groupBy(F.col("e.edges").alias("edge"))
        .agg(F.sum("e.totals").alias("total"), F.count("*").alias("blocks")).where("blocks > 1").select("edge", "total").toArrow()
    )
    edges = found["edge"].to_numpy().astype(_U)
    order = np.argsort(edges)
    return replace(model, shared=edges[order], totals=found["total"].to_numpy()[order])


def _block(model: Mixer, part: pa.RecordBatch) -> Block:
    """The words of a table whose column ``path`` has their bytes' ranks."""
    paths = part.column("path").to_pylist()
    data = np.argsort(model.aligned()).astype(np.uint8)[np.frombuffer(b"".join(paths), np.uint8)]
    first = np.concatenate(([0], np.cumsum([len(p) for p in paths])))
    return Block(data, first, part.column("language").to_numpy(), part.column("n").to_numpy())


def _stored(model: Mixer, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Block, list[np.ndarray]]]:
    """The blocks of stored rows, with their columns and the contexts."""
    names = [c for c in ("path", "language", "key", "hash", "n") if c in batch.schema.names]
    for i in range(batch.num_rows):
        part = pa.RecordBatch.from_arrays([batch.column(c)[i].values for c in names], names)
        block = _block(model, part)
        yield part, block, _contexts(block.data, block.first, block.language)


def _inputs(model: Mixer, bit: np.ndarray, slots: np.ndarray, begun: np.ndarray, leave_out: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 by each predictor (and a constant), and the set of weights to use."""
    zero, one = (np.concatenate((model.counts[k][slots], begun[k:k + 1].astype(np.float32))) for k in (0, 1))
    if leave_out:
        one = np.maximum(one - bit.astype(np.float32), 0)
        zero = np.maximum(zero - (1 - bit).astype(np.float32), 0)
    x = np.ones((5, len(bit)), np.float32)
    np.log((one + np.float32(0.02)) / (zero + np.float32(0.02)), out=x[:4])
    seen = np.log2(zero[2:] + one[2:] + 1)
    return x, np.minimum(seen[1], 11).astype(np.int64) * 4 + np.minimum(seen[0] / 3, 3).astype(np.int64)


def _mixed(model: Mixer, x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return np.clip(sum(x[k] * model.weights[:, k][chosen] for k in range(5)), -18, 18)


def count_bits(blocks: DataFrame, model: Mixer) -> Mixer:
    """Count the bits of all training words by the last bytes; at most one pair of sums a slot goes to the driver."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * FIRST_SLOT[-1])
        for batch in batches:
            for _, block, contexts in _stored(shared.value, batch):
                weights = np.repeat(block.n.astype(float), np.diff(block.first))
                for at, bit, slots, _ in _bits(shared.value, block, contexts):
                    for k in range(3):
                        np.add.at(counts, slots[k] + bit * FIRST_SLOT[-1], weights[at])
        counts = counts.reshape(2, -1)
        used = np.flatnonzero(counts.any(0))
        for a in range(0, len(used), 1 << 18):
            at = used[a:a + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), *map(pa.array, counts[:, at])], ["slot", "zeros", "ones"])

    found = (
        blocks.select("path", "language", "n").mapInArrow(run, "slot int, zeros double, ones double")
        .groupBy("slot").agg(F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones")).toArrow()
    )
    shared.destroy()
    counts = np.zeros((2, FIRST_SLOT[-1]), np.float32)
    slot = found["slot"].to_numpy()
    counts[0][slot], counts[1][slot] = found["zeros"].to_numpy(), found["ones"].to_numpy()
    return replace(model, counts=counts)


def learn_weights(blocks: DataFrame, model: Mixer, rate: float = 0.01) -> Mixer:
    """Learn the mixing weights online in every partition and average them by training words."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, weights=shared.value.weights.copy())
        right, square, mass = np.zeros(SETS * LEVELS * 2), np.full((SETS, 5), 1e-4), np.zeros(SETS)
        for batch in batches:
            for _, block, contexts in _stored(own, batch):
                weights = np.repeat(block.n.astype(float), np.diff(block.first))
                for at, bit, slots, begun in _bits(own, block, contexts):
                    x, chosen = _inputs(own, bit, slots, begun, leave_out=True)
                    raw, weight = _mixed(own, x, chosen), weights[at]
                    error = (bit - 1 / (1 + np.exp(-raw))) * weight
                    total = np.bincount(chosen, weight, SETS)
                    gradient = np.stack([np.bincount(chosen, error * x[k], SETS) for k in range(5)], 1) / np.maximum(total, 1)[:, None]
                    square += 0.1 * (gradient**2 - square)
                    own.weights[:] += rate * gradient / (np.sqrt(square) + 1e-2)
                    mass += total
                    level = np.clip(np.rint(raw * 2) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)
                    np.add.at(right, (chosen * LEVELS + level) * 2 + bit, weight)
        values = np.concatenate(((own.weights * mass[:, None]).ravel(), mass, right))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["i", "value"])

    found = (
        blocks.select("path", "language", "n").mapInArrow(run, "i int, value double")
        .groupBy("i").agg(F.sum("value").alias("value")).toArrow()
    )
    shared.destroy()
    values = np.zeros(SETS * 6 + SETS * LEVELS * 2)
    values[found["i"].to_numpy()] = found["value"].to_numpy()
    weights, mass, right = np.split(values, (SETS * 5, SETS * 6))
    weights = np.where(mass[:, None] > 0, weights.reshape(SETS, 5) / np.maximum(mass, 1)[:, None], model.weights)
    # What a level stands for counts as a hundred bits besides those seen.
    stands = 1 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS // 2) / 2))
    right = right.reshape(SETS, LEVELS, 2)
    refined = (right[:, :, 1] + 100 * stands) / (right.sum(2) + 100)
    return replace(model, weights=weights, refined=np.log(refined / (1 - refined)))


def word_costs(model: Mixer, block: Block, contexts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each spelled word."""
    total = np.zeros(len(block.data))
    for at, bit, slots, begun in _bits(model, block, contexts):
        x, chosen = _inputs(model, bit, slots, begun, leave_out=False)
        raw = _mixed(model, x, chosen)
        if model.refined is not None:
            place = np.clip(raw * 2 + LEVELS // 2, 0, LEVELS - 1.001)
            low = place.astype(np.int64)
            corrected = model.refined[chosen, low] * (1 - place + low) + model.refined[chosen, low + 1] * (place - low)
            raw = np.where(np.abs(raw) < LEVELS // 4, (raw + corrected) / 2, raw)
        total[at] -= np.logaddexp(0, np.where(bit == 1, -raw, raw))
    return flat.sums(total, block.first) / np.log(10)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _keys(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """One number for a word's hash and a language."""
    return flat.mix(hashes + languages.astype(_U) * _U(0xC2B2AE3D27D4EB4F)).astype(np.int64)


def vocabulary_of(df: DataFrame, text: str, train: str, languages: LanguageModel) -> DataFrame:
    """(key, language, hash, word, n): every language's words, with their occurrences in training texts.

    Words are in lower case. The end of a text is the empty word.
    """
    shared = df.sparkSession.sparkContext.broadcast(languages)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            spoken = classify(shared.value, data, offsets)[0]
            data = _lower(data)
            starts, stops, first = flat.words(data, offsets)
            learned = batch.column("train")[a:b].to_numpy(zero_copy_only=False).astype(bool)
            hashes, language = flat.span_hashes(data, starts, stops), np.repeat(spoken, np.diff(first))
            keys, sample, which = np.unique(_keys(hashes, language), return_index=True, return_inverse=True)
            n = np.bincount(which, np.repeat(learned, np.diff(first)), len(keys))
            ends, spelled = np.unique(spoken), data.tobytes()
            yield {
                "key": np.concatenate((keys, _keys(np.zeros(len(ends), _U), ends))),
                "language": np.concatenate((language[sample], ends)),
                "hash": np.concatenate((hashes[sample].astype(np.int64), np.zeros(len(ends), np.int64))),
                "word": [*(spelled[i:j] for i, j in zip(starts[sample], stops[sample], strict=True)), *[b""] * len(ends)],
                "n": np.concatenate((n, np.bincount(spoken, learned)[ends])).astype(np.int64),
            }

    rows = df.select(F.col(text).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    return map_batches(rows, run, "key long, language int, hash long, word binary, n long").groupBy(
        "key", "language", "hash", "word").agg(F.sum("n").alias("n"))


def frequent(words: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count that at most ``most`` of them reach."""
    step = F.floor(F.log2("n") * 8)
    total, least = 0, 1 << 62
    for row in words.where("n > 0").groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        total += row["words"]
        if total > most:
            break
        least = row["step"]
    return words.where((F.col("n") > 0) & (step >= F.lit(least)))


def fit(blocks: DataFrame, model: Mixer) -> Mixer:
    """Learn the model from all words of a vocabulary's stored blocks."""
    model = share_beginnings(blocks, model)
    return learn_weights(blocks, count_bits(blocks, model))


def score(df: DataFrame, languages: LanguageModel, text: str = "text", key: str = "doc_id", train: str = "train") -> DataFrame:
    """Learn from the rows marked by the boolean column ``train``, and score every text.

    ``languages`` should be learned from such rows too; with one that knows no language, all texts
    share their expectations.

    Columns: the key, n_tokens (words and the end), n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability by smoothed word counts), score (log10 probability
    by the mixing model), bits_per_byte. A null text is an empty one: only its end is scored.
    Repeated rows each get their row. Without training rows all tokens are unknown.
    """
    spark = df.sparkSession
    words = materialize(vocabulary_of(df, text, train, languages))
    totals = words.groupBy(F.col("hash").alias("_hash")).agg(F.sum("n").alias("n"))
    n, v = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    codes = byte_codes(words)
    blocks = materialize(blocks_of(words, codes))
    model = spark.sparkContext.broadcast(fit(blocks, codes))

    def cost(batch: pa.RecordBatch) -> Iterator[dict]:
        for part, block, contexts in _stored(model.value, batch):
            yield {"key": part.column("key"), "hash": part.column("hash"), "cost": word_costs(model.value, block, contexts)}

    costs = materialize(
        map_batches(blocks.select("path", "language", "key", "hash", "n"), cost, "key long, hash long, cost double")
        .join(totals, F.col("hash") == F.col("_hash")).select("key", "n", "cost"))
    release(words, blocks)
    model.destroy()
    # Frequent words, of a bounded number, are looked up in the tasks; the others are joined.
    top = frequent(costs, HEAD).orderBy("key").toArrow()
    head = spark.sparkContext.broadcast((languages, *(top[c].to_numpy() for c in ("key", "n", "cost"))))

    def look_up(batch: pa.RecordBatch) -> Iterator[dict]:
        spoken_in, known, count, costs_of = head.value
        for a, b, data, offsets in flat.slices(batch.column("text")):
            spoken = classify(spoken_in, data, offsets)[0]
            data = _lower(data)
            starts, stops, first = flat.words(data, offsets)
            hashes = np.insert(flat.span_hashes(data, starts, stops), first[1:], 0)
            keys = _keys(hashes, np.repeat(spoken, np.diff(first) + 1))
            first = first + np.arange(len(first))
            base, costs_here, met = np.zeros(len(keys)), np.zeros(len(keys)), np.zeros(len(keys), bool)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                met = known[at] == keys
                base[met], costs_here[met] = np.log10(count[at[met]] + 0.1), costs_of[at[met]]
            yield {
                key: batch.column("key")[a:b], "n_tokens": np.diff(first), "bytes": np.diff(offsets) + 1,
                "known": flat.sums(met, first), "base": flat.sums(base, first), "cost": flat.sums(costs_here, first),
                "rare": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(~met)))[first].astype(np.int32), keys[~met]),
            }

    kind = df.schema[key].dataType.simpleString()
    rows = materialize(map_batches(
        df.select(F.col(key).alias("key"), F.col(text).alias("text")), look_up,
        f"`{key}` {kind}, n_tokens long, bytes long, known long, base double, cost double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    head.destroy()
    joined = (
        rows.select("row", F.explode("rare").alias("word")).join(costs, F.col("word") == F.col("key"))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.count_if(F.col("n") > 0).alias("known2"), F.sum(F.log10(F.col("n") + 0.1)).alias("base2"), F.sum("cost").alias("cost2"))
    )
    zero = F.lit(0)
    total = F.col("cost") + F.coalesce("cost2", zero) - float(np.log10(max(1, len(languages.languages))))
    per_token = float(np.log10(n + 0.1 * (v + 1)))
    return rows.drop("rare").join(joined, F.col("row") == F.col("_row"), "left").select(
        key, "n_tokens", (F.col("known") + F.coalesce("known2", zero)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base2", zero) - F.col("n_tokens") * per_token).alias("base_score"), total.alias("score"),
        (-total * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
