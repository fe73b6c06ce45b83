"""Remove passages that occur elsewhere: windows of consecutive words found twice in the corpus.

Two equal windows contain the same word groups, so they also agree on the group with the smallest
hash: their anchor. That makes an index per shard of anchors enough, where one over documents
would have to be searched by every other document.

1. Every text is cut into units: a run of windows with one anchor, and the words they cover.
   Units whose anchor occurs once hold no repeated window and go no further.
2. Units with the same words are counted. If there are two, all their windows are repeats.
3. Of the other units with a common anchor, one of each kind goes to the anchor's shard. There a
   compressed full-text index (`fm_index`) is built over them, and backward search finds the
   windows that occur twice.
4. An anchor with very many different units (the edge of a passage that a large part of the corpus
   shares) would overload a shard. Its windows are counted one by one instead, which spreads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.fm_index import FMIndex, repeated_windows
from tessera.llm.frames import map_batches, narrow
from tessera.session import materialize, release

GROUP = 8
SHARD_WORDS = 1 << 17
CROWD = 20_000


def _anchors(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """For each unit: text, first window, number of windows, anchor's hash, digest of its words."""
    empty = np.zeros(0, np.int64)
    group = min(GROUP, size)
    grams = flat.windows(word, group)
    text = flat.owners(first)
    if len(word) < size:
        return empty, empty, empty, empty, empty
    place = np.uint64(max(1, len(grams)).bit_length())
    lowest = (grams >> place) << place | np.arange(len(grams), dtype=np.uint64)
    have, want = 1, size - group + 1
    while have < want:
        step = min(have, want - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    at = np.flatnonzero(text[:len(lowest)] == text[size - 1:])
    if not len(at):
        return empty, empty, empty, empty, empty
    chosen = (lowest[at] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (text[at[1:]] != text[at[:-1]])))
    start = at[new]
    count = np.diff(np.append(new, len(at)))
    digest = flat.span_hashes(word, start, start + count + size - 1)
    return text[start], start - first[text[start]], count, grams[chosen[new]].astype(np.int64), digest.astype(np.int64)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, first = flat.words(data, offsets)
    return flat.span_hashes(data, starts, stops), first


def repeated_spans(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 35, crowd: int = CROWD) -> DataFrame:
    """(id, begin, end): runs of words covered by windows that also start elsewhere, same text included."""
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    id_kind = docs.schema["id"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            owner, start, count, anchor, digest = _anchors(*_word_hashes(data, offsets), size)
            yield {"id": batch.column("id")[a:b].take(pa.array(owner)), "start": start, "windows": count, "anchor": anchor, "digest": digest}

    every = materialize(map_batches(docs, cut, f"id {id_kind}, start int, windows int, anchor long, digest long"))
    again = every.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("n")).where("n > 1").select("_anchor")
    units = materialize(every.join(again, F.col("anchor") == F.col("_anchor")).drop("_anchor"))
    release(every)

    # `first` takes all three from the same row.
    kinds = materialize(units.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.first("id").alias("id"), F.first("start").alias("start"), F.first("windows").alias("windows")))
    copied = kinds.where("n > 1").select(F.col("anchor").alias("_anchor"), F.col("digest").alias("_digest"))
    equal = units.join(copied, (F.col("anchor") == F.col("_anchor")) & (F.col("digest") == F.col("_digest"))).select(
        "id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + (size - 1)).alias("end"))

    mixed = kinds.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        kinds.join(mixed, F.col("anchor") == F.col("_anchor"))
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_list(F.struct("start", "windows", "anchor", (F.col("n") > 1).alias("copied"), (F.col("kinds") > crowd).alias("crowded"))).alias("units"))
    )

    def spell(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column("units")
        for a, b, data, offsets in flat.slices(batch.column("text")):
            word, first = _word_hashes(data, offsets)
            own = lists[a:b]
            unit = own.flatten()
            owner = np.repeat(np.arange(b - a), own.value_lengths().to_numpy())
            start, count, anchor = (unit.field(k).to_numpy() for k in range(3))
            copied, crowded = (unit.field(k).to_numpy(zero_copy_only=False) for k in (3, 4))
            # Rows that repeat a key with another text may lack the unit.
            inside = first[owner] + start + count + size - 1 <= first[owner + 1]
            whole, alone = np.flatnonzero(inside & ~crowded), np.flatnonzero(inside & crowded)
            window = flat.spread(start[alone].astype(np.int64), count[alone].astype(np.int64))
            window_of = np.repeat(alone, count[alone])
            begin = first[owner[window_of]] + window
            length = count[whole] + size - 1
            words = word[flat.spread(first[owner[whole]] + start[whole], length)].astype(np.int64)
            edges = np.concatenate(([0], np.cumsum(length), np.full(len(window), length.sum()))).astype(np.int32)
            yield {
                "id": batch.column("id")[a:b].take(pa.array(np.concatenate((owner[whole], owner[window_of])))),
                "start": np.concatenate((start[whole], window)),
                "anchor": np.concatenate((anchor[whole], flat.span_hashes(word, begin, begin + size).astype(np.int64))),
                "copied": np.concatenate((copied[whole], copied[window_of])),
                "crowded": np.concatenate((np.zeros(len(whole), bool), np.ones(len(window), bool))),
                "words": pa.ListArray.from_arrays(edges, words),
            }

    spelled = materialize(map_batches(
        docs.join(wanted, F.col("id") == F.col("_id")).select("id", "text", "units"), spell,
        f"id {id_kind}, start int, anchor long, copied boolean, crowded boolean, words array<long>"))
    found = spelled.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").select(
        "id", "start", "anchor", "copied", "words").mapInArrow(_search(size), f"id {id_kind}, begin int, end int")
    windows = spelled.where("crowded").select("id", "start", "anchor")
    twice = windows.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("n")).where("n > 1")
    crowded = windows.join(twice, F.col("anchor") == F.col("_anchor")).select(
        "id", F.col("start").alias("begin"), (F.col("start") + size).alias("end"))
    return equal.unionAll(found).unionAll(crowded)


def _search(size: int):
    """Index the units of each run of anchors, and report the windows of uncopied units that repeat."""

    def report(rows: pa.Table) -> pa.RecordBatch:
        words = rows["words"].combine_chunks()
        length = words.value_lengths().to_numpy().astype(np.int64)
        # 0 stands between the units, so no match reaches over their edges.
        _, symbol = np.unique(words.flatten().to_numpy(), return_inverse=True)
        begin = np.cumsum(length + 1) - length - 1
        joined = np.zeros(int((length + 1).sum()), np.int64)
        joined[flat.spread(begin, length)] = symbol + 1
        asked = np.flatnonzero(~rows["copied"].to_numpy())
        count = length[asked] - size + 1
        starts = flat.spread(begin[asked], count)
        hit = np.flatnonzero(repeated_windows(FMIndex(joined, size), joined, starts, size))
        unit = np.repeat(asked, count)[hit]
        place = starts[hit] - begin[unit]
        new = np.append(True, (unit[1:] != unit[:-1]) | (place[1:] != place[:-1] + 1)) if len(hit) else np.zeros(0, bool)
        last = np.append(new[1:], True) if len(hit) else new
        offset = rows["start"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [rows["id"].combine_chunks().take(pa.array(unit[new])), pa.array((offset[unit[new]] + place[new]).astype(np.int32)),
             pa.array((offset[unit[last]] + place[last] + size).astype(np.int32))], ["id", "begin", "end"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        total, last = 0, None
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            if not len(anchor):
                continue
            size_before = np.concatenate(([0], np.cumsum(batch.column("words").value_lengths().to_numpy())))
            cuts = np.flatnonzero(np.append(anchor[0] != last, anchor[1:] != anchor[:-1]))
            a = 0
            for cut in cuts:
                if total + size_before[cut] - size_before[a] >= SHARD_WORDS:
                    held.append(batch[a:cut])
                    yield report(pa.Table.from_batches(held))
                    held, total, a = [], 0, cut
            held.append(batch[a:])
            total += int(size_before[-1] - size_before[a])
            last = anchor[-1]
        if held:
            yield report(pa.Table.from_batches(held))

    return over


def remove(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 35, crowd: int = CROWD) -> DataFrame:
    """Every text without the words that lie in a repeated window of ``size`` words.

    Columns: the key, n_words, n_removed, kept (the other words, joined by one space). Windows are
    judged on the texts as given. Null and empty texts have no words and give an empty text. Rows
    without a key take no part and keep all words; rows that repeat a key and its text are copies
    of each other.
    """
    spans = repeated_spans(df, text, key, size, crowd).groupBy(F.col("id").alias("_id")).agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    kind = df.schema[key].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            starts, stops, first = flat.words(data, offsets)
            change = np.zeros(len(starts) + 1, np.int64)
            for name, step in (("begins", 1), ("ends", -1)):
                own = batch.column(name)[a:b]
                owner = np.repeat(np.arange(b - a), own.value_lengths().fill_null(0).to_numpy())
                np.add.at(change, np.minimum(first[owner] + own.flatten().to_numpy(), first[owner + 1]), step)
            left = np.cumsum(change[:-1]) <= 0
            n_words, kept_words = np.diff(first), flat.sums(left, first)
            # A word takes one byte more, for the space after it; a text's last one doesn't.
            length = (stops - starts)[left] + 1
            padded = np.append(data, 32).astype(np.uint8)
            source = flat.spread(starts[left], length)
            edges = np.cumsum(length)
            kept = padded[source]
            kept[edges - 1] = 32
            text_end = np.cumsum(kept_words)
            final = edges[text_end[kept_words > 0] - 1] - 1
            keep = np.ones(len(kept), bool)
            keep[final] = False
            size_of = np.concatenate(([0], edges))[np.concatenate(([0], text_end))]
            size_of = np.diff(size_of) - (kept_words > 0)
            out = pa.Array.from_buffers(pa.string(), b - a, [
                None, pa.py_buffer(np.concatenate(([0], np.cumsum(size_of))).astype(np.int32)), pa.py_buffer(kept[keep])])
            yield {"id": batch.column("id")[a:b], "n_words": n_words, "n_removed": n_words - kept_words, "kept": out}

    joined = narrow(df, key, text).select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        spans, F.col("id") == F.col("_id"), "left").select("id", "text", "begins", "ends")
    return map_batches(joined, run, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", key)
