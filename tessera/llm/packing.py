"""Tokenize documents and pack them into sequences by bin completion.

Documents longer than a sequence are cut into full sequences and a rest. The pieces are dealt
into packs of a few thousand by a hash of their key, and every pack is filled on its own:
`complete` takes the longest piece left and finds the completion of its sequence that wastes
least. What a pack could not fill well is dealt out and packed again with that of the other
packs, until one pack remains, so the number of badly filled sequences does not grow with the
corpus.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow
from tessera.llm.memo import Memo
from tessera.session import materialize

PACK_PIECES = 8192
GOOD = 0.98
#: Pieces of a pack's last sequences that are packed again exhaustively.
TAIL = 18


IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
IS_POINT = np.isin(np.arange(256), list(b".,;:!?)"))


class WordTokenizer:
    """A lower-casing tokenizer whose tokens never reach over white space or from letters into
    punctuation, asked once for each distinct part between such places."""

    def __init__(self, serialized: str):
        self.tokenizer = Tokenizer.from_str(serialized)
        self.known = Memo()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text begins in them."""
        text = data.tobytes()
        if b"<|" not in text:  # special tokens are told apart by case
            text = text.lower()
            data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(IS_LETTER[data[:-1]] & IS_POINT[data[1:]]) + 1
        starts, stops, first = flat.runs(~flat.IS_SPACE[data], offsets, ends)
        hashes, sample, which = np.unique(flat.span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        new = self.known.missing(hashes)
        spelled = [text[a:b].decode() for a, b in zip(starts[sample[new]], stops[sample[new]], strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        lengths = np.array([len(f) for f in found], np.int64)
        self.known.add(hashes[new], np.array([i for f in found for i in f], np.int32), lengths)
        start, length = self.known.find(hashes)
        ids = self.known.ids[flat.spread(start[which], length[which])]
        self.known.trim()
        return ids, np.concatenate(([0], np.cumsum(length[which])))[first]


@lru_cache(maxsize=2)
def _load(serialized: str) -> WordTokenizer:
    return WordTokenizer(serialized)


def pieces(df: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1, text: str = "text",
           key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``capacity`` ids.

    Columns: the key, piece (from 0), start (the document's ids before it), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), and, if wanted, ids.
    ``tokenizer`` is the serialized tokenizer. A null or empty text has only the end id.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        own = _load(shared.value)
        for a, b, data, offsets in flat.slices(batch.column(text)):
            ids, first = own.encode(data, offsets)
            ids = np.insert(ids, first[1:], end).astype(np.int32)
            first = first + np.arange(len(first))
            count = -(-np.diff(first) // capacity)
            owner = np.repeat(np.arange(b - a), count)
            piece = flat.spread(np.zeros(b - a, np.int64), count)
            start = piece * capacity
            begin = first[owner] + start
            end_of = np.minimum(first[owner + 1], begin + capacity)
            numbers = ids.astype("<u4")
            yield {
                key: batch.column(key)[a:b].take(pa.array(owner)), "piece": piece, "start": start, "length": end_of - begin,
                "ids_crc32": [zlib.crc32(numbers[i:j]) for i, j in zip(begin, end_of, strict=True)],
                "ids": pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32), ids),
            }

    kind = df.schema[key].dataType.simpleString()
    return map_batches(narrow(df, key, text), run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


class Fillings:
    """Best completions of a sequence from pieces whose numbers only fall.

    For the pieces up to each length, a bit set holds the sums that they can reach. The highest sum
    that fits bounds the waste from below, and also leads straight to a filling that reaches it: a
    length is only taken where the shorter ones can supply the rest. Sets that are out of date still
    contain all sums that can be reached, so they are built anew only when they promise too much.
    """

    def __init__(self, left: dict[int, int], capacity: int):
        self.left, self.capacity = left, capacity
        self._build()

    def _build(self) -> None:
        self.lengths = sorted(n for n, count in self.left.items() if count)
        self.sums, reached, within = [1], 1, (2 << self.capacity) - 1
        for n in self.lengths:
            some, block = min(self.left[n], self.capacity // n), 1
            while some:  # 1, 2, 4... pieces together give every number of them
                take = min(block, some)
                reached |= reached << (take * n) & within
                some, block = some - take, block * 2
            self.sums.append(reached)

    def best(self, room: int) -> list[int]:
        """The lengths that leave the least of ``room``, longer ones first.

        Of fillings with equal waste, this one is dominated by no other: none of its lengths can be
        exchanged for a longer one.
        """
        while True:
            rest = (self.sums[bisect_right(self.lengths, room)] & ((2 << room) - 1)).bit_length() - 1
            chosen, at = [], len(self.lengths)
            while rest and (at := min(at, bisect_right(self.lengths, rest))):
                at -= 1
                n = self.lengths[at]
                for count in range(min(self.left[n], rest // n), 0, -1):
                    if self.sums[at] >> (rest - count * n) & 1:
                        chosen += [n] * count
                        rest -= count * n
                        break
            if not rest:
                return chosen
            self._build()


def fewest(lengths: list[int], capacity: int, incumbent: int) -> list[list[int]] | None:
    """Fillings for all lengths (longest first) in fewer sequences than the incumbent; None if there are none.

    Branches over the undominated fillings around the longest piece left, those with least waste
    first. A branch ends when its waste exceeds what one sequence less would leave over.
    """
    best = None

    def fillings(rest: tuple[int, ...], room: int, spare: int) -> list[tuple[int, tuple[int, ...]]]:
        """(waste, places in ``rest``) of the undominated fillings that waste no more than ``spare``."""
        behind = [sum(rest[k:]) for k in range(len(rest) + 1)]
        found, stack = [], [(0, room, ())]
        while stack:
            at, free, chosen = stack.pop()
            if behind[at] <= free:  # all others fit
                chosen, free = (*chosen, *range(at, len(rest))), free - behind[at]
            else:
                tried = None
                for k in range(at, len(rest)):
                    if free - behind[k] > spare:
                        break
                    if rest[k] <= free and rest[k] != tried:
                        tried = rest[k]
                        stack.append((k + 1, free - tried, (*chosen, k)))
            # Dominated if another piece fits as well, or a longer one in place of one of these.
            others = [n for k, n in enumerate(rest) if k not in chosen]
            if free <= spare and not any(n <= free or any(rest[k] < n <= rest[k] + free for k in chosen) for n in others):
                found.append((free, chosen))
        return sorted(found)

    def search(rest: tuple[int, ...], done: list[list[int]], spare: int) -> None:
        nonlocal best, incumbent
        if not rest:
            if len(done) < incumbent:
                best, incumbent = [list(s) for s in done], len(done)
            return
        for waste, chosen in fillings(rest[1:], capacity - rest[0], spare - (start - incumbent) * capacity):
            if waste > spare - (start - incumbent) * capacity:  # a better incumbent leaves less to waste
                return
            others = tuple(n for k, n in enumerate(rest[1:]) if k not in chosen)
            search(others, [*done, [rest[0], *[rest[1:][k] for k in chosen]]], spare - waste)

    start = incumbent
    search(tuple(lengths), [], (incumbent - 1) * capacity - sum(lengths))
    return best


def complete(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fill sequences one after another, each around the longest piece left and with the least waste.

    What remains for the last sequences may fit badly, so the last `TAIL` pieces are packed once
    more by an exhaustive search for fewer sequences. Returns the positions of each sequence's pieces.
    """
    at: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        at.setdefault(n, []).append(i)
    left = {n: len(v) for n, v in at.items()}
    fillings, filled = Fillings(left, capacity), []
    for largest in sorted(at, reverse=True):
        while left[largest]:
            left[largest] -= 1
            chosen = fillings.best(capacity - largest)
            for n in chosen:
                left[n] -= 1
            filled.append([largest, *chosen])
    last, pieces_ = len(filled), 0
    while last and pieces_ + len(filled[last - 1]) <= TAIL:
        last -= 1
        pieces_ += len(filled[last])
    again = fewest(sorted((n for s in filled[last:] for n in s), reverse=True), capacity, len(filled) - last) if last < len(filled) else None
    if again is not None:
        filled[last:] = again
    return [[at[n].pop() for n in s] for s in filled]


def pack(cut: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Put every piece into a sequence: adds sequence_id and offset, the piece's place in it.

    ``cut`` has the columns of `pieces`, or others beside key, piece and length. Pieces of one
    sequence lie without gaps from 0. Repeated rows are packed once each.
    """
    rows = materialize(cut)
    names = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
    count, level, done = rows.count(), 0, []
    # Names that the table can't have.
    share, loose = ("_".join(["pack", *names]), "_".join(["loose", *names]))

    while True:
        packs, base = max(1, math.ceil(count / PACK_PIECES)), level << 56

        def fill(pack_key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            # The same pieces are packed alike, in whatever order they arrive.
            group = group.sort_values([key, "piece"], kind="stable", ignore_index=True)
            lengths = group["length"].to_numpy()
            sequences = complete(lengths, capacity)
            out = group.iloc[[i for s in sequences for i in s]].copy()
            size = np.array([len(s) for s in sequences])
            number = np.repeat(np.arange(len(size)), size)
            length = out["length"].to_numpy()
            begin = np.cumsum(length) - length
            first = np.cumsum(size) - size
            out["sequence_id"] = base + (int(pack_key[0]) << 24) + number
            out["offset"] = begin - begin[first][number]
            filled = np.bincount(number, length)
            # Other packs may have the pieces that these sequences lack.
            out[loose] = (filled < GOOD * capacity)[number]
            return out.drop(columns=share)

        dealt = rows.select(*names, F.pmod(F.xxhash64(key, "piece", F.lit(level)), F.lit(packs)).alias(share))
        packed = materialize(dealt.groupBy(share).applyInPandas(
            fill, kind + f", sequence_id long, offset long, `{loose}` boolean"))
        again = packed.where(F.col(loose)).count() if packs > 1 else 0
        # Where most sequences lack pieces, all packs lack them, and dealing them out again is no use.
        if not again or 2 * math.ceil(again / PACK_PIECES) > packs:
            done.append(packed)
            break
        done.append(packed.where(~F.col(loose)))
        rows, count, level = packed.where(F.col(loose)), again, level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop(loose)
