"""SentencePiece byte-pair encoding and decoding in rounds over flat arrays.

The merges of a piece model never reach over certain places: before a word's leading
space mark, and around characters that no longer piece contains. Texts are cut there, and
every distinct cut-out is encoded once per slice. All of them are merged together: each round
finds the best pair of every cut-out by a segmented minimum, merges its leftmost
occurrence, closes the gaps, and drops the cut-outs that have no pair left.

Merging one occurrence at a time is what the model's own encoder does. Where no longer piece
that starts or ends with the merged one ranks at least as high, nothing can come between
the occurrences, and all that don't overlap are merged in the same round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow
from tessera.llm.memo import Memo

MARK = "▁"
NEVER = np.int64(1 << 40)
LONG = 64


class PieceModel:
    """Merge tables of a byte-pair SentencePiece model with byte fallback and no normalisation."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.end = model.eos_id()
        ids = {names[i]: i for i in plain}
        if any(MARK in n.lstrip(MARK) for n in ids):
            raise ValueError("the model has pieces that reach over a word's beginning")
        scores = np.array([model.get_score(i) for i in range(size)])
        _, rank = np.unique(-scores, return_inverse=True)
        keys, pieces, unsafe = [], [], np.zeros(size, bool)
        joined = np.zeros(0x110000, bool)
        neighbours = set()
        for name, i in ids.items():
            if len(name) > 1:
                joined[[ord(c) for c in name]] = True
                neighbours.update(ord(a) << 21 | ord(b) for a, b in zip(name, name[1:]))
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and rank[i] <= rank[left]:
                    unsafe[left] = True
                if right is not None and rank[i] <= rank[right]:
                    unsafe[right] = True
                if left is not None and right is not None:
                    keys.append(left * size + right)
                    pieces.append(i)
        order = np.argsort(keys)
        self.keys, self.pieces = np.array(keys, np.int64)[order], np.array(pieces, np.int64)[order]
        self.rank, self.unsafe, self.joined = rank.astype(np.int64), unsafe, joined
        self.neighbours = np.array(sorted(neighbours), np.int64)
        self.single = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.single[ord(name)] = i
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        text = [n.replace(MARK, " ").encode() if n in ids else b"" for n in names]
        for b, i in enumerate(self.byte):
            text[i] = bytes([b])
        self.text_length = np.array([len(t) for t in text], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.text_bytes = np.frombuffer(b"".join(text), np.uint8)
        self.known = Memo()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; NEVER where they don't join."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left < self.size) & (right < self.size)
        piece = np.where(found, self.pieces[at], 0)
        return np.where(found, self.rank[piece], NEVER), piece

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many cut-outs; returns their final symbols and numbers of symbols."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        out_symbol, out_word = [], []
        if len(symbols):
            rank, piece = self._pairs(symbols, np.append(symbols[1:], self.size))
            rank[np.append(word[1:] != word[:-1], True)] = NEVER
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            going = best < NEVER
            if not going.all():
                stay = np.repeat(going, size)
                out_symbol.append(symbols[~stay])
                out_word.append(word[~stay])
                symbols, word, rank, piece = symbols[stay], word[stay], rank[stay], piece[stay]
                best, size = best[going], size[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            own = word[at]
            fresh = np.append(True, own[1:] != own[:-1])
            # Of occurrences that overlap in a row, every other one is merged, from the left.
            apart = np.append(True, at[1:] != at[:-1] + 1) | fresh
            place = np.arange(len(at))
            odd = (place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 1
            at = at[fresh | (~odd & ~self.unsafe[piece[at]])]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            at = at - np.arange(len(at))
            touched = np.zeros(len(symbols), bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            after = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], piece[changed] = self._pairs(symbols[changed], symbols[after])
            rank[changed[(after == changed) | (word[after] != word[changed])]] = NEVER
        if not out_symbol:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        symbols, word = np.concatenate(out_symbol), np.concatenate(out_word)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(lengths))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text begins in them; no end ids."""
        marked = [MARK + t.replace(" ", MARK) if t else "" for t in texts]
        edges = np.cumsum([0, *map(len, marked)])
        points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), edges
        mark, alone = points == ord(MARK), ~self.joined[points]
        cut = np.append(True, (mark[1:] & ~mark[:-1]) | alone[1:] | alone[:-1])
        cut[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(points))
        long = np.flatnonzero(stops - starts > LONG)
        if len(long):
            # Encoded data can go on for megabytes. No merge reaches over two characters that stand
            # side by side in no piece, so long words fall apart there.
            inner = flat.spread(starts[long] + 1, (stops - starts)[long] - 1)
            pair = points[inner - 1].astype(np.int64) << 21 | points[inner]
            at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
            cut[inner[self.neighbours[at] != pair]] = True
            starts = np.flatnonzero(cut)
            stops = np.append(starts[1:], len(points))
        hashes, sample, which = np.unique(flat.span_hashes(points, starts, stops), return_index=True, return_inverse=True)
        new = self.known.missing(hashes)
        length = (stops - starts)[sample[new]]
        chars = points[flat.spread(starts[sample[new]], length)]
        symbol = self.single[chars].astype(np.int64)
        symbol = np.where(symbol < 0, self.size + chars.astype(np.int64), symbol)
        self.known.add(hashes[new], *self._with_bytes(*self.merge(symbol, length)))
        start, length = self.known.find(hashes)
        ids = self.known.ids[flat.spread(start[which], length[which])]
        self.known.trim()
        total = np.concatenate(([0], np.cumsum(length[which])))
        return ids, total[np.searchsorted(starts, edges)]

    def _with_bytes(self, symbol: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that no piece has by the ids of their UTF-8 bytes."""
        at = np.flatnonzero(symbol >= self.size)
        if not len(at):
            return symbol, length
        width = np.ones(len(symbol), np.int64)
        spelled = [chr(symbol[i] - self.size).encode() for i in at]
        width[at] = [len(s) for s in spelled]
        out = np.repeat(symbol, width)
        begin = np.cumsum(width) - width
        out[flat.spread(begin[at], width[at])] = self.byte[np.frombuffer(b"".join(spelled), np.uint8)]
        total = np.concatenate(([0], np.cumsum(width)))
        ends = np.cumsum(length)
        return out, total[ends] - total[ends - length]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of runs of ids; a text's leading space mark is dropped."""
        total = np.concatenate(([0], np.cumsum(self.text_length[ids])))
        data = self.text_bytes[flat.spread(self.text_start[ids], self.text_length[ids])]
        edges = total[first]
        keep = np.ones(len(data), bool)
        keep[edges[:-1][np.diff(edges) > 0]] = False
        size = np.diff(edges) - (np.diff(edges) > 0)
        offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


@lru_cache(maxsize=2)
def _load(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode(df: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text with a serialized model, add the end id, and decode it again.

    Columns: the key, ids (array), decoded. A null text is encoded as an empty one: only
    the end id, decoded as an empty text. Repeated rows each get their row.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        own = _load(shared.value)
        texts = batch.column(text).cast(pa.string()).fill_null("")
        for a, b, _, _ in flat.slices(texts):
            ids, first = own.encode(texts[a:b].to_pylist())
            ended = np.insert(ids, first[1:], own.end).astype(np.int32)
            yield {
                key: batch.column(key)[a:b],
                "ids": pa.ListArray.from_arrays((first + np.arange(len(first))).astype(np.int32), ended),
                "decoded": own.decode(ids, first),
            }

    kind = df.schema[key].dataType.simpleString()
    return map_batches(narrow(df, key, text), run, f"`{key}` {kind}, ids array<int>, decoded string")


def digest(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, for comparing runs."""
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
