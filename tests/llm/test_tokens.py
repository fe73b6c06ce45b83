"""Encoding, decoding and packing agree with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import packing, pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_library(frame, odd_texts):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(1)
    texts = odd_texts + ["".join(rnd.choices("abe t\n▁lo 1é日\"", k=rnd.randrange(60))) for _ in range(300)] + ["ab" * 99, " " * 70 + "a"]
    with open(path, "rb") as file:
        got = {r["doc_id"]: r for r in pieces.encode(frame(texts), file.read()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == library.decode(ids)


def test_digest_of_ids(frame):
    encoded = frame(["x"]).selectExpr("doc_id", "array(5, 6, 2) as ids", "'é' as decoded")
    row = pieces.digest(encoded).first()
    assert row["n_tokens"] == 3
    assert row["ids_sha256"] == hashlib.sha256(b"5 6 2").hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256("é".encode()).hexdigest()


def test_packed_pieces_hold_all_tokens(frame, odd_texts):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        serialized = file.read()
    library = Tokenizer.from_str(serialized)
    cut = packing.pieces(frame(odd_texts), serialized, capacity=512)
    rows = packing.pack(cut, 512).collect()
    of = {}
    for r in rows:
        of.setdefault(r["doc_id"], []).append(r)
    assert len(of) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted(of[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 512))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[k:k + 512].tobytes()) for k in range(0, len(ids), 512)]
    check_sequences(rows, 512)


def check_sequences(rows, capacity):
    """Pieces lie in their sequences without gaps, from 0, within the capacity."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_completion_is_best():
    assert sorted(map(sorted, packing.complete(np.array([6, 5, 4, 3, 2]), 10))) == [[0, 2], [1, 3, 4]]
    # Best fit alone would put 5 with 6 and need a third sequence.
    assert len(packing.complete(np.array([7, 6, 5, 4, 4, 4]), 15)) == 2


def fewest_sequences(lengths, capacity):
    """Optimal number of sequences, by trying all subsets."""
    n = len(lengths)
    best = [(0, 0)] + [(n + 1, 0)] * ((1 << n) - 1)  # sequences, and room taken in the last one
    for chosen in range(1, 1 << n):
        for i in range(n):
            if chosen >> i & 1:
                count, last = best[chosen ^ (1 << i)]
                count, last = (count, last + lengths[i]) if count and last + lengths[i] <= capacity else (count + 1, lengths[i])
                best[chosen] = min(best[chosen], (count, last))
    return best[-1][0]


def test_small_sets_need_the_fewest_sequences():
    rng = np.random.default_rng(4)
    for low in (1, 15, 25):
        for _ in range(40):
            lengths = rng.integers(low, 60, 11)
            sequences = packing.complete(lengths, 100)
            assert sorted(i for s in sequences for i in s) == list(range(11))
            assert max(lengths[s].sum() for s in sequences) <= 100
            assert len(sequences) == fewest_sequences(lengths.tolist(), 100)


def test_each_filling_wastes_least():
    rng = np.random.default_rng(5)
    left = {int(n): int(rng.integers(0, 4)) for n in rng.integers(3, 40, 9)}
    fillings = packing.Fillings(left, 100)
    for room in rng.integers(0, 100, 60).tolist():
        sums = {0}
        for n, count in left.items():
            sums = {s + k * n for s in sums for k in range(count + 1)}
        chosen = fillings.best(room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= left[n] for n in chosen)
        for n in chosen[:1]:
            left[n] -= 1


def test_long_words_are_encoded_like_the_library():
    """Made-up encoded data without a space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        serialized = file.read()
    rnd = random.Random(6)
    texts = ["".join(rnd.choices(chars, k=size)) for chars, size in (("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", 1 << 20), ("etaoinshr", 3000), ("ab", 900))]
    ids, first = pieces.PieceModel(serialized).encode(texts)
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(texts)


def test_packs_share_what_they_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACK_PIECES", 200)
    rnd = random.Random(2)
    lengths = [rnd.randrange(1, 60) for _ in range(600)]  # most fit together
    cut = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(cut, 100).collect()
    assert len(rows) == 600
    assert check_sequences(rows, 100) <= sum(lengths) / 100 * 1.03 + 1
    assert packing.pack(cut.limit(0), 100).count() == 0
