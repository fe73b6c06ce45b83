"""Exact copies, near copies and repeated passages agree with brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tessera.llm import exact, near, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_corpus(seed=5):
    """Random texts, edited copies of some of them, and passages that several share."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = [rnd.choices(words, k=rnd.randrange(3, 250)) for _ in range(60)]
    passage = rnd.choices(words, k=45)
    for k in range(30):
        copy = list(texts[k % 7])
        for _ in range(k % 5):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(copy)
        texts.append(rnd.choices(words, k=k) + passage + rnd.choices(words, k=30))
    return [" ".join(t) for t in texts]


def test_exact_groups(frame, odd_texts):
    texts = odd_texts + make_corpus() + ["hot"] * 300
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    count, first = Counter(plain), {}
    for i, t in enumerate(plain):
        first.setdefault(t, i)
    got = exact.groups(frame(texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        t = plain[r["doc_id"]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (first[t], count[t], first[t] == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_rows_without_key_yield(frame):
    rows = exact.groups(frame(["a", "a", "b"], [None, 4, None])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (0, 4, False), (4, 4, True)]
    assert exact.groups(frame([])).count() == 0


def brute_links(texts):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near_to = {i: {j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)}
    root = {}
    for i in near_to:
        if i not in root:
            queue = [i]
            root[i] = i
            for x in queue:
                for y in near_to[x] - root.keys():
                    root[y] = i
                    queue.append(y)
    return near_to, root


def test_near_classes(frame, odd_texts, monkeypatch):
    texts = make_corpus() + odd_texts
    links, root = brute_links(texts)
    assert sum(map(len, links.values())) > 50
    for size in (near.BLOCK_SHINGLES, 300):  # clusters in one block, and in several
        monkeypatch.setattr(near, "BLOCK_SHINGLES", size)
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near.classes(frame(texts)).collect()}
        assert got == {i: (root[i], len(links[i])) for i in range(len(texts))}
    assert near.classes(frame([])).count() == 0
    assert near.classes(frame(["a b", "a b"], [None, 1])).where("doc_id is null").first()["class_id"] is None


def test_prefix_reaches_recall():
    length = near.prefix_length(0.8, 0.9999)
    assert 1 - (1 - 0.8**length) ** near.TREES >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** near.TREES


def test_repeated_windows_removed(frame, odd_texts):
    texts = make_corpus() + odd_texts
    size = 12
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    want = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert sum(v[1] for v in want.values()) > 500
    for crowd in (20_000, 2):  # anchors in shards, and counted window by window
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove(frame(texts), size=size, crowd=crowd).collect()}
        assert got == want
    assert repeats.remove(frame([])).count() == 0
