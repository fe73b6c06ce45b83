"""Ranked search agrees with scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tessera.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def brute_force(texts, items, k):
    counts = [Counter(terms(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts) + 1))) for i in items for t in terms(i)}
    out = []
    for item, text in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            m = 10 + (90 * lengths[doc] * n) // total if total else 0
            scores.append((-sum(weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def corpus():
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "日本", "X1", "x1"]
    texts = [" ".join(rnd.choices(words, weights=[1 / (i + 1) for i in range(64)], k=rnd.randrange(1, 90))) for _ in range(400)]
    return texts + texts[:40] * 2, [" - ".join(rnd.choices(words, k=rnd.randrange(1, 12))) for _ in range(30)]


def test_same_ranking_as_brute_force(spark, frame, odd_texts, monkeypatch):
    texts, items = corpus()
    texts, items = texts + odd_texts, [*items, *odd_texts[:4], "unheardof"]
    queries = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id long, text string, rank int")
    want = brute_force(texts, items, 7)
    docs = frame(texts).repartition(5)
    for block, cells, groups in ((search.TERMS, search.CELLS, search.GROUPS), (20, 2000, 5)):  # one block and tree, and many
        monkeypatch.setattr(search, "TERMS", block)
        monkeypatch.setattr(search, "CELLS", cells)
        monkeypatch.setattr(search, "GROUPS", groups)
        assert sorted(map(tuple, search.search(docs, queries, 7).collect())) == want


def test_empty_tables_and_repeats(spark, frame):
    queries = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "item_id long, text string")
    docs = frame(["a", "A", None, "b b", "c"], [3, 3, 4, None, 9])
    got = sorted((r["item_id"], r["rank"], r["doc_id"]) for r in search.search(docs, queries).collect())
    assert got == [(1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3)]
    assert search.search(frame([]), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0


def test_bounds_exclude_most_documents(monkeypatch):
    """Documents about other things are never scored."""
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.zeros((4000, 200), np.float32)
    for row in vectors:
        topic = rng.integers(20)
        row[topic * 10 + rng.choice(10, 5, replace=False)] = rng.integers(10**5, 10**6, 5)
    weights, group = np.full(200, 3000), np.arange(200)
    tree = search.grow(vectors, weights, group)
    own = np.arange(5)
    root = np.sqrt(3000)
    bounds = tree.centroids[:, own].sum(1) * root + tree.radii[:, own].sum(1) * root
    scores = vectors[:, own].astype(int) @ weights[own]
    tenth = np.sort(scores)[-10]
    leaves = [n for n, c in enumerate(tree.children) if c is None]
    for n in leaves:
        low, high = tree.spans[n]
        assert scores[tree.rows[low:high]].max() <= bounds[n]
    assert np.mean([bounds[n] >= tenth for n in leaves]) < 0.2
