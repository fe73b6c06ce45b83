"""Shards have exact sizes, and every order of the rows is equally likely."""

from __future__ import annotations

import itertools
from collections import Counter
from math import comb

import numpy as np

from tessera.llm import shards


def test_every_row_has_its_own_place(frame, odd_texts):
    texts = odd_texts * 9 + ["hot"] * 70
    docs = frame(texts).withColumnRenamed("label", "shard").repartition(5)
    rows = shards.shuffle(docs, 3).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s in sizes for i in range(sizes[s])}
    assert shards.shuffle(frame([]), 3).count() == 0
    assert [(r["shard"], r["slot"]) for r in shards.shuffle(frame(["a"]), 3).collect()] == [(0, 0)]


def test_same_seed_gives_same_order(frame):
    docs = frame([f"t{i}" for i in range(200)])
    first, again, other = ({r["doc_id"]: (r["shard"], r["slot"]) for r in shards.shuffle(docs, 4, s).collect()} for s in (1, 1, 2))
    assert first == again != other


def test_matrix_keeps_its_margins(monkeypatch):
    sizes, seats = np.array([5, 0, 17, 3, 40]), np.array([20, 20, 13, 12])
    for limit in (10**9, 10):  # drawn by numpy, and halved first
        monkeypatch.setattr(shards, "POPULATION", limit)
        for seed in range(50):
            rows = [shards.dealt(sizes, seats, i, seed) for i in range(5)]
            matrix = np.array([gives for gives, _ in rows])
            assert (matrix >= 0).all() and (matrix.sum(1) == sizes).all() and (matrix.sum(0) == seats).all()
            assert (np.array([before for _, before in rows]) == np.cumsum(matrix, 0) - matrix).all()


def test_draws_follow_the_hypergeometric_law():
    rng, trials = np.random.default_rng(1), 40_000
    for good, bad, draws in ((6, 9, 5), (3, 2, 4), (50, 60, 40)):
        seen = Counter(shards._draw(rng, good, bad, draws) for _ in range(trials))
        for k in range(max(0, draws - bad), min(good, draws) + 1):
            p = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
            assert abs(seen[k] - trials * p) <= 5 * (trials * p) ** 0.5 + 1
    assert abs(shards._draw(rng, 10**10, 3 * 10**10, 2 * 10**10) / (5 * 10**9) - 1) < 1e-4


def test_all_orders_are_equally_likely():
    """Two partitions of 2 rows on two targets: each of the 24 orders about equally often."""
    seen, trials = Counter(), 12_000
    sizes = seats = np.array([2, 2])
    for seed in range(trials):
        order = {}
        settled = [np.random.default_rng([seed, 2, t]).permutation(2) for t in range(2)]
        for p in range(2):
            gives, before = shards.dealt(sizes, seats, p, seed)
            dealt = np.repeat([0, 1], gives)
            at = np.random.default_rng([seed, 1, p]).permutation(2)
            for place in range(2):
                t = dealt[at[place]]
                order[2 * p + place] = 2 * t + settled[t][before[t] + at[place] - (np.cumsum(gives) - gives)[t]]
        seen[tuple(order[i] for i in range(4))] += 1
    assert set(seen) == set(itertools.permutations(range(4)))
    assert all(abs(n - trials / 24) < 5 * (trials / 24) ** 0.5 for n in seen.values())
