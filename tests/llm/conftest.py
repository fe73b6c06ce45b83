"""Small documents made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, score double, n int, digest string, label string"


@pytest.fixture(scope="session")
def frame(spark):
    """Build a documents table with other columns whose names the operators also use."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, 0.5, 1, "d", None) for i, t in zip(ids, texts, strict=True)], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    rnd = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    return [
        None, "", " \t\n", "a", "one two", "one  two", "Ünïcödé ﬁ 日本語 😀", "x" * 5000, " ".join(rnd.choices(words, k=20_000)),
        "same text here again", "same text here again", "same\ttext here\nagain", "\x00 nul", "don't stop... <|endoftext|> Now", "▁ mark",
        "A.B,c;D! (e) f.g",
    ]
