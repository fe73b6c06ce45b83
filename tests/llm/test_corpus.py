"""The chained corpus stages, and the jobs over a folder with their held-out rows."""

from __future__ import annotations

import random
import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from tessera.llm import queries

# The texts, the insult and the address are made up for the tests.
INSULT = "grobnik"
MAIL = "anna.berg@example.org"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def store(spark, rows, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, lang, "made up", None if t is None else len(t)) for i, t, lang in rows]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def make_texts(n, seed=1):
    rnd = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi", "tu") for b in ("ren", "sol", "dak") for c in ("a", "em", "is", "or")]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(40, 90))) for _ in range(n)]
    return [f"{t} {INSULT} {t[:20]}" if i % 4 == 0 else t for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark):
    """160 labelled texts, every fourth with an insult; then copies, near copies, private data and odd rows."""
    texts = make_texts(160)
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    near = texts[1].split()
    near[-1] = "changed"
    more = [texts[2], texts[2].replace(" ", "\n"), " ".join(near), f"write to {MAIL} today", None, "", "a"]
    rows = [(i, t, "en") for i, t in enumerate(texts + more)]
    return rows, labels, store(spark, rows, labels)


def test_stages_in_turn(spark, corpus):
    rows, _, folder = corpus
    docs, kept = queries.table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        path = f"{tempfile.mkdtemp(prefix='stage-')}/kept"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    everything = {i for i, _, _ in rows}
    clean = everything - {i for i in range(160) if i % 4 == 0}
    assert set(kept["toxicity"]) == clean
    # 160 and 161 repeat text 2; a null and an empty text are equal.
    assert set(kept["exact dedup"]) == clean - {160, 161, 165}
    assert set(kept["near duplicates"]) == clean - {160, 161, 162, 165}
    hidden = kept["personal data"]
    assert set(hidden) == set(kept["near duplicates"])
    assert MAIL not in hidden[163]["text"] and re.fullmatch(r"write to \S+@\S+ today", hidden[163]["text"])
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in hidden.values())

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == set(hidden)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def test_toxicity_ignores_held_out_labels(spark, corpus):
    rows, labels, folder = corpus
    flipped = [(i, q, 1 - t if fold(i, 4) == 2 else t) for i, q, t in labels]
    first, second = ({r["doc_id"]: tuple(r) for r in queries.toxicity_scores(spark, f).collect()} for f in (folder, store(spark, rows, flipped)))
    assert first == second
    assert all(held == (fold(i, 4) == 2) for i, held, *_ in first.values())
    assert all(predicted == int(i < 160 and i % 4 == 0) for i, _, _, predicted in first.values())


def test_languages_ignore_held_out_rows(spark):
    rnd = random.Random(4)
    words = {"en": ["the", "which", "through", "would", "with"], "de": ["nicht", "über", "schön", "durch", "möchte"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=12)), lang) for i in range(90) for lang in [("en", "de")[i % 2]]]
    wrong = [(i, t, "xx" if fold(i, 3) == 1 else lang) for i, t, lang in rows]
    got = {r["doc_id"]: r for r in queries.languages(spark, store(spark, wrong, [(0, 1, 0)])).collect()}
    assert len(got) == len(rows)
    for i, _, lang in rows:
        assert (got[i]["held_out"], got[i]["lang_pred"]) == (fold(i, 3) == 1, lang)
