"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the hashed one-, two- and three-character n-grams of every labelled text
in the tasks and sums them per language and bucket in Spark. The resulting matrix of log
probabilities has a fixed number of buckets and one column per language, so it is small
whatever the corpus. Scoring adds up the matrix rows of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import flat
from tessera.llm.frames import map_batches, narrow

BITS = 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and each one's log probability of every n-gram bucket and of its texts."""

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray


def _grams(points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the n-grams of each length, with every text's first one; none crosses texts."""
    size = np.diff(starts)
    shift = np.uint32(32 - BITS)
    total = np.zeros(len(points), np.uint32)
    text_end = np.repeat(starts[1:], size)
    for n, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D)):
        m = max(0, len(points) - n + 1)
        total = total[:m] + (points[n - 1:] + np.uint32(n)) * np.uint32(factor)
        bucket = ((total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift
        inside = np.arange(m) + n <= text_end[:m]
        if n > 1:
            bucket = bucket[inside]
        yield bucket, np.concatenate(([0], np.cumsum(np.maximum(size - n + 1, 0))))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows that have a text and a language.

    Only the sums go to the driver: at most 2**15 numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for a, b, data, offsets in flat.slices(batch.column("text")):
                points, starts = flat.code_points(data, offsets)
                languages, which = np.unique(names[a:b].astype(str), return_inverse=True)
                table = np.zeros((len(languages), 1 << BITS), np.int64)
                for bucket, first in _grams(flat.lower(points), starts):
                    own = np.repeat(which, np.diff(first))
                    table += np.bincount(own << BITS | bucket, minlength=table.size).reshape(table.shape)
                for k, name in enumerate(languages):
                    sums[name] = sums.get(name, 0) + table[k]
                    texts[name] = texts.get(name, 0) + int((which == k).sum())
        for name, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1)), pa.array(np.append(at, -1), pa.int32()),
                 pa.array(np.append(row[at], texts[name]), pa.int64())], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    found = (rows.mapInArrow(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(found["lang"]))
    grams = np.full((1 << BITS, len(languages)), smoothing)
    prior = np.zeros(len(languages))
    column = {name: k for k, name in enumerate(languages)}
    for name, bucket, n in zip(found["lang"], found["bucket"], found["n"], strict=True):
        if bucket < 0:
            prior[column[name]] = n
        else:
            grams[bucket, column[name]] += n
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), np.log(prior / max(1, prior.sum())))


def classify(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each text's likeliest language, its probability, and whether the text says anything."""
    points, starts = flat.code_points(data, offsets)
    n = len(offsets) - 1
    if not model.languages:
        return np.zeros(n, int), np.zeros(n), np.zeros(n, bool)
    total = np.tile(model.prior, (n, 1))
    columns = model.grams.T.astype(np.float64)
    for bucket, first in _grams(flat.lower(points), starts):
        bucket, some = bucket.astype(np.intp), np.flatnonzero(np.diff(first))
        for k in range(len(model.languages) if len(some) else 0):
            total[some, k] += np.add.reduceat(columns[k].take(bucket), first[some])
    share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    spoken, some = np.zeros(n, bool), np.flatnonzero(np.diff(starts))
    if len(some):
        spoken[some] = np.logical_or.reduceat(flat.is_letter(points), starts[some])
    return total.argmax(1), share, spoken


def predict(df: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Language and its posterior probability for every text.

    Columns: the key, lang_pred, score. Without a letter (null and empty texts
    included) or without any learned language, the answer is ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for a, b, data, offsets in flat.slices(batch.column(text)):
            best, share, known = classify(own, data, offsets)
            yield {key: batch.column(key)[a:b], "lang_pred": names[np.where(known, best, len(names) - 1)],
                   "score": np.where(known, share, 0.0)}

    kind = df.schema[key].dataType.simpleString()
    return map_batches(narrow(df, key, text), run, f"`{key}` {kind}, lang_pred string, score double")
