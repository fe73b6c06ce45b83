"""Quality rules: plain text statistics and a learned n-gram classifier.

The classifier is a logistic regression over hashed features: character trigrams,
words and word pairs. A pair hashes the difference of its words' hashes, so a word
that follows itself falls into one bucket whatever the word is. Every feature group is
a mean over the text, so a text's score is a sum of table look-ups and needs no sparse
matrix. The score is turned into a probability by a logistic curve fitted on texts that
the weights haven't seen, and compared with a fixed threshold.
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
GROUPS = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Classifier:
    """Weights per hashed feature, and the calibration curve's slope and offset."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50)))


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each feature group: the bucket of every occurrence, and each text's first one."""
    shift = np.uint64(64 - BITS)
    starts, stops, first = flat.words(data, offsets)
    word = flat.span_hashes(data, starts, stops)
    wide = data.astype(np.uint32)
    n = max(0, len(data) - 2)
    grams = (wide[:n] * np.uint32(0x9E3779B1) ^ wide[1:n + 1] * np.uint32(0x85EBCA77) ^ wide[2:n + 2] * np.uint32(0xC2B2AE3D))
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)
    size = 1 << BITS
    pairs = (word[1:] - word[:-1]) * np.uint64(0x9E3779B97F4A7C15)
    # A trigram or pair that reaches into the next text counts for the text where it begins.
    return [
        (grams.astype(np.int64), np.minimum(offsets, n)),
        ((word >> shift).astype(np.int64) + size, first),
        ((pairs >> shift).astype(np.int64) + 2 * size, np.minimum(first, len(pairs))),
    ]


def raw_scores(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum over the feature groups of the mean weight of their occurrences."""
    out = np.zeros(len(offsets) - 1)
    for buckets, first in features(data, offsets):
        out += flat.sums(weights[buckets], first) / np.maximum(np.diff(first), 1)
    return out


def sample(df: DataFrame, labels: DataFrame, text: str, key: str, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled texts, chosen by a hash of their key.

    The chosen keys are at most ``rows``, which bounds the broadcast.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .where("_key is not null and label in (0, 1)")
        .orderBy(F.xxhash64("_key"), "label").limit(rows)
    )
    return (
        narrow(df, key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key"))
        .select(F.col("_key").alias("key"), F.col(text).alias("text"), "label")
    )


def fit(labelled: DataFrame, epochs: int = 12, seed: int = 7) -> Classifier:
    """Fit the classifier on a bounded sample of (key, text, label) rows.

    Tasks turn the texts into sparse feature rows; those of the sample go to the driver,
    where the weights are fitted by Adam on mini-batches. A quarter of the sample is
    kept back to fit the calibration curve. Without both labels, every text scores 0.5.
    """

    def sparse(batch: pa.RecordBatch) -> Iterator[dict]:
        for a, b, data, offsets in flat.slices(batch.column("text")):
            groups = features(data, offsets)
            buckets, values = [], []
            for i in range(b - a):
                own, weight = [], []
                for bucket, first in groups:
                    found, count = np.unique(bucket[first[i]:first[i + 1]], return_counts=True)
                    own.append(found)
                    weight.append(count / max(1, count.sum()))
                buckets.append(np.concatenate(own).astype(np.int32))
                values.append(np.concatenate(weight).astype(np.float32))
            yield {"key": batch.column("key")[a:b], "label": batch.column("label")[a:b],
                   "buckets": buckets, "shares": values}

    rows = map_batches(labelled, sparse, "key string, label int, buckets array<int>, shares array<float>").toArrow()
    y = rows["label"].to_numpy().astype(float)
    weights = np.zeros(GROUPS << BITS)
    if len(np.unique(y)) < 2:
        return Classifier(weights, 1.0, 0.0)
    order = np.argsort(rows["key"].to_numpy(), kind="stable")
    lists = rows["buckets"].combine_chunks()
    first = lists.offsets.to_numpy().astype(np.int64)
    index, share = lists.values.to_numpy(), rows["shares"].combine_chunks().values.to_numpy()
    chosen = np.random.default_rng(seed).permutation(len(y))
    back, train = order[chosen[::4]], order[np.delete(chosen, np.s_[::4])]
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    bias = np.log(y.mean() / (1 - y.mean()))

    def take(rows_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = first[rows_at + 1] - first[rows_at]
        at = flat.spread(first[rows_at], length)
        return index[at], share[at], np.repeat(np.arange(len(rows_at)), length)

    for _ in range(epochs):
        for k in range(0, len(train), 256):
            rows_at = train[k:k + 256]
            i, s, r = take(rows_at)
            raw = np.bincount(r, weights[i] * s, len(rows_at)) + bias
            error = 1 / (1 + np.exp(-raw)) - y[rows_at]
            gradient = np.bincount(i, s * error[r], len(weights)) / len(rows_at) + 1e-7 * weights
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights -= 0.3 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    i, s, r = take(back)
    slope, offset = logistic(np.bincount(r, weights[i] * s, len(back))[:, None], y[back])
    return Classifier(weights, float(slope[0]), float(offset))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Slopes and offset of a small logistic regression, by Newton steps.

    Labels are pulled slightly towards the middle, so separable data keep finite slopes.
    """
    design = np.column_stack((x, np.ones(len(x))))
    target = y * (1 - 2e-3) + 1e-3
    w = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        pull = ridge * w
        pull[-1] = 0
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(w))
        move = np.linalg.solve(hessian, design.T @ (target - p) - pull)
        w += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-8:
            break
    return w[:-1], float(w[-1])


def score(df: DataFrame, model: Classifier, text: str = "text", key: str = "doc_id",
          min_words: int = 50, max_repeated: float = 0.5, threshold: float = 0.3) -> DataFrame:
    """Statistics and verdict for every text.

    Columns: the key; n_words; word_chars (characters in words); n_symbols (characters
    among ``# * $ % & | < >``); n_dup_lines (lines with a word that repeat an earlier line
    of the text); n_repeat_words (words inside three-word windows that occur twice or more
    in the text); base_failed (fewer than ``min_words`` words, or a larger share of repeated
    words than ``max_repeated``); quality (probability of a good text); kept (not
    base_failed, and quality reaches ``threshold``).

    Null and empty texts have no words, so they fail. Repeated rows each get their row.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        own = shared.value
        for a, b, data, offsets in flat.slices(batch.column(text)):
            starts, stops, first = flat.words(data, offsets)
            n_words = np.diff(first)
            repeated = _repeated_words(flat.span_hashes(data, starts, stops), first)
            quality = own.probability(raw_scores(own.weights, data, offsets))
            failed = (n_words < min_words) | (repeated > max_repeated * n_words)
            yield {
                key: batch.column(key)[a:b], "n_words": n_words,
                "word_chars": flat.sums(((data & 0xC0) != 0x80) & ~flat.IS_SPACE[data], offsets),
                "n_symbols": flat.sums(SYMBOLS[data], offsets),
                "n_dup_lines": _repeated_lines(data, offsets, starts), "n_repeat_words": repeated,
                "base_failed": failed, "quality": quality, "kept": ~failed & (quality >= threshold),
            }

    kind = df.schema[key].dataType.simpleString()
    return map_batches(narrow(df, key, text), run,
                       f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, quality double, kept boolean")


def _repeated_words(word: np.ndarray, first: np.ndarray, size: int = 3) -> np.ndarray:
    window = flat.windows(word, size)
    text = flat.owners(first)
    whole = text[:len(window)] == text[size - 1:] if len(window) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    keyed = flat.mix(window[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, count = np.unique(keyed, return_inverse=True, return_counts=True)
    twice = at[count[inverse] > 1]
    covered = np.zeros(len(word), bool)
    for k in range(size):
        covered[twice + k] = True
    return flat.sums(covered, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    starts, stops, first = flat.runs(data != 10, offsets)
    at = np.searchsorted(word_starts, starts)
    filled = np.append(word_starts, len(data) + 1)[at] < stops
    text = flat.owners(first)[filled]
    lines = flat.span_hashes(data, starts[filled], stops[filled])
    keyed = flat.mix(lines + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(keyed, return_index=True)
    n = len(offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[earliest], minlength=n)
