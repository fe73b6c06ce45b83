"""Words, characters and lines of many texts at once, as flat numpy arrays.

The text operators run inside ``mapInArrow``. A batch's texts already lie one after
another in a single Arrow buffer, so instead of looping over words in Python the
operators look at that buffer as one array, with the positions where texts and words
begin. Batches are cut into slices of about a megabyte (always whole texts) to bound a
task's memory. A null text counts as empty.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, row after the last, UTF-8 bytes, offsets of the texts in them).
    """
    texts = texts.cast(pa.string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked positions, never crossing a text's edge or a position in ``cuts``.

    Returns the runs' starts and ends, and for each text the number of its first run
    (one entry more than there are texts).
    """
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    here = np.append(inside, False)
    before = np.concatenate(([False], inside))
    starts = np.flatnonzero(here & (edge | ~before))
    stops = np.flatnonzero(before & (edge | ~here))
    return starts, stops, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word."""
    return runs(~IS_SPACE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(29)
    x *= _U(0xA0761D6478BD642F)
    return x ^ (x >> _U(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, _U)
        p[0] = 1
        out.append(np.cumprod(p, dtype=_U))
    return tuple(out)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte or code-point array.

    Equal spans get equal hashes wherever they stand: a running sum of the symbols
    times powers of an odd base gives every span's polynomial by one subtraction.
    """
    if not len(starts):
        return np.zeros(0, _U)
    size = 1 << max(20, int(len(symbols) + 1).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(symbols) + 1, _U)
    np.cumsum(mix(symbols.astype(_U) + _U(1)) * up[:len(symbols)], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(_U))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes, by the run's first position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for k in range(size):
        out *= _U(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from every text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    total = np.concatenate((np.zeros(1, np.float64 if values.dtype.kind == "f" else np.int64), np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[first[1:]] - total[first[:-1]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters as numbers, and where each text begins in them."""
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, lead[offsets]


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x2FFF):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def lower(points: np.ndarray) -> np.ndarray:
    """Lower-case characters one by one (those that become two stay as they are)."""
    return _folding()[points]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)])


def is_letter(points: np.ndarray) -> np.ndarray:
    """Which characters are letters of any script."""
    return _letters()[points]
