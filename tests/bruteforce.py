"""Small brute-force versions of the numeric operators, used as test oracles.

They hold every point in memory and compare all pairs, so they only suit the
hand-sized and small-scale inputs of the tests.
"""

from __future__ import annotations

import numpy as np


def standardize(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    out = np.zeros_like(x)
    for j in range(x.shape[1]):
        if std[j] > 0:
            out[:, j] = (x[:, j] - mean[j]) / std[j]
    return out


def pair_distances(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    n, d = x.shape
    total = np.zeros((n, n))
    for j in range(d):
        diff = x[:, j][:, None] - x[:, j][None, :]
        total = total + diff * diff
    return np.sqrt(total)


def knn(x: np.ndarray, k: int) -> np.ndarray:
    """n x k matrix of sorted distances, self included at rank 1."""
    dist = pair_distances(x)
    return np.sort(dist, axis=1)[:, :k]


def knee(y, sensitivity: float = 1.0):
    """Sequential knee walk over an ascending curve; returns (index, value) or (None, None)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 or y.max() == y.min():
        return None, None
    ymin, ymax = y.min(), y.max()
    d = np.array([(1.0 - (y[n - 1 - i] - ymin) / (ymax - ymin)) - i / (n - 1) for i in range(n)])
    prev = np.concatenate([[d[0]], d[:-1]])
    nxt = np.concatenate([d[1:], [d[-1]]])
    is_max = (d >= prev) & (d >= nxt)
    is_min = (d <= prev) & (d <= nxt)
    maxima = np.flatnonzero(is_max)
    if len(maxima) == 0:
        return None, None
    m, t = None, None
    for i in range(maxima[0], n - 1):
        if is_max[i]:
            m = i
            t = d[i] - sensitivity / (n - 1)
        if is_min[i]:
            t = 0.0
        if d[i + 1] < t - 1e-9:
            idx = n - 1 - m
            return idx, y[idx]
    return None, None


def dbscan(x: np.ndarray, eps: float, min_samples: int, order=None):
    """Labels and roles by the order-free definition; ``order`` gives each point's key rank."""
    dist = pair_distances(x)
    n = len(x)
    order = np.arange(n) if order is None else np.asarray(order)
    near = dist <= eps
    counts = near.sum(axis=1)
    core = counts >= min_samples
    comp = -np.ones(n, dtype=int)
    roots = []
    for start in sorted(np.flatnonzero(core), key=lambda i: order[i]):
        if comp[start] >= 0:
            continue
        cid = len(roots)
        roots.append(start)
        stack = [start]
        comp[start] = cid
        while stack:
            p = stack.pop()
            for q in np.flatnonzero(near[p] & core):
                if comp[q] < 0:
                    comp[q] = cid
                    stack.append(q)
    labels = comp.copy()
    roles = np.where(core, "core", "noise").astype(object)
    for p in range(n):
        if not core[p]:
            adj = [comp[q] for q in np.flatnonzero(near[p] & core)]
            if adj:
                labels[p] = min(adj)
                roles[p] = "border"
    return labels, roles, counts
