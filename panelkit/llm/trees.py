"""Small boosted regression trees, kept as flat NumPy node arrays.

Fitting runs on a bounded sample on the driver. Scoring walks all trees level
by level over whole batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 48


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees; ``left`` is -1 at a leaf and ``roots`` holds each tree's first node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of ``x``."""
        out = np.full(len(x), self.intercept)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                inner = self.left[node] >= 0
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(inner, np.where(low, self.left[node], self.right[node]), node)
            out += self.value[node]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _best_split(binned, g, h, rows, edges, monotone, low, high, ridge, least):
    """The split with the largest gain that respects the monotonic directions."""
    g_all, h_all = g[rows].sum(), h[rows].sum()
    best = (1e-6, None)
    for f, cuts in enumerate(edges):
        if len(cuts) == 0:
            continue
        gl = np.cumsum(np.bincount(binned[rows, f], g[rows], len(cuts) + 1))[:-1]
        hl = np.cumsum(np.bincount(binned[rows, f], h[rows], len(cuts) + 1))[:-1]
        gr, hr = g_all - gl, h_all - hl
        vl = np.clip(-gl / (hl + ridge), low, high)
        vr = np.clip(-gr / (hr + ridge), low, high)
        score = lambda v, a, b: -(a * v + 0.5 * (b + ridge) * v * v)
        gain = score(vl, gl, hl) + score(vr, gr, hr) - score(np.clip(-g_all / (h_all + ridge), low, high), g_all, h_all)
        gain[(hl < least) | (hr < least) | (monotone[f] * (vr - vl) < 0)] = -np.inf
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (gain[k], (f, k, vl[k], vr[k]))
    return best[1]


def fit_boosted(x: np.ndarray, y: np.ndarray, weight: np.ndarray, n_trees: int, depth: int, rate: float = 0.15,
                monotone: dict[int, int] | None = None, ridge: float = 1.0, least: float = 2.0) -> Trees:
    """Fit boosted trees of the log-odds of ``y`` (0 or 1).

    ``monotone`` maps a feature's index to 1 (the score may only rise with it) or
    -1 (only fall). Children of a constrained split stay on their side of the
    middle of the two values, so the constraint holds for the whole tree. With one
    class or no rows, the model is a constant.
    """
    directions = np.zeros(x.shape[1])
    for f, d in (monotone or {}).items():
        directions[f] = d
    weight = weight / weight.mean() if len(weight) else weight
    share = min(max((weight * y).sum() / max(weight.sum(), 1e-9), 1e-3), 1 - 1e-3) if len(y) else 0.5
    nodes: list[list[float]] = []
    roots: list[int] = []
    margin = np.full(len(x), np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    for _ in range(n_trees if len(np.unique(y)) > 1 else 0):
        p = sigmoid(margin)
        g, h = weight * (p - y), weight * np.maximum(p * (1 - p), 1e-6)
        roots.append(len(nodes))
        nodes.append([0, 0.0, -1, -1, 0.0])
        todo = [(roots[-1], np.arange(len(x)), 0, -np.inf, np.inf)]
        while todo:
            at, rows, level, low, high = todo.pop()
            value = float(np.clip(-g[rows].sum() / (h[rows].sum() + ridge), low, high))
            split = _best_split(binned, g, h, rows, edges, directions, low, high, ridge, least) if level < depth else None
            if split is None:
                nodes[at][4] = rate * value
                margin[rows] += rate * value
                continue
            f, k, left_value, right_value = split
            middle = (left_value + right_value) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(directions[f]), ((low, high), (low, high)))
            goes_left = binned[rows, f] <= k
            nodes[at][:4] = [f, edges[f][k], len(nodes), len(nodes) + 1]
            for side, bound in zip((goes_left, ~goes_left), bounds):
                todo.append((len(nodes), rows[side], level + 1, *bound))
                nodes.append([0, 0.0, -1, -1, 0.0])
    table = np.array(nodes, dtype=np.float64).reshape(-1, 5)
    return Trees(table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64),
                 table[:, 3].astype(np.int64), table[:, 4], np.array(roots, dtype=np.int64), depth,
                 float(np.log(share / (1 - share))))
