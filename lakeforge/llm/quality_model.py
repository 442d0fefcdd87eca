"""A quality classifier: a generalised additive model with pairwise interactions.

The log-odds of a good document are a sum of lookup tables, one per text statistic
and one per chosen pair of statistics.  Boosting visits the statistics in turn and
adds a small step to each table, found by a tree of at most three leaves (four
quadrants for a pair).  Scoring is vectorised: find each value's bin, add up table cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and log-odds tables; a value equal to an edge falls below it."""
    names: tuple[str, ...]
    intercept: float
    edges: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    coarse: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int, np.ndarray], ...]

    def score(self, columns: list[np.ndarray]) -> np.ndarray:
        """Probability of a good document for columns given in the order of ``names``."""
        total = np.full(len(columns[0]), self.intercept)
        for values, edges, table in zip(columns, self.edges, self.tables):
            total += table[np.searchsorted(edges, values)]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], columns[i]),
                           np.searchsorted(self.coarse[j], columns[j])]
        return 1 / (1 + np.exp(-total))

    def column(self, statistics: Column) -> Column:
        """The score of a struct column that has a field for each of ``names``."""
        model = self

        @F.arrow_udf(DoubleType())
        def score(rows: pa.Array) -> pa.Array:
            return pa.array(model.score([rows.field(name).to_numpy(zero_copy_only=False)
                                         for name in model.names]))

        return score(statistics)


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    points = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1), method="nearest"))
    return (points[1:] + points[:-1]) / 2


def _gain(g, h, ridge):
    return g * g / (h + ridge)


def _line_step(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """Leaf values per bin of a tree with up to three leaves over one statistic."""
    bounds = [0, len(g)]
    for _ in range(2):
        best = (1e-12, None)
        for low, high in zip(bounds, bounds[1:]):
            cg, ch = np.cumsum(g[low:high]), np.cumsum(h[low:high])
            gain = _gain(cg[:-1], ch[:-1], ridge) + _gain(cg[-1] - cg[:-1], ch[-1] - ch[:-1], ridge) \
                - _gain(cg[-1], ch[-1], ridge)
            if len(gain) and gain.max() > best[0]:
                best = gain.max(), low + int(gain.argmax()) + 1
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    leaf = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return (np.bincount(leaf, g) / (np.bincount(leaf, h) + ridge))[leaf]


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best cut of a pair's grid into four quadrants."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(c):
        a, right, below, whole = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return a, right - a, below - a, whole - right - below + a

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)
    sums = list(zip(parts(cg), parts(ch)))
    gain = sum(_gain(pg, ph, ridge) for pg, ph in sums) - _gain(cg[-1, -1], ch[-1, -1], ridge)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(g)
    areas = (np.s_[:i + 1, :j + 1], np.s_[:i + 1, j + 1:], np.s_[i + 1:, :j + 1], np.s_[i + 1:, j + 1:])
    for area, (pg, ph) in zip(areas, sums):
        step[area] = pg[i, j] / (ph[i, j] + ridge)
    return float(gain[i, j]), step


def fit(names: tuple[str, ...], columns: list[np.ndarray], good: np.ndarray, rounds: int = 120,
        rate: float = 0.1, bins: int = 64, pair_bins: int = 12, n_pairs: int = 6,
        ridge: float = 5.0) -> AdditiveModel:
    """Fit the tables to rows marked good (1) or bad (0).

    Without rows the score is one half everywhere; with one class only it is constant.
    """
    good = np.asarray(good, float)
    share = (good.sum() + 1) / (len(good) + 2)
    intercept = float(np.log(share / (1 - share)))
    if good.sum() in (0, len(good)):
        empty = tuple(np.empty(0) for _ in names)
        return AdditiveModel(names, intercept, empty, tuple(np.zeros(1) for _ in names), empty, ())
    edges = [_edges(c, bins) for c in columns]
    coarse = [_edges(c, pair_bins) for c in columns]
    at = [np.searchsorted(e, c) for e, c in zip(edges, columns)]
    near = [np.searchsorted(e, c) for e, c in zip(coarse, columns)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(good), intercept)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            g, h = slopes()
            step = rate * _line_step(np.bincount(at[k], g, len(table)), np.bincount(at[k], h, len(table)), ridge)
            table += step
            total += step[at[k]]

    def grid(i, j):
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        cell = near[i] * shape[1] + near[j]
        return cell, shape

    def pair_step(i, j, g, h):
        cell, shape = grid(i, j)
        size = shape[0] * shape[1]
        return _quadrants(np.bincount(cell, g, size).reshape(shape), np.bincount(cell, h, size).reshape(shape), ridge)

    g, h = slopes()
    ranked = sorted(combinations(range(len(names)), 2), key=lambda ij: -pair_step(*ij, g, h)[0])
    pairs = [(i, j, np.zeros(grid(i, j)[1])) for i, j in ranked[:n_pairs]]
    for _ in range(rounds // 2):
        for i, j, table in pairs:
            step = rate * pair_step(i, j, *slopes())[1]
            table += step
            total += step[near[i], near[j]]
    return AdditiveModel(names, intercept, tuple(edges), tuple(tables), tuple(coarse), tuple(pairs))
