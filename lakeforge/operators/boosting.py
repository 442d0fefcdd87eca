"""Distributed multiclass gradient-boosted trees on binned features.

Training follows the histogram method (Friedman 2001; Chen and Guestrin 2016;
Ke et al. 2017) laid out as Spark jobs:

* Rows are held once as a DataFrame of bins (one small integer per input
  term), label, class weight and running scores.  Several models are
  trained side by side on the same rows: every row names its *fit set* (for
  example one cross-validation fold complement) and carries one score vector
  per parameter *config*, so one pass serves all folds and candidates.
* Trees grow best leaf first: of all leaves the one whose best split gains most is
  split next.  Growth goes in passes that search splits for many nodes at once
  (:class:`Growing`), as many as a tree is deep, not one for each split.
* When every fit set is small enough (a checked size bound), each (fit set, config)
  has a task of its own that grows all its trees (:func:`grow_tree`) and scores its
  rows: one Spark job for all rounds of all models.
* Otherwise rows are partitioned by (fit set, hash bucket), and each pass is a Spark job.  Each task builds partial gradient and hessian
  histograms for the open nodes of every (fit set, config, class) tree with NumPy
  ``bincount``; they are summed by node, a task searches splits, and only the
  winning splits reach the driver.  Children inherit their totals from the
  parent's histogram, so leaf values need no extra pass.
  Scores are written into the row state after every round.  Written states are
  checkpointed or persisted, so plans stay small and a lost executor recomputes at
  most a few rounds.

Softmax loss: g = w (p - y), h = w p (1 - p); split gain
GL^2/HL + GR^2/HR - G^2/H (no L2 penalty); leaf value -lr G/H; at least
``min_samples_leaf`` rows per leaf.  Scores start at the log of the weighted
class priors.  With early stopping a 10% stratified validation part is held
out and a model stops once its validation loss has not improved on the best
of the previous ``patience`` rounds by more than ``tol``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.session import cut_lineage
from lakeforge.spec import (EARLY_STOP_PATIENCE, EARLY_STOP_TOL, MAX_BINS, MIN_SAMPLES_LEAF)

TRAIN, EVAL, VALID = 0, 1, 2
#: Rows that are added to histograms at a time.
CHUNK = 1 << 14
ALL_LEAVES = np.uint64(2 ** 64 - 1)


@dataclass(frozen=True)
class BoostConfig:
    """Parameters of one boosted-tree model."""

    learning_rate: float = 0.1
    max_leaves: int = 31
    rounds: int = 100


@dataclass
class Tree:
    """One regression tree; the children of its s-th split are nodes 2s - 1 and 2s."""

    split_no: dict[int, int] = field(default_factory=dict)     # internal node -> s, from 1
    feature: dict[int, int] = field(default_factory=dict)      # internal node -> term
    threshold_bin: dict[int, int] = field(default_factory=dict)
    threshold: dict[int, float] = field(default_factory=dict)  # value <= threshold goes left
    gain: dict[int, float] = field(default_factory=dict)
    value: dict[int, float] = field(default_factory=dict)      # leaf -> output
    n_rows: dict[int, int] = field(default_factory=dict)       # training rows, any node

    def arrays(self):
        """Per node: term (-1 for a leaf), left child, threshold bin, threshold, value."""
        size = 2 * len(self.split_no) + 1
        feat = np.full(size, -1, dtype=np.int64)
        left = np.zeros(size, dtype=np.int64)
        tbin = np.zeros(size, dtype=np.int64)
        thr = np.zeros(size, dtype=np.float64)
        val = np.zeros(size, dtype=np.float64)
        for n, s in self.split_no.items():
            feat[n], left[n], tbin[n] = self.feature[n], 2 * s - 1, self.threshold_bin[n]
            thr[n] = self.threshold[n]
        for n, v in self.value.items():
            val[n] = v
        return feat, left, tbin, thr, val


def route(feat: np.ndarray, left: np.ndarray, split_at: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Leaf reached by every row of ``x`` (rows x terms).

    ``feat[n]`` is the term split at node n (-1 for a leaf) and ``left[n]`` its left
    child, the right one being next to it; each step only touches the rows still at
    an inner node.  ``x`` should be laid out row by row, else it is copied.
    """
    node, values = np.zeros(len(x), dtype=np.int64), x.reshape(-1)
    rows, cur = np.arange(len(x)), node
    first = rows * x.shape[1]   # where each row's values begin
    while True:
        term = feat.take(cur)
        inner = np.flatnonzero(term >= 0)
        if len(inner) < len(rows):
            node[rows] = cur
            rows, cur, first, term = (own.take(inner) for own in (rows, cur, first, term))
        if not len(rows):
            return node
        cur = left.take(cur) + (values.take(first + term) > split_at.take(cur))


class LeafTable:
    """A tree of up to 64 leaves, laid out to find the leaves of many rows by their bins, without walking the tree.

    Leaves are bits, from left to right.  A step to the right at a node closes the leaves on its
    left.  For each term, a table has the leaves that all splits by that term leave open to the
    rows of each bin.  Of the leaves open by all terms, a row's own is the first.
    """

    def __init__(self, feat: np.ndarray, left: np.ndarray, split_at: np.ndarray, val: np.ndarray):
        inner = np.flatnonzero(feat >= 0)
        self.terms, self.slot = np.unique(feat[inner], return_inverse=True)
        self.bin = split_at[inner] + 1   # the first bin that goes right
        child, leaves, start = left.tolist(), [1] * len(feat), [0] * len(feat)
        for n in reversed(inner.tolist()):   # children have larger numbers than their parent
            leaves[n] = leaves[child[n]] + leaves[child[n] + 1]
        self.values, ends = np.full(leaves[0], val[0]), feat < 0
        for n in inner.tolist():
            start[child[n]], start[child[n] + 1] = start[n], start[n] + leaves[child[n]]
            for end in (child[n], child[n] + 1):
                if ends[end]:
                    self.values[start[end]] = val[end]
        self.open = np.array([2 ** 64 - 1 ^ (2 ** leaves[child[n]] - 1 << start[n]) for n in inner.tolist()], np.uint64)

    def of(self, bins: np.ndarray, n_bins: int) -> np.ndarray:
        """The leaf value of every row of ``bins`` (terms x rows)."""
        tables = np.full((len(self.terms), n_bins), ALL_LEAVES)
        np.bitwise_and.at(tables, (self.slot, self.bin), self.open)
        np.bitwise_and.accumulate(tables, axis=1, out=tables)
        found = np.full(bins.shape[1], ALL_LEAVES)
        for term, table in zip(self.terms.tolist(), tables):
            found &= table.take(bins[term])
        return self.values.take(np.bitwise_count(~found & (found - np.uint64(1))))


class Growing:
    """A tree that grows best leaf first while its nodes' best splits become known.

    A pass finds the best splits of all ``open`` nodes.  Among the splits known so far a
    greedy order picks the best leaf, again and again, until the leaf budget is spent.
    Splits found later only add rivals, so a node not picked now never will be: only the
    children of picked nodes are opened, and the tree is done when all of those are known.
    """

    def __init__(self, max_leaves: int, min_samples_leaf: int):
        self.max_leaves, self.min_samples_leaf = max_leaves, min_samples_leaf
        self.open = [0]
        self.known: dict[int, tuple[float, int, int]] = {}   # node -> (gain, term, bin)
        self.halves: dict[int, tuple] = {}                   # node -> left side's G, H, rows
        self.left: dict[int, int] = {}                       # node -> left child, in order of opening
        self.totals: dict[int, tuple[float, float, int]] = {0: (0.0, 0.0, 0)}

    def picked(self) -> list[int]:
        """Split nodes, best first among the leaves at each step; ties go to the leaf that was made first."""
        waiting = [(-self.known[0][0], 0, 0)] if 0 in self.known else []
        order: list[int] = []
        while waiting and len(order) < self.max_leaves - 1:
            node = heapq.heappop(waiting)[2]
            order.append(node)
            if node in self.left:
                for side, child in enumerate((self.left[node], self.left[node] + 1)):
                    if child in self.known:
                        heapq.heappush(waiting, (-self.known[child][0], 2 * len(order) + side, child))
        return order

    def learn(self, found: list[dict]) -> list[int]:
        """Take in the open nodes' totals and best splits; returns the nodes split anew."""
        for row in found:
            node, gain = int(row["node"]), row["gain"]
            if node == 0:
                self.totals[0] = (float(row["GT"]), float(row["HT"]), int(row["NT"]))
            if gain is not None and not math.isnan(gain) and gain > 1e-12:
                self.known[node] = (float(gain), int(row["f"]), int(row["b"]))
                self.halves[node] = (float(row["GL"]), float(row["HL"]), int(row["NL"]))
        new = [node for node in self.picked() if node not in self.left]
        self.open = []
        for node in new:
            child = self.left[node] = 2 * len(self.left) + 1
            self.totals[child] = self.halves[node]
            self.totals[child + 1] = tuple(a - b for a, b in zip(self.totals[node], self.halves[node]))
            self.open += [c for c in (child, child + 1) if self.totals[c][2] >= 2 * self.min_samples_leaf]
        return new

    def arrays(self):
        """What :func:`route` needs to place rows by their bins while the tree grows."""
        size = 2 * len(self.left) + 1
        feat, left, tbin = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for node, child in self.left.items():
            feat[node], tbin[node], left[node] = *self.known[node][1:], child
        return feat, left, tbin

    def numbered(self) -> tuple[dict[int, int], dict[int, int]]:
        """The finished tree's nodes with their numbers in it, and its split nodes with the numbers of their splits."""
        number, splits = {0: 0}, {}
        for s, node in enumerate(self.picked(), 1):
            splits[node] = s
            number[self.left[node]], number[self.left[node] + 1] = 2 * s - 1, 2 * s
        return number, splits

    def nodes(self) -> list[tuple]:
        """The finished tree: (node, split_no, term, bin, gain, G, H, rows), split fields None for leaves."""
        number, splits = self.numbered()
        return [(n, splits.get(node), *((self.known[node][1], self.known[node][2], self.known[node][0])
                                        if node in splits else (None, None, None)), *self.totals[node])
                for node, n in number.items()]


def finished_tree(nodes: list[tuple], learning_rate: float, edges: list[list[float]] | None = None) -> Tree:
    """A tree from :meth:`Growing.nodes`, with thresholds from the terms' bin edges if given."""
    tree = Tree()
    for n, s, f, b, gain, g, h, rows in nodes:
        tree.n_rows[n] = rows
        if s is None:
            tree.value[n] = -learning_rate * g / h if h > 0 else 0.0
        else:
            tree.split_no[n], tree.feature[n], tree.threshold_bin[n] = s, f, b
            tree.threshold[n], tree.gain[n] = edges[f][b] if edges else math.nan, gain
    return tree


def softmax(scores: np.ndarray) -> np.ndarray:
    z = scores - scores.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _hist_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in [
        ("fs", T.IntegerType()), ("c", T.IntegerType()), ("k", T.IntegerType()),
        ("node", T.LongType()), ("f", T.IntegerType()), ("b", T.IntegerType()),
        ("G", T.DoubleType()), ("H", T.DoubleType()), ("N", T.LongType())]])


def _tree_histograms(pdf, open_nodes, trees, n_terms, n_classes, n_configs, n_bins):
    """Dense histograms of this frame's rows, per (fs, c, k): (key, nodes, G, H, N).

    G, H and N have shape (open nodes, terms, bins).
    """
    bin_cols = [f"b{i}" for i in range(n_terms)]
    term_ids = np.arange(n_terms)
    pdf = pdf[pdf["role"] == TRAIN]
    for fs, part in pdf.groupby("fs", sort=False):
        bins = np.ascontiguousarray(part[bin_cols], dtype=np.int64)
        w = part["w"].to_numpy()
        y = part["y"].to_numpy()
        for c in range(n_configs):
            slots = open_nodes.get((int(fs), c))
            if not slots:
                continue
            p = softmax(part[[f"s{c}_{k}" for k in range(n_classes)]].to_numpy())
            for k, node_slot in slots.items():
                node = route(*trees[(int(fs), c, k)], bins)
                nodes = np.fromiter(node_slot, dtype=np.int64)
                lookup = np.full(max(int(node.max()), int(nodes.max())) + 1, -1)
                lookup[nodes] = np.arange(len(nodes))
                slot = lookup[node]
                m = slot >= 0
                if not m.any():
                    continue
                pk = p[m, k]
                g = w[m] * (pk - (y[m] == k))
                h = w[m] * pk * (1.0 - pk)
                idx = ((slot[m][:, None] * n_terms + term_ids[None, :]) * n_bins
                       + bins[m]).ravel()
                size = len(nodes) * n_terms * n_bins
                shape = (len(nodes), n_terms, n_bins)
                yield ((int(fs), c, k), nodes,
                       np.bincount(idx, np.repeat(g, n_terms), size).reshape(shape),
                       np.bincount(idx, np.repeat(h, n_terms), size).reshape(shape),
                       np.bincount(idx, None, size).reshape(shape))


def _hist_pass(open_nodes, trees, n_terms, n_classes, n_configs, n_bins):
    """mapInPandas function: a task's partial histograms, summed over all its
    Arrow batches and emitted once as sparse rows (bins holding rows only)."""
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for key, nodes, G, H, N in _tree_histograms(
                    pdf, open_nodes, trees, n_terms, n_classes, n_configs, n_bins):
                if key in acc:
                    acc[key][1] += G
                    acc[key][2] += H
                    acc[key][3] += N
                else:
                    acc[key] = [nodes, G, H, N]
        cols = {name: [] for name in ("fs", "c", "k", "node", "f", "b", "G", "H", "N")}
        for (fs, c, k), (nodes, G, H, N) in acc.items():
            nz = np.nonzero(N.ravel())[0]
            s_idx, rem = np.divmod(nz, n_terms * n_bins)
            f_idx, b_idx = np.divmod(rem, n_bins)
            for name, v in (("fs", np.full(len(nz), fs, np.int32)),
                            ("c", np.full(len(nz), c, np.int32)),
                            ("k", np.full(len(nz), k, np.int32)), ("node", nodes[s_idx]),
                            ("f", f_idx.astype(np.int32)), ("b", b_idx.astype(np.int32)),
                            ("G", G.ravel()[nz]), ("H", H.ravel()[nz]),
                            ("N", N.ravel()[nz].astype(np.int64))):
                cols[name].append(v)
        if cols["fs"]:
            yield pd.DataFrame({name: np.concatenate(v) for name, v in cols.items()})
    return run


SPLIT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("fs", T.IntegerType()), ("c", T.IntegerType()), ("k", T.IntegerType()),
    ("node", T.LongType()), ("GT", T.DoubleType()), ("HT", T.DoubleType()),
    ("NT", T.LongType()), ("f", T.IntegerType()), ("b", T.IntegerType()),
    ("gain", T.DoubleType()), ("GL", T.DoubleType()), ("HL", T.DoubleType()),
    ("NL", T.LongType())]])


def best_split(sums: np.ndarray, counts: np.ndarray, min_samples_leaf: int) -> dict[str, float]:
    """A node's totals and best split from its histograms (terms, bins).

    ``sums`` holds gradients as real and hessians as imaginary parts, so both are summed up
    in one go.  A split (term f, bin b) sends bins <= b left.  It qualifies when each side keeps
    ``min_samples_leaf`` rows and a positive hessian; gains are compared rounded to 1e-9, ties
    go to the smaller term, then the smaller bin.  ``gain`` is NaN when no split qualifies.
    """
    left, n_left = sums.cumsum(axis=1), counts.cumsum(axis=1)
    gt, ht, nt = left[0, -1].real, left[0, -1].imag, n_left[0, -1]
    # A split after an empty bin is the same as the one before it, which goes first.
    at = np.flatnonzero((counts > 0) & (n_left >= min_samples_leaf) & (n_left <= nt - min_samples_leaf))
    both = left.ravel().take(at)
    gl, hl = both.real.copy(), both.imag.copy()
    hr = ht - hl
    if len(at) and min(hl.min(), hr.min()) <= 0:
        ok = (hl > 0) & (hr > 0)
        at, gl, hl, hr = at[ok], gl[ok], hl[ok], hr[ok]
    found = {"GT": gt, "HT": ht, "NT": nt, "f": 0, "b": 0, "gain": math.nan, "GL": 0.0, "HL": 0.0, "NL": 0}
    if len(at):
        # GL^2/HL + GR^2/HR - G^2/H over one denominator.
        gain = np.round((gl * ht - gt * hl) ** 2 / (hl * hr * ht), 9)
        k = int(gain.argmax())
        f, b = divmod(int(at[k]), counts.shape[1])
        found |= {"f": f, "b": b, "gain": gain[k], "GL": gl[k], "HL": hl[k], "NL": n_left[f, b]}
    return found


def search_dense(keys: np.ndarray, G: np.ndarray, H: np.ndarray, N: np.ndarray,
                 min_samples_leaf: int) -> pd.DataFrame:
    """:func:`best_split` of histograms (nodes, terms, bins) as rows keyed by ``keys`` (nodes, 4): fs, c, k, node."""
    best = pd.DataFrame([best_split(g + 1j * h, n, min_samples_leaf) for g, h, n in zip(G, H, N)])
    found = pd.concat([pd.DataFrame(keys, columns=["fs", "c", "k", "node"]), best], axis=1)
    return found.astype({"fs": np.int32, "c": np.int32, "k": np.int32, "NT": np.int64, "f": np.int32,
                         "b": np.int32, "NL": np.int64})


def _row_counts(columns: np.ndarray, n_bins: int) -> np.ndarray:
    """Rows in every bin, (terms, bins)."""
    counts = np.zeros((len(columns), n_bins), np.int64)
    for own, column in zip(counts, columns):
        for start in range(0, len(column), CHUNK):
            own += np.bincount(column[start:start + CHUNK], None, n_bins)
    return counts


def _node_histogram(columns: np.ndarray, both: np.ndarray, rows: np.ndarray | None, n_bins: int,
                    counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A node's sums of ``both`` (gradients as real, hessians as imaginary parts) and its row counts, each (terms, bins).

    ``counts`` can be passed in if they are known.
    """
    sums = np.zeros((len(columns), n_bins), complex)
    if rows is not None:
        both = both.take(rows)
    if len(both) < 1500:   # few rows: one call for all terms
        places = (columns if rows is None else columns.take(rows, 1)) + np.arange(0, sums.size, n_bins)[:, None]
        places = places.ravel()
        np.add.at(sums.reshape(-1), places, np.tile(both, len(columns)))
        return sums, np.bincount(places, None, sums.size).reshape(sums.shape) if counts is None else counts
    known, counts = counts is not None, np.zeros(sums.shape, np.int64) if counts is None else counts
    # Some thousand rows at a time stay in the processor's cache for all terms.
    for start in range(0, len(both), CHUNK):
        part, own = both[start:start + CHUNK], None if rows is None else rows[start:start + CHUNK]
        for term, column in enumerate(columns):
            place = (column[start:start + CHUNK] if own is None else column.take(own)).astype(np.intp, copy=False)
            np.add.at(sums[term], place, part)
            if not known:
                counts[term] += np.bincount(place, None, n_bins)
    return sums, counts


def grow_tree(bins: np.ndarray | None, g: np.ndarray, h: np.ndarray, max_leaves: int,
              min_samples_leaf: int, n_bins: int, columns: np.ndarray | None = None,
              counts: np.ndarray | None = None) -> Growing:
    """Grow one tree on rows held in memory (a whole fit set); its ``rows`` are those of every node.

    One leaf is split at a time, so only nodes that the tree has are searched for splits.  Of two
    children only the one with fewer rows is counted; the other has what is left of their parent's
    histogram.  ``columns`` (``bins`` by term) and ``counts`` (rows in every bin) can be passed in when several
    trees grow on the same rows; ``bins`` is not needed then.
    """
    if columns is None:
        columns = np.ascontiguousarray(bins.T)
    growing = Growing(max_leaves, min_samples_leaf)
    rows = growing.rows = {0: np.arange(len(g))}
    growing.totals[0] = (g.sum(), h.sum(), len(g))
    both = g + 1j * h
    found = {0: _node_histogram(columns, both, None, n_bins, None if counts is None else counts.copy())}
    nodes, waiting = [0], []
    while True:
        for node in nodes:
            best = best_split(*found[node], min_samples_leaf)
            if best["gain"] > 1e-12:
                growing.known[node] = (float(best["gain"]), best["f"], best["b"])
                heapq.heappush(waiting, (-best["gain"], node))
        if not waiting:
            return growing
        n = heapq.heappop(waiting)[1]
        left = growing.left[n] = 2 * len(growing.left) + 1
        _, f, b = growing.known[n]
        goes_right = columns[f].take(rows[n]) > b
        rows[left], rows[left + 1] = rows[n][~goes_right], rows[n][goes_right]
        for child in (left, left + 1):
            growing.totals[child] = (g.take(rows[child]).sum(), h.take(rows[child]).sum(), len(rows[child]))
        if len(growing.left) == max_leaves - 1:
            return growing
        (sums, counts), nodes = found.pop(n), [c for c in (left, left + 1) if len(rows[c]) >= 2 * min_samples_leaf]
        if nodes:
            small, large = sorted((left, left + 1), key=lambda child: len(rows[child]))
            found[small] = _node_histogram(columns, both, rows[small], n_bins)
            sums -= found[small][0]
            counts -= found[small][1]
            found[large] = sums, counts


def search_splits(pdf: pd.DataFrame, n_terms: int, n_bins: int, min_samples_leaf: int,
                  chunk: int = 128) -> pd.DataFrame:
    """Merge sparse partial histograms and pick each node's best split."""
    keys = pdf[["fs", "c", "k", "node"]].to_numpy(dtype=np.int64)
    uniq, inv = np.unique(keys, axis=0, return_inverse=True)
    inv = inv.ravel()
    f = pdf["f"].to_numpy(dtype=np.int64)
    b = pdf["b"].to_numpy(dtype=np.int64)
    out = []
    for lo in range(0, len(uniq), chunk):
        hi = min(lo + chunk, len(uniq))
        sel = (inv >= lo) & (inv < hi)
        idx = ((inv[sel] - lo) * n_terms + f[sel]) * n_bins + b[sel]
        size = (hi - lo) * n_terms * n_bins
        shape = (hi - lo, n_terms, n_bins)
        G = np.bincount(idx, pdf["G"].to_numpy()[sel], size).reshape(shape)
        H = np.bincount(idx, pdf["H"].to_numpy()[sel], size).reshape(shape)
        N = np.bincount(idx, pdf["N"].to_numpy()[sel].astype(np.float64), size).reshape(shape)
        out.append(search_dense(uniq[lo:hi], G, H, N, min_samples_leaf))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(
        columns=[fld.name for fld in SPLIT_SCHEMA.fields])


def best_splits(hist: DataFrame, n_terms: int, n_bins: int, min_samples_leaf: int) -> DataFrame:
    """Per (fs, c, k, node): totals and the best split.

    Partial histograms are shuffled once on the node and summed there by Spark, so a
    task's Python side holds one histogram per node however many tasks built them.
    """
    parts = int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        frames = list(batches)
        if frames:
            yield search_splits(pd.concat(frames, ignore_index=True), n_terms, n_bins,
                                min_samples_leaf)
    summed = (hist.repartition(parts, "fs", "c", "k", "node").groupBy("fs", "c", "k", "node", "f", "b")
              .agg(F.sum("G").alias("G"), F.sum("H").alias("H"), F.sum("N").alias("N")))
    return summed.mapInPandas(run, SPLIT_SCHEMA)


def level_plan(open_nodes: dict) -> dict:
    """{(fs, c): {k: {node: slot}}} for the open nodes of a level."""
    plan: dict = {}
    for (fs, c, k), nodes in open_nodes.items():
        if nodes:
            plan.setdefault((fs, c), {})[k] = {n: i for i, n in enumerate(nodes)}
    return plan


#: What a task says of the model it has grown: a tree (class k from 0, one entry per node, split fields -1 or NaN for
#: leaves), a round's losses (k is -1), or a row's scores and its best classes after the scored rounds.
GROWN_SCHEMA = ("fs int, c int, r int, k int, node array<int>, s array<int>, f array<int>, b array<int>, gain array<double>, "
                "G array<double>, H array<double>, N array<bigint>, train_loss double, valid_loss double, "
                "row bigint, scores array<double>, best array<int>")


def _mean_loss(scores: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    if not len(y):
        return math.nan
    top = scores.max(axis=1)
    each = top + np.log(np.exp(scores - top[:, None]).sum(axis=1)) - scores[np.arange(len(y)), y]
    return float((w * each).sum() / w.sum())


def _by_model(state: DataFrame, models: list[tuple[int, int]], n_terms: int, n_classes: int, n_configs: int) -> DataFrame:
    """The rows of each (fit set, config) of ``models``, with its scores ``s0``.. only; one partition each."""
    places: dict[int, list] = {}
    for at, (fs, c) in enumerate(models):
        places.setdefault(fs, []).append(F.struct(F.lit(c).alias("c"), F.lit(at).alias("at")))
    own = F.create_map(*[x for fs, found in places.items() for x in (F.lit(fs), F.array(*found))])
    rows = state.where(F.col("fs").isin(list(places))).select("*", F.inline(own[F.col("fs")]))
    number = [name for name in ("row",) if name in state.columns]
    return rows.repartitionById(len(models), F.col("at")).select(
        "fs", "c", "role", "y", "w", *number, *[f"b{i}" for i in range(n_terms)],
        *[F.array(*[f"s{c}_{k}" for c in range(n_configs)])[F.col("c")].alias(f"s{k}") for k in range(n_classes)])


def _whole_models(n_classes, n_terms, n_bins, min_samples_leaf, configs, last_round, score_rounds, with_losses, stops):
    """mapInPandas function for tasks holding all rows of one model (:func:`_by_model`): grow all
    its trees, then score the rows; see :data:`GROWN_SCHEMA`.

    ``with_losses`` adds the losses of every round; the model ends early when ``stops(fs, validation losses)``.
    """
    bin_cols, score_cols = [f"b{i}" for i in range(n_terms)], [f"s{k}" for k in range(n_classes)]
    empty = dict.fromkeys(part.split()[0] for part in GROWN_SCHEMA.split(", "))
    names = list(empty)
    whole = {name: "Int64" for name in ("r", "k", "row")}

    def run(batches):
        frames, packed = [], []
        for pdf in batches:
            packed.append(pdf[bin_cols].to_numpy(dtype=np.min_scalar_type(n_bins - 1)).T)
            frames.append(pdf.drop(columns=bin_cols))
        if not frames:
            return
        rows, bins = pd.concat(frames, ignore_index=True), np.concatenate(packed, axis=1)
        del frames, packed
        fs, c = int(rows["fs"].iloc[0]), int(rows["c"].iloc[0])
        config, role = configs[c], rows["role"].to_numpy()
        train, others = np.flatnonzero(role == TRAIN), np.flatnonzero(role != TRAIN)
        valid = role[others] == VALID
        columns, other_bins = bins.take(train, axis=1), bins.take(others, axis=1)   # each term's bins side by side
        del bins
        # Terms that part the rows alike, such as a length and its square, are searched once, as the first of them.
        terms = np.sort(np.unique(columns, axis=0, return_index=True)[1])
        width = int(columns.max(initial=0)) + 1
        columns = np.ascontiguousarray(columns[terms])
        counts = _row_counts(columns, width)
        y, w = rows["y"].to_numpy(), rows["w"].to_numpy()
        start = rows[score_cols].to_numpy(dtype=np.float64)
        (y, held_y), (w, held_w) = ((own[train], own[others][valid]) for own in (y, w))
        scores, other_scores = start[train], start[others]
        out, losses, best = [], [], []

        def add_losses(r):
            losses.append(_mean_loss(other_scores[valid], held_y, held_w))
            out.append(empty | {"r": r, "k": -1, "train_loss": _mean_loss(scores, y, w), "valid_loss": losses[-1]})

        def taken():
            frame = pd.DataFrame([own | {"fs": fs, "c": c} for own in out], columns=names).astype(whole)
            out.clear()
            return frame

        if with_losses:
            add_losses(0)
        for r in range(1, last_round[fs, c] + 1):
            p = softmax(scores)
            for k in range(n_classes):
                pk = p[:, k]
                growing = grow_tree(None, w * (pk - (y == k)), w * pk * (1.0 - pk), config.max_leaves,
                                    min_samples_leaf, width, columns, counts)
                growing.known = {node: (gain, int(terms[f]), b) for node, (gain, f, b) in growing.known.items()}
                nodes = growing.nodes()
                leaf = (-1, -1, -1, math.nan)
                out.append(empty | {"r": r, "k": k} | dict(zip(names[4:12], map(np.array, zip(
                    *((n, *(leaf if s is None else (s, f, b, gain)), *sums) for n, s, f, b, gain, *sums in nodes))))))
                feat, left, tbin, _, val = finished_tree(nodes, config.learning_rate).arrays()
                number, splits = growing.numbered()
                for node in number.keys() - splits.keys():
                    scores[growing.rows[node], k] += val[number[node]]
                if len(others):
                    other_scores[:, k] += (LeafTable(feat, left, tbin, val).of(other_bins, n_bins) if len(feat) < 128
                                           else val[route(feat, left, tbin, other_bins.T)])
            if r in score_rounds:
                best.append((scores.argmax(axis=1), other_scores.argmax(axis=1)))
            if with_losses:
                add_losses(r)
                if stops(fs, losses):
                    break
            if len(out) > 500:
                yield taken()
        yield taken()
        # After its last round a model's scores stay as they are.
        best += [(scores.argmax(axis=1), other_scores.argmax(axis=1))] * (len(score_rounds) - len(best))
        for own, found, which in ((train, scores, 0), (others, other_scores, 1)):
            classes = np.column_stack([pair[which] for pair in best]) if best else np.zeros((len(own), 0), int)
            for at in range(0, len(own), 10_000):
                part = slice(at, at + 10_000)
                yield pd.DataFrame(empty | {"fs": fs, "c": c, "row": rows["row"].to_numpy()[own[part]], "scores": list(found[part]),
                                            "best": list(classes[part])}).astype(whole)
    return run


@dataclass
class Ensemble:
    """Trees of one model: ``trees[r][k]`` is round r's tree for class k."""

    classes: list[str]
    base_scores: list[float]
    config: BoostConfig
    trees: list[list[Tree]] = field(default_factory=list)

    def packed(self, n_rounds: int | None = None):
        """All trees as padded arrays (trees x nodes), each tree's class, and the terms' thresholds with the trees'
        :class:`LeafTable` (None if a tree has more than 64 leaves)."""
        flat = [(k, t.arrays()) for rt in self.trees[:n_rounds] for k, t in enumerate(rt)]
        width = max([len(a[0]) for _, a in flat] + [1])
        n = len(flat)
        feat = np.full((n, width), -1, dtype=np.int64)
        left = np.zeros((n, width), dtype=np.int64)
        thr = np.zeros((n, width))
        val = np.zeros((n, width))
        cls = np.zeros(n, dtype=np.int64)
        for i, (k, (f, to, _, t, v)) in enumerate(flat):
            m = len(f)
            feat[i, :m], left[i, :m], thr[i, :m], val[i, :m], cls[i] = f, to, t, v, k
        if width > 127:
            return feat, left, thr, val, cls, None
        known, split_at = [np.unique(thr[feat == term]) for term in range(feat.max(initial=-1) + 1)], np.zeros_like(feat)
        for term, own in enumerate(known):
            split_at[feat == term] = np.searchsorted(own, thr[feat == term])
        trees = [LeafTable(f[:len(a[0])], to, at, v) for (_, a), f, to, at, v in zip(flat, feat, left, split_at, val)]
        return feat, left, thr, val, cls, (known, trees)

    def scores(self, x: np.ndarray, n_rounds: int | None = None, packed=None) -> np.ndarray:
        """Raw class scores of rows ``x`` (rows x terms), tree by tree."""
        feat, left, thr, val, cls, tables = packed if packed is not None else self.packed(n_rounds)
        out = np.tile(np.asarray(self.base_scores, dtype=np.float64), (len(x), 1))
        x = np.ascontiguousarray(x, dtype=np.float64)
        if tables is None or len(x) < 500:   # too few rows to lay out tables for
            for i in range(feat.shape[0]):
                out[:, cls[i]] += val[i].take(route(feat[i], left[i], thr[i], x))
            return out
        # Rows are binned once, by all thresholds of the model.
        known, trees = tables
        bins = np.zeros((len(known), len(x)), np.int64)
        for own, thresholds, column in zip(bins, known, x.T):
            own[:] = np.where(np.isnan(column), 0, np.searchsorted(thresholds, column))
        n_bins = max(map(len, known), default=0) + 1
        for k, tree in zip(cls, trees):
            out[:, k] += tree.of(bins, n_bins)
        return out

    def predict_index(self, x: np.ndarray, n_rounds: int | None = None) -> np.ndarray:
        return np.argmax(self.scores(x, n_rounds), axis=1)


class GrownModels(Mapping):
    """Models by (fit set, config).  A model's trees stay in the table of all trees until it is asked for."""

    def __init__(self, grown: DataFrame, models: dict[tuple[int, int], Ensemble], edges: dict[int, list[list[float]]]):
        self._grown, self._models, self._edges = grown, models, edges

    def __getitem__(self, key: tuple[int, int]) -> Ensemble:
        model = self._models[key]
        if not model.trees:
            (fs, c), rate = key, model.config.learning_rate
            found = self._grown.where((F.col("fs") == fs) & (F.col("c") == c) & (F.col("k") >= 0))
            trees = {}
            for r, k, *parts in found.select("r", "k", "node", "s", "f", "b", "gain", "G", "H", "N").collect():
                nodes = [(n, None, None, None, None, *sums) if s < 0 else (n, s, f, b, gain, *sums)
                         for n, s, f, b, gain, *sums in zip(*parts)]
                trees[r, k] = finished_tree(nodes, rate, self._edges[fs])
            model.trees = [[trees[r, k] for k in range(len(model.classes))]
                           for r in range(1, max((r for r, _ in trees), default=0) + 1)]
        return model

    def __iter__(self):
        return iter(self._models)

    def __len__(self) -> int:
        return len(self._models)


@dataclass
class FitResult:
    """Models by (fit set, config) and the final row state (with scores)."""

    models: Mapping[tuple[int, int], Ensemble]
    state: DataFrame
    losses: dict[tuple[int, int], list[tuple[float, float]]]
    stopped_at: dict[tuple[int, int], int]


def stalled(losses: list[float], patience: int, tol: float) -> bool:
    """Whether none of the last ``patience`` losses is below the one before them by more than ``tol``."""
    return len(losses) > patience and min(losses[-patience:]) >= losses[-patience - 1] - tol


def fit_boosted_trees(rows: DataFrame, classes: list[str], edges: dict[int, list[list[float]]],
                      configs: list[BoostConfig], n_terms: int,
                      min_samples_leaf: int = MIN_SAMPLES_LEAF, max_bins: int = MAX_BINS,
                      early_stopping: dict[int, bool] | None = None,
                      patience: int = EARLY_STOP_PATIENCE, tol: float = EARLY_STOP_TOL,
                      score_rounds: tuple[int, ...] = (), track_loss: bool = False,
                      checkpoint_every: int = 5,
                      rows_per_partition: int = 500_000,
                      models_to_fit: set[tuple[int, int]] | None = None,
                      rounds_for: dict[tuple[int, int], int] | None = None) -> FitResult:
    """Train every (fit set, config) model on ``rows`` side by side.

    ``rows`` columns: fs, role (TRAIN / EVAL / VALID), rid, y (class index),
    w (class weight), b0.. (bins under fit set ``fs``'s ``edges``).  EVAL and
    VALID rows never shape trees but their scores are kept up to date; the
    returned state holds every row's final scores per config, and for each
    round in ``score_rounds`` a ``pred_r{round}_c{config}`` class index.
    ``models_to_fit`` restricts training to some (fit set, config) pairs and
    ``rounds_for`` stops some of them earlier than their config says.
    """
    spark = rows.sparkSession
    K, C = len(classes), len(configs)
    fitsets = sorted(edges)
    early_stopping = early_stopping or {}
    max_rounds = max(c.rounds for c in configs)

    # Base scores: log of weighted class priors of each fit set's training rows.
    priors = (rows.where(F.col("role") == TRAIN).groupBy("fs", "y")
                  .agg(F.sum("w").alias("wy")).collect())
    tot = {fs: 0.0 for fs in fitsets}
    for r in priors:
        tot[r.fs] += r.wy
    base = {fs: [-math.inf] * K for fs in fitsets}
    for r in priors:
        base[r.fs][r.y] = math.log(r.wy / tot[r.fs])
    base_map = F.create_map(*[x for fs in fitsets for x in (F.lit(fs), F.array(
        *[F.lit(v if v != -math.inf else -1e300) for v in base[fs]]))])
    score_cols = [F.col("_base")[k].alias(f"s{c}_{k}") for c in range(C) for k in range(K)]
    models = {(fs, c): Ensemble(classes, list(base[fs]), configs[c]) for fs in fitsets
              for c in range(C) if models_to_fit is None or (fs, c) in models_to_fit}
    last_round = {key: (rounds_for or {}).get(key, configs[key[1]].rounds) for key in models}
    need_losses = track_loss or any(early_stopping.values())

    def stops(fs: int, valid: list[float]) -> bool:
        return bool(early_stopping.get(fs)) and stalled(valid, patience, tol)

    sizes = {r.fs: r.n for r in rows.groupBy("fs").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = max(1, -(-max(sizes.values(), default=1) // rows_per_partition))
    if buckets == 1:
        # Every fit set fits in one task: each model's rows meet in a task of its own that grows all its trees.
        rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
        state = rows.withColumn("_base", base_map[F.col("fs")]).select(*rows.columns, *score_cols)
        # Those that take longest start first.
        order = sorted(models, key=lambda key: (-sizes.get(key[0], 0) * last_round[key] * configs[key[1]].max_leaves,
                                                configs[key[1]].learning_rate, key))
        scored = tuple(sorted(set(score_rounds)))
        grown = cut_lineage(_by_model(state, order, n_terms, K, C).mapInPandas(
            _whole_models(K, n_terms, max_bins, min_samples_leaf, configs, last_round, scored, need_losses, stops), GROWN_SCHEMA))
        losses = {key: [] for key in models}
        for r in grown.where("k = -1").select("fs", "c", "r", "train_loss", "valid_loss").orderBy("r").collect():
            losses[r.fs, r.c].append(tuple(math.nan if x is None else x for x in (r.train_loss, r.valid_loss)))
        stopped_at = {key: len(own) - 1 for key, own in losses.items() if stops(key[0], [valid for _, valid in own])}
        return FitResult(GrownModels(grown, models, edges), _with_scores(state, grown, scored, K, C), losses, stopped_at)

    # Otherwise rows are partitioned by (fit set, hash bucket).
    state = rows.withColumn("_base", base_map[F.col("fs")]).select(*rows.columns, *score_cols)
    n_parts = max(1, sum(-(-n // rows_per_partition) for n in sizes.values()))
    state = cut_lineage(state.repartitionByRange(n_parts, "fs", F.pmod(F.xxhash64("rid"), F.lit(buckets))))
    active = {key for key in models}
    losses: dict[tuple[int, int], list[tuple[float, float]]] = {key: [] for key in models}
    stopped_at: dict[tuple[int, int], int] = {}
    edge_of = {fs: edges[fs] for fs in fitsets}

    def record_losses(st: DataFrame):
        terms = []
        for c in range(C):
            s = [F.col(f"s{c}_{k}") for k in range(K)]
            mx = F.greatest(*s) if K > 1 else s[0]
            lse = mx + F.log(sum((F.exp(x - mx) for x in s[1:]), F.exp(s[0] - mx)))
            sy = F.element_at(F.array(*s), (F.col("y") + 1).cast("int"))
            terms.append(F.sum(F.col("w") * (lse - sy)).alias(f"l{c}"))
        agg = st.where(F.col("role").isin(TRAIN, VALID)).groupBy("fs", "role").agg(
            F.sum("w").alias("ws"), *terms).collect()
        got = {(r.fs, r.role): r for r in agg}
        for (fs, c) in models:
            tr, va = got.get((fs, TRAIN)), got.get((fs, VALID))
            lt = tr[f"l{c}"] / tr.ws if tr else float("nan")
            lv = va[f"l{c}"] / va.ws if va else float("nan")
            losses[(fs, c)].append((lt, lv))

    if need_losses:
        record_losses(state)

    for r in range(1, max_rounds + 1):
        if not active:
            break
        growing = {(fs, c, k): Growing(configs[c].max_leaves, min_samples_leaf) for (fs, c) in active for k in range(K)}
        while any(tree.open for tree in growing.values()):
            plan = level_plan({key: tree.open for key, tree in growing.items()})
            arrays = {key: tree.arrays() for key, tree in growing.items()}
            hist = state.mapInPandas(_hist_pass(plan, arrays, n_terms, K, C, max_bins), _hist_schema())
            found: dict[tuple, list[dict]] = {key: [] for key in growing}
            for row in best_splits(hist, n_terms, max_bins, min_samples_leaf).collect():
                found[row.fs, row.c, row.k].append(row.asDict())
            for key, tree in growing.items():
                tree.learn(found[key])
        round_trees = {key: finished_tree(tree.nodes(), configs[key[1]].learning_rate, edge_of[key[0]])
                       for key, tree in growing.items()}
        for (fs, c) in list(active):
            models[(fs, c)].trees.append([round_trees[(fs, c, k)] for k in range(K)])
        previous = state
        state = _apply_rounds(state, [{key: t.arrays() for key, t in round_trees.items()}], n_terms, K, C)
        if r % checkpoint_every == 0:
            state = cut_lineage(state)
        else:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
            state.count()
        if previous.is_cached:
            previous.unpersist()
        if r in score_rounds:
            before = state
            state = _with_predictions(state, r, K, C)
            if before.is_cached:
                before.unpersist()
        if need_losses:
            record_losses(state)
            for key in list(active):
                if stops(key[0], [valid for _, valid in losses[key]]):
                    stopped_at[key] = r
                    active.discard(key)
        for key in list(active):
            if r >= last_round[key]:
                active.discard(key)
    # Where all models stopped before a scored round, its predictions are the final ones.
    for scored in score_rounds:
        if f"pred_r{scored}_c0" not in state.columns:
            state = _with_predictions(state, scored, K, C)
    return FitResult(models=models, state=state, losses=losses, stopped_at=stopped_at)


def replay_losses(state: DataFrame, models: dict[tuple[int, int], Ensemble], n_terms: int,
                  K: int, fitset: int, config: int, n_rounds: int) -> DataFrame:
    """Class-weighted mean log loss per round 0..n_rounds on TRAIN and VALID rows.

    One pass: each task replays the model's trees round by round over its rows
    and emits per-round weighted loss sums, which Spark adds up.
    """
    ens = models[(fitset, config)]
    trees = [[t.arrays() for t in rt] for rt in ens.trees[:n_rounds]]
    base = np.asarray(ens.base_scores, dtype=np.float64)
    bin_cols = [f"b{i}" for i in range(n_terms)]
    schema = "role int, round int, wloss double, w double"

    def run(batches):
        for pdf in batches:
            pdf = pdf[(pdf["fs"] == fitset) & pdf["role"].isin([TRAIN, VALID])]
            if pdf.empty:
                continue
            bins = np.ascontiguousarray(pdf[bin_cols], dtype=np.int64)
            y, w, role = pdf["y"].to_numpy(), pdf["w"].to_numpy(), pdf["role"].to_numpy()
            scores = np.tile(base, (len(pdf), 1))
            out = []
            for r in range(len(trees) + 1):
                if r > 0:
                    for k, (feat, left, tbin, _, val) in enumerate(trees[r - 1]):
                        scores[:, k] += val[route(feat, left, tbin, bins)]
                mx = scores.max(axis=1)
                lse = mx + np.log(np.exp(scores - mx[:, None]).sum(axis=1))
                loss = w * (lse - scores[np.arange(len(y)), y])
                for rl in (TRAIN, VALID):
                    m = role == rl
                    out.append((rl, r, float(loss[m].sum()), float(w[m].sum())))
            yield pd.DataFrame(out, columns=["role", "round", "wloss", "w"])

    return (state.mapInPandas(run, schema).groupBy("round", "role")
                 .agg((F.sum("wloss") / F.sum("w")).alias("loss")))


def _apply_rounds(state: DataFrame, rounds: list, n_terms: int, K: int, C: int) -> DataFrame:
    """Add the leaf values of the given rounds' trees to every row's scores (all roles)."""
    bin_cols = [f"b{i}" for i in range(n_terms)]
    score_cols = [f"s{c}_{k}" for c in range(C) for k in range(K)]
    schema = state.schema

    def run(batches):
        for pdf in batches:
            scores = pdf[score_cols].to_numpy(dtype=np.float64, copy=True)
            fs_col = pdf["fs"].to_numpy()
            for fs in np.unique(fs_col):
                m = fs_col == fs
                bins = np.ascontiguousarray(pdf.loc[m, bin_cols], dtype=np.int64)
                for trees in rounds:
                    for c in range(C):
                        for k in range(K):
                            arr = trees.get((int(fs), c, k))
                            if arr is not None:
                                feat, left, tbin, _, val = arr
                                scores[m, c * K + k] += val[route(feat, left, tbin, bins)]
            pdf[score_cols] = scores
            yield pdf
    return state.mapInPandas(run, schema)


def _with_scores(state: DataFrame, grown: DataFrame, score_rounds: tuple[int, ...], K: int, C: int) -> DataFrame:
    """Every row with the scores and predictions that the tasks of its models have found for it."""
    own = grown.where("row IS NOT NULL").groupBy("row").agg(*[
        F.first(F.when(F.col("c") == c, F.struct("scores", "best")), ignorenulls=True).alias(f"_m{c}") for c in range(C)])
    scores = {f"s{c}_{k}": F.coalesce(F.col(f"_m{c}.scores")[k], F.col(f"s{c}_{k}")) for c in range(C) for k in range(K)}
    first = {c: F.array(*[f"s{c}_{k}" for k in range(K)]) for c in range(C)}   # where a model was not asked for
    found = [F.coalesce(F.col(f"_m{c}.best")[at], (F.array_position(first[c], F.array_max(first[c])) - 1).cast("int"))
             .alias(f"pred_r{r}_c{c}") for at, r in enumerate(score_rounds) for c in range(C)]
    kept = [name for name in state.columns if name not in scores and name != "row"]
    return cut_lineage(state.join(own, "row", "left").select(*kept, *[x.alias(name) for name, x in scores.items()], *found))


def _with_predictions(state: DataFrame, r: int, K: int, C: int) -> DataFrame:
    cols = []
    for c in range(C):
        s = F.array(*[F.col(f"s{c}_{k}") for k in range(K)])
        best = F.array_max(s)
        cols.append((F.array_position(s, best) - 1).cast("int").alias(f"pred_r{r}_c{c}"))
    return cut_lineage(state.select("*", *cols))
