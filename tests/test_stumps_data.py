"""The first boosting round on the shipped tables against a NumPy brute force."""

import os

import duckdb
import numpy as np
import pytest

from lakeforge.plans import model_jobs
from lakeforge.plans.reports import GOLD_FROM_RAW_SQL
from tests.test_features import brute_edges

FEATURES = ["hp", "attack", "defense", "special_attack", "special_defense", "speed", "height",
            "weight"]


def test_first_round_stumps_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_lines AS SELECT * FROM read_parquet('{folder}/raw_lines.parquet')")
    rows = con.execute(f"SELECT {', '.join(FEATURES)}, primary_type FROM ({GOLD_FROM_RAW_SQL})").fetchall()
    x = np.array([r[:8] for r in rows], dtype=float)
    labels = np.array([r[8] for r in rows])
    classes = sorted(set(labels))
    n, k_count = len(labels), len(classes)
    counts = {c: (labels == c).sum() for c in classes}
    w = np.array([n / (k_count * counts[c]) for c in labels])
    edges = [brute_edges(x[:, j]) for j in range(8)]
    bins = np.column_stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(8)])
    p = 1.0 / k_count
    got = {r.label: r for r in model_jobs.first_round_stumps(spark, folder).collect()}
    for c in classes:
        y = (labels == c).astype(float)
        g, h = w * (p - y), w * p * (1 - p)
        best = None
        for j in range(8):
            for b in range(len(edges[j])):
                left = bins[:, j] <= b
                if left.sum() < 20 or (~left).sum() < 20:
                    continue
                gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
                gain = gl ** 2 / hl + gr ** 2 / hr - g.sum() ** 2 / h.sum()
                if best is None or round(gain, 9) > round(best[0], 9):
                    best = (gain, FEATURES[j], edges[j][b], -0.1 * gl / hl, -0.1 * gr / hr)
        r = got[c]
        assert (r.feature, r.threshold) == (best[1], pytest.approx(best[2]))
        assert r.gain == pytest.approx(best[0]) and r.left_value == pytest.approx(best[3])
        assert r.right_value == pytest.approx(best[4])
