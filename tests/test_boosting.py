import numpy as np
from pyspark.sql import functions as F
import pandas as pd
import pytest

from lakeforge.operators import boosting
from lakeforge.operators.boosting import EVAL, TRAIN, BoostConfig


def make_rows(spark, n=240, n_terms=3, seed=0):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 3, n)
    bins = np.column_stack([np.clip(y * 3 + rng.integers(0, 4, n), 0, 9),
                            rng.integers(0, 10, n), rng.integers(0, 5, n)])
    counts = np.bincount(y, minlength=3)
    w = n / (3 * counts[y])
    pdf = pd.DataFrame({"fs": 0, "role": TRAIN, "rid": [f"r{i}" for i in range(n)], "y": y, "w": w})
    for i in range(n_terms):
        pdf[f"b{i}"] = bins[:, i]
    edges = {0: [[float(e) + 0.5 for e in range(9)] for _ in range(n_terms)]}
    return spark.createDataFrame(pdf), bins, y, w, edges


def brute_stump(bins, y, w, k, min_leaf=20):
    p = 1 / 3
    g, h = w * (p - (y == k)), w * p * (1 - p)
    best = None
    for f in range(bins.shape[1]):
        for b in range(10):
            left = bins[:, f] <= b
            if left.sum() < min_leaf or (~left).sum() < min_leaf:
                continue
            gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
            gain = gl ** 2 / hl + gr ** 2 / hr - g.sum() ** 2 / h.sum()
            if best is None or round(gain, 9) > round(best[0], 9):
                best = (gain, f, b, -0.1 * gl / hl, -0.1 * gr / hr)
    return best


def test_first_round_matches_brute_force(spark):
    rows, bins, y, w, edges = make_rows(spark)
    fit = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, [BoostConfig(0.1, 2, 1)], 3)
    trees = fit.models[(0, 0)].trees[0]
    for k in range(3):
        gain, f, b, lv, rv = brute_stump(bins, y, w, k)
        t = trees[k]
        assert t.feature[0] == f and t.threshold_bin[0] == b
        assert t.value[1] == pytest.approx(lv) and t.value[2] == pytest.approx(rv)


def test_loss_falls_and_leaf_cap_holds(spark):
    rows, bins, y, w, edges = make_rows(spark, seed=3)
    fit = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, [BoostConfig(0.1, 4, 6)], 3,
                                     track_loss=True)
    train_loss = [lt for lt, _ in fit.losses[(0, 0)]]
    assert all(b <= a + 1e-12 for a, b in zip(train_loss, train_loss[1:]))
    for round_trees in fit.models[(0, 0)].trees:
        for t in round_trees:
            assert len(t.value) <= 4
    state = fit.state.toPandas()
    assert len(state) == len(y)


def test_distributed_merge_grows_same_trees_as_local(spark):
    rows, bins, y, w, edges = make_rows(spark, n=300, seed=5)
    cfg = [BoostConfig(0.1, 5, 3), BoostConfig(0.05, 3, 3)]
    local = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, cfg, 3)
    merged = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, cfg, 3,
                                        rows_per_partition=70)
    for key in local.models:
        for lt_round, mt_round in zip(local.models[key].trees, merged.models[key].trees):
            for lt, mt in zip(lt_round, mt_round):
                assert lt.feature == mt.feature and lt.threshold_bin == mt.threshold_bin
                assert lt.value.keys() == mt.value.keys()
                for n in lt.value:
                    assert lt.value[n] == pytest.approx(mt.value[n])


def test_packed_scores_equal_tree_by_tree(spark):
    rows, bins, y, w, edges = make_rows(spark, n=260, seed=9)
    fit = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, [BoostConfig(0.1, 6, 4)], 3)
    ens = fit.models[(0, 0)]
    x = np.random.default_rng(1).uniform(-1, 11, size=(300, 3))
    slow = np.tile(np.asarray(ens.base_scores), (len(x), 1))
    for rt in ens.trees:
        for k, t in enumerate(rt):
            f, left, _, thr, val = t.arrays()
            slow[:, k] += val[boosting.route(f, left, thr, x)]
    assert np.allclose(ens.scores(x), slow)


def test_prepare_fit_rows_edges_are_exact_on_few_values(spark):
    from lakeforge.operators import classifier
    rng = np.random.default_rng(2)
    n = 120
    feats = {f: rng.integers(1, 6, n).astype(float) for f in
             ("hp", "attack", "defense", "special_attack", "special_defense", "speed", "height", "weight")}
    pdf = pd.DataFrame({"row_id": [f"r{i}" for i in range(n)],
                        "primary_type": rng.choice(["a", "b", "c"], n), **feats})
    keyed = spark.createDataFrame(pdf)
    fitsets = keyed.select("row_id").withColumn("fs", F.lit(0)).withColumn("role", F.lit(TRAIN))
    _, edges, _ = classifier.prepare_fit_rows(keyed, fitsets, ["a", "b", "c"])
    assert edges[0][:8] == [[1.5, 2.5, 3.5, 4.5]] * 8


def test_models_that_stop_early_still_have_all_scored_rounds(spark):
    rows, *_, edges = make_rows(spark, seed=5)
    held = rows.withColumn("role", F.when(F.crc32(F.col("rid").cast("binary")) % 4 == 0, boosting.VALID).otherwise(TRAIN))
    fit = boosting.fit_boosted_trees(held, ["a", "b", "c"], edges, [BoostConfig(0.5, 4, 30)], 3,
                                     early_stopping={0: True}, patience=2, tol=0.05, score_rounds=(2, 30))
    assert fit.stopped_at[(0, 0)] < 30
    assert {"pred_r2_c0", "pred_r30_c0"} <= set(fit.state.columns)
    last = fit.state.select("pred_r30_c0", F.greatest("s0_0", "s0_1", "s0_2").alias("top"), "s0_0", "s0_1", "s0_2").collect()
    assert all(r[f"s0_{r['pred_r30_c0']}"] == r["top"] for r in last)


def test_early_stopping_does_not_write_the_rows_in_every_round(spark, monkeypatch):
    rows, *_, edges = make_rows(spark, seed=5)
    held = rows.withColumn("role", F.when(F.crc32(F.col("rid").cast("binary")) % 4 == 0, boosting.VALID).otherwise(TRAIN))
    written = []
    monkeypatch.setattr(boosting, "cut_lineage", lambda df: written.append(df) or df.localCheckpoint())

    def fit(**options):
        return boosting.fit_boosted_trees(held, ["a", "b", "c"], edges, [BoostConfig(0.1, 4, 12)], 3,
                                          early_stopping={0: True}, patience=3, tol=-1.0, **options)

    whole = fit()
    assert len(written) <= 4
    parts = fit(rows_per_partition=70)
    assert np.allclose(whole.losses[0, 0], parts.losses[0, 0]) and len(whole.losses[0, 0]) == 13


def brute_best_leaf_first(bins, g, h, max_leaves, min_rows):
    """Rows and gain of each split, made one at a time at the leaf that gains most."""
    def best(rows):
        found = (0.0, None)
        for f in range(bins.shape[1]):
            for b in range(10):
                a, z = rows[bins[rows, f] <= b], rows[bins[rows, f] > b]
                if min(len(a), len(z)) >= min_rows:
                    gain = g[a].sum() ** 2 / h[a].sum() + g[z].sum() ** 2 / h[z].sum() - g[rows].sum() ** 2 / h[rows].sum()
                    if round(gain, 9) > round(found[0], 9):
                        found = gain, (a, z)
        return found

    leaves, splits = [np.arange(len(g))], []
    while len(leaves) < max_leaves:
        at, (gain, parts) = max(enumerate(map(best, leaves)), key=lambda x: x[1][0])
        if parts is None:
            break
        splits.append((len(leaves.pop(at)), gain))
        leaves += parts
    return splits, sorted(map(len, leaves))


@pytest.mark.parametrize("max_leaves", [2, 5, 12, 60])
def test_trees_grow_best_leaf_first(max_leaves):
    rng = np.random.default_rng(max_leaves)
    bins = rng.integers(0, 10, (600, 3))
    g, h = rng.normal(size=600) + (bins[:, 0] ** 2 > 50) * bins[:, 1], rng.uniform(0.1, 1, 600)
    nodes = boosting.grow_tree(bins, g, h, max_leaves, 12, 10).nodes()
    want, leaf_sizes = brute_best_leaf_first(bins, g, h, max_leaves, 12)
    splits = sorted((s, rows, gain) for _, s, _, _, gain, _, _, rows in nodes if s)
    assert [rows for _, rows, _ in splits] == [rows for rows, _ in want]
    assert [gain for *_, gain in splits] == pytest.approx([gain for _, gain in want])
    assert sorted(n[-1] for n in nodes if n[1] is None) == leaf_sizes
    rows_at = {n[0]: n[-1] for n in nodes}
    assert all(rows_at[n] == rows_at[2 * s - 1] + rows_at[2 * s] for n, s, *_ in nodes if s)


def test_training_stops_only_when_all_of_the_last_rounds_are_no_better():
    """Made-up losses: they fall, rise once, and fall again until round 20."""
    losses = [1 - 0.01 * min(r, 20) + 0.015 * (r == 12) for r in range(40)]
    assert next(r for r in range(40) if boosting.stalled(losses[:r + 1], 10, 1e-7)) == 30
    assert not boosting.stalled([1.0] * 10, 10, 1e-7) and boosting.stalled([1.0] * 11, 10, 1e-7)


def test_only_nodes_of_the_tree_are_split():
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 10, (3000, 3))
    g = rng.normal(size=3000) + (bins[:, 0] % 2) * (bins[:, 1] % 3) * (bins[:, 2] > 6) * 3
    grown = boosting.grow_tree(bins, g, np.ones(3000), 12, 20, 10)
    assert len(grown.left) == 11 and set(grown.left) == set(grown.picked())


def test_models_of_one_fit_set_grow_in_tasks_of_their_own(spark):
    rows, *_, edges = make_rows(spark, n=90)
    scored = rows.select("*", *[F.lit(float(10 * c + k)).alias(f"s{c}_{k}") for c in range(3) for k in range(3)])
    dealt = boosting._by_model(scored, [(0, 0), (0, 2)], 3, 3, 3).withColumn("part", F.spark_partition_id())
    found = {(r["part"], r["c"], r["s1"]): r["count"] for r in dealt.groupBy("part", "c", "s1").count().collect()}
    assert found == {(0, 0, 1.0): 90, (1, 2, 21.0): 90}


def test_rows_are_binned_by_the_edges_of_their_own_fit_set(spark):
    from lakeforge.operators import classifier, features as fe
    rng = np.random.default_rng(8)
    names = ("hp", "attack", "defense", "special_attack", "special_defense", "speed", "height", "weight")
    pdf = pd.DataFrame({"row_id": [f"r{i}" for i in range(600)], "primary_type": rng.choice(["a", "b"], 600),
                        **{f: rng.integers(1, 500, 600).astype(float) for f in names}})
    keyed = spark.createDataFrame(pdf)
    role = F.when(F.crc32(F.col("row_id").cast("binary")) % 2 == F.col("fs"), EVAL).otherwise(TRAIN)
    fitsets = keyed.select("row_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("fs")).withColumn("role", role)
    rows, edges, _ = classifier.prepare_fit_rows(keyed, fitsets, ["a", "b"])
    assert edges[0] != edges[1] and rows.count() == 1200
    terms = F.array(*classifier.term_columns())
    for fs in (0, 1):
        both = rows.where(F.col("fs") == fs).join(keyed.withColumnRenamed("row_id", "rid"), "rid")
        wrong = [F.col(f"b{i}") != fe.bin_index(terms[i], F.lit(edges[fs][i])) for i in (0, 7, 8, 43)]
        assert both.where(wrong[0] | wrong[1] | wrong[2] | wrong[3]).count() == 0


@pytest.mark.parametrize("n", [1000, boosting.CHUNK + 5000])
def test_histograms_in_parts_are_those_of_all_rows(n):
    rng = np.random.default_rng(4)
    columns = rng.integers(0, 9, (3, n)).astype(np.uint8)
    both, rows = rng.normal(size=n) + 1j * rng.random(n), np.flatnonzero(rng.random(n) < 0.95)
    counts = boosting._row_counts(columns, 9)
    for own, known in ((None, counts), (None, None), (rows, None)):
        sums, found = boosting._node_histogram(columns, both, own, 9, known)
        x, g = (columns, both) if own is None else (columns[:, own], both[own])
        for term in range(3):
            assert (found[term] == np.bincount(x[term], minlength=9)).all()
            assert (sums[term].real == np.bincount(x[term], g.real, 9)).all()
            assert (sums[term].imag == np.bincount(x[term], g.imag, 9)).all()


@pytest.mark.parametrize("max_leaves", [1, 2, 64, 90])
def test_many_rows_get_the_leaves_that_a_walk_finds(max_leaves):
    rng = np.random.default_rng(max_leaves)
    x = np.round(rng.normal(size=(4000, 4)) * 9)
    edges = [sorted(set(np.unique(column)[::2] + 0.5)) for column in x.T]
    bins = np.column_stack([np.searchsorted(own, column) for own, column in zip(edges, x.T)])
    trees = []
    for _ in range(3):
        g = rng.normal(size=len(x)) + np.sin(x[:, 1]) + x[:, 2]
        nodes = [(0, None, None, None, None, g.sum(), 4000.0, 4000)] if max_leaves == 1 else boosting.grow_tree(
            bins, g, np.ones(len(x)), max_leaves, 20, 64).nodes()
        trees.append([boosting.finished_tree(nodes, 0.1, edges)])
    model = boosting.Ensemble(["a"], [0.5], BoostConfig(), trees)
    assert (model.packed()[-1] is None) == (max_leaves > 64)
    x[::7, 2] = np.nan
    walked = np.full(len(x), 0.5)
    for [tree] in trees:
        feat, left, _, threshold, value = tree.arrays()
        walked += value[boosting.route(feat, left, threshold, x)]
    assert (model.scores(x)[:, 0] == walked).all() and (model.scores(x[:40])[:, 0] == walked[:40]).all()


def test_all_rounds_of_small_fit_sets_grow_in_one_job_that_also_scores_the_rows(spark, monkeypatch):
    rows, bins, *_, edges = make_rows(spark, seed=6)
    mixed = rows.withColumn("role", F.when(F.crc32(F.col("rid").cast("binary")) % 4 == 0, EVAL).otherwise(TRAIN))
    written = []
    monkeypatch.setattr(boosting, "cut_lineage", lambda df: written.append(df) or df.localCheckpoint())
    fit = boosting.fit_boosted_trees(mixed, ["a", "b", "c"], edges, [BoostConfig(0.1, 4, 45), BoostConfig(0.3, 3, 20)], 3,
                                     score_rounds=(20, 45))
    assert len(written) == 3
    state = fit.state.toPandas()
    x = state[["b0", "b1", "b2"]].to_numpy(float)
    assert len(x) == len(bins) and set(state["role"]) == {TRAIN, EVAL}
    for c, rounds in ((0, 45), (1, 20)):
        model = fit.models[0, c]
        assert len(model.trees) == rounds
        assert np.allclose(state[[f"s{c}_{k}" for k in range(3)]], model.scores(x))
        assert (state[f"pred_r20_c{c}"] == model.predict_index(x, 20)).all()
        assert (state[f"pred_r45_c{c}"] == model.predict_index(x)).all()
