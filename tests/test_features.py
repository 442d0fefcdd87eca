import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.operators import features as fe


def test_polynomial_order(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "a double, b double, c double")
    terms = df.select(F.array(*fe.polynomial_terms([F.col("a"), F.col("b"), F.col("c")]))).first()[0]
    assert terms == [2, 3, 5, 4, 6, 10, 9, 15, 25]


def test_scaler(spark):
    df = spark.createDataFrame([([1.0],), ([2.0],), ([3.0],)], "terms array<double>")
    out = [r.scaled[0] for r in fe.scale_terms(df, fe.scaler_fit(df, 1)).collect()]
    assert sorted(out) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = spark.createDataFrame([([7.0],)] * 3, "terms array<double>")
    nine = spark.createDataFrame([([9.0],)], "terms array<double>")
    assert fe.scale_terms(nine, fe.scaler_fit(const, 1)).first().scaled[0] == 2.0


def test_balanced_weights(spark):
    rows = [("a",)] * 6 + [("b",)] * 3 + [("c",)]
    df = spark.createDataFrame(rows, "primary_type string")
    w = {r.label: r.weight for r in fe.balanced_class_weights(df).collect()}
    assert w["a"] == pytest.approx(0.555556, abs=1e-6)
    assert w["b"] == pytest.approx(1.111111, abs=1e-6)
    assert w["c"] == pytest.approx(3.333333, abs=1e-6)


def brute_edges(values, bins=255):
    v = np.sort(np.asarray(values, dtype=float))
    d = np.unique(v)
    if len(d) <= bins:
        return list((d[:-1] + d[1:]) / 2)
    n = len(v)
    out = {(v[int(np.floor(k * (n - 1) / bins))] + v[int(np.ceil(k * (n - 1) / bins))]) / 2
           for k in range(1, bins)}
    return sorted(out)


def test_quantile_edges_match_brute_force(spark):
    rng = np.random.default_rng(7)
    cases = {"small": [1, 2, 4], "ints": rng.integers(0, 40, 300).tolist(),
             "wide": rng.normal(size=1500).tolist(), "const": [3.0] * 9,
             "edge": rng.integers(0, 300, 257).tolist(), "heavy": [0.0] * 600 + rng.normal(size=400).tolist()}
    df = spark.createDataFrame([(k, float(x)) for k, vs in cases.items() for x in vs],
                               "feature string, value double")
    got = {r.feature: r for r in fe.quantile_edges(df).collect()}
    for k, vs in cases.items():
        want = brute_edges(vs)
        assert got[k].edges == pytest.approx(want), k
        assert got[k].n_bins == len(want) + 1


def test_bins_value_on_edge_goes_left(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 1.5, 2.0, 9.0)], "v double")
    edges = F.array(F.lit(1.5), F.lit(3.0))
    assert [r.b for r in df.select(fe.bin_index(F.col("v"), edges).alias("b")).collect()] == [0, 0, 1, 2]


def test_approx_edges_rank_bound(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=5000)
    df = spark.createDataFrame([("x", float(v)) for v in vals] + [("y", float(v)) for v in [1, 2, 4]],
                               "feature string, value double")
    got = {r.feature: r.edges for r in fe.approx_quantile_edges(df).collect()}
    assert got["y"] == [1.5, 3.0]
    s = np.sort(vals)
    n = len(s)
    assert len(got["x"]) <= 254 and got["x"] == sorted(set(got["x"]))
    for e in got["x"]:
        rank = np.searchsorted(s, e)
        targets = [k * (n - 1) / 255 for k in range(1, 255)]
        assert min(abs(rank - t) for t in targets) <= 0.001 * n + 1


def test_bucketize_equals_bin_index(spark):
    rng = np.random.default_rng(4)
    vals = np.concatenate([rng.integers(0, 20, 200).astype(float), [1.5, 3.0, 2.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    edges = [1.5, 3.0, 7.25, 12.0]
    fast = fe.bucketize(df, {"v": edges})
    slow = fast.withColumn("slow", fe.bin_index(F.col("v"), F.array(*[F.lit(e) for e in edges])))
    assert all(r.v_bin == r.slow for r in slow.collect())
