from pyspark.sql import functions as F

from lakeforge.operators import sampling


def labelled(spark, sizes):
    rows = [(f"{c}{i:03d}", c) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "row_id string, label string")


def test_quotas_largest_remainder(spark):
    q = {r.label: r.n_test for r in sampling.split_quotas(labelled(spark, {"a": 10, "b": 6, "c": 4}),
                                                          "label").collect()}
    assert q == {"a": 3, "b": 2, "c": 1}


def test_split_exact_and_stable(spark):
    df = labelled(spark, {"a": 50, "b": 31, "c": 7})
    one = {r.row_id: r.is_test for r in sampling.stratified_split(df, "label", "row_id").collect()}
    shuffled = df.repartition(7).orderBy(F.rand(5))
    two = {r.row_id: r.is_test for r in sampling.stratified_split(shuffled, "label", "row_id").collect()}
    assert one == two
    quotas = {r.label: r.n_test for r in sampling.split_quotas(df, "label").collect()}
    for c, n in quotas.items():
        assert sum(1 for k, t in one.items() if t and k.startswith(c)) == n


def test_fold_counts(spark):
    df = labelled(spark, {"a": 7, "b": 5, "c": 3})
    counts = {(r.label, r.fold): r.n_rows for r in sampling.fold_class_counts(df, "label").collect()}
    assert [counts[("a", f)] for f in range(5)] == [2, 2, 1, 1, 1]
    assert [counts[("b", f)] for f in range(5)] == [1, 1, 1, 1, 1]
    assert [counts[("c", f)] for f in range(5)] == [0, 0, 1, 1, 1]
    folds = sampling.stratified_folds(df, "label", "row_id")
    got = {(r.label, r.fold): r.n for r in folds.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()}
    for key, n in counts.items():
        assert got.get(key, 0) == n
