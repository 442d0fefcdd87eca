"""Exact stratified sampling: holdout quotas, seeded splits and folds.

Rows are ordered within their class by a seeded digest of their key, which
does not depend on partitioning or input order.  Ranks are computed without
putting a whole class in one task: rows are counted per (class, digest
prefix) bucket, bucket offsets come from that small table, and row numbers are
taken within each bucket.  Since the digest's prefix leads its ordering, the
ranks equal a class-wide sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.spec import N_FOLDS, SPLIT_SEED, TEST_FRACTION_DEN, TEST_FRACTION_NUM

PREFIX_CHARS = 3  # 4096 buckets per class


class SplitError(ValueError):
    """A stratified split that cannot be made."""


def seeded_order(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Digest that fixes a reproducible pseudo-random order of keys."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def ranked_within_class(df: DataFrame, label: str, key: str, seed: int = SPLIT_SEED,
                        group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` (0-based) of each row within (group..., label) in seeded order."""
    g = [*group, label]
    ordered = df.withColumn("_h", seeded_order(F.col(key), seed)).withColumn(
        "_b", F.substring("_h", 1, PREFIX_CHARS))
    buckets = ordered.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = buckets.withColumn("_off", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_bn")
    within = F.row_number().over(Window.partitionBy(*g, "_b").orderBy("_h", key)) - 1
    return (ordered.join(offsets, [*g, "_b"])
                   .withColumn("rank", (F.col("_off") + within).cast("bigint"))
                   .drop("_h", "_b", "_off"))


def split_quotas(df: DataFrame, label: str, num: int = TEST_FRACTION_NUM,
                 den: int = TEST_FRACTION_DEN, group: tuple[str, ...] = (),
                 check: bool = True) -> DataFrame:
    """Test rows per class for a stratified num/den holdout (largest remainders).

    n_test = ceil(num * n / den); each class gets floor(n_c * n_test / n) and
    the leftover places go to the largest remainders, ties to the smaller
    label.  Computed on the per-class count table in exact integers.
    """
    counts = df.groupBy(*group, label).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*group)
    q = (counts.withColumn("_n", F.sum("n_rows").over(w))
               .withColumn("_k", F.count(F.lit(1)).over(w))
               .withColumn("_nt", F.expr(f"(_n * {num} + {den - 1}) div {den}"))
               .withColumn("_base", F.expr("(n_rows * _nt) div _n"))
               .withColumn("_rem", F.expr("(n_rows * _nt) % _n"))
               .withColumn("_left", F.col("_nt") - F.sum("_base").over(w))
               .withColumn("_order", F.row_number().over(
                   Window.partitionBy(*group).orderBy(F.col("_rem").desc(), F.col(label)))))
    q = q.withColumn("n_test", (F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1)
                                .otherwise(0)).cast("bigint"))
    q = q.withColumn("n_train", F.col("n_rows") - F.col("n_test"))
    if check:
        bad = q.where((F.col("n_rows") < 2) | (F.col("_nt") < F.col("_k"))
                      | (F.col("_n") - F.col("_nt") < F.col("_k"))).limit(1).collect()
        if bad:
            raise SplitError(f"cannot split stratified: {bad[0].asDict()}")
    return q.select(*group, label, "n_rows", "n_test", "n_train")


def stratified_split(df: DataFrame, label: str, key: str, seed: int = SPLIT_SEED,
                     num: int = TEST_FRACTION_NUM, den: int = TEST_FRACTION_DEN,
                     group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``is_test``: each class sends exactly its quota, first in seeded order."""
    quotas = split_quotas(df, label, num, den, group).select(*group, label, "n_test")
    ranked = ranked_within_class(df, label, key, seed, group)
    return (ranked.join(F.broadcast(quotas), [*group, label])
                  .withColumn("is_test", F.col("rank") < F.col("n_test"))
                  .drop("rank", "n_test"))


def label_offsets(df: DataFrame, label: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Per class: n_rows and offset, the rows of all smaller labels (ascending)."""
    counts = df.groupBy(*group, label).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("offset", F.coalesce(F.sum("n_rows").over(
        Window.partitionBy(*group).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = N_FOLDS,
                     seed: int = SPLIT_SEED, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fold``: position i of the label-major seeded order goes to fold i mod k."""
    offsets = label_offsets(df, label, group).select(*group, label, "offset")
    ranked = ranked_within_class(df, label, key, seed, group)
    return (ranked.join(F.broadcast(offsets), [*group, label])
                  .withColumn("fold", F.pmod(F.col("offset") + F.col("rank"), F.lit(k))
                              .cast("int"))
                  .drop("rank", "offset"))


def fold_class_counts(df: DataFrame, label: str, k: int = N_FOLDS) -> DataFrame:
    """Rows per class and fold under :func:`stratified_folds`, from counts alone."""
    offsets = label_offsets(df, label)
    folds = df.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    last = F.col("offset") + F.col("n_rows") - 1
    n = (F.floor((last - F.col("fold")) / k) - F.floor((F.col("offset") - 1 - F.col("fold")) / k))
    return (offsets.crossJoin(F.broadcast(folds))
                   .select(F.col(label).alias("label"), "fold", n.cast("bigint").alias("n_rows")))
