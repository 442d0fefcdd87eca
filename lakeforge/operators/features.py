"""Feature preparation: polynomial terms, standard scaling, class weights, binning.

Fitting steps are aggregations that return small tables (one row per term,
class or edge); applying them is a projection.  Quantile bin edges are exact
without sorting a feature in one task: distinct values are counted (combined
per task), their ranks come from range-partitioned running sums, and each
distinct value works out arithmetically which of the 254 quantile positions
it covers.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import cut_lineage
from lakeforge.spec import FEATURES, LABEL, MAX_BINS


def polynomial_terms(cols: list[Column] | tuple[Column, ...]) -> list[Column]:
    """Degree-one then degree-two terms x_i * x_j (i <= j, i outer): 8 inputs give 44."""
    cols = list(cols)
    terms = list(cols)
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            terms.append(cols[i] * cols[j])
    return terms


def term_names(features: tuple[str, ...] = FEATURES) -> list[str]:
    names = list(features)
    for i in range(len(features)):
        for j in range(i, len(features)):
            names.append(f"{features[i]}*{features[j]}")
    return names


def polynomial_features(gold_keyed: DataFrame, features: tuple[str, ...] = FEATURES,
                        key: str = "row_id") -> DataFrame:
    """Key plus ``terms``: the 44 expanded terms of each row, in fixed order."""
    return gold_keyed.select(key, F.array(*polynomial_terms([F.col(f) for f in features]))
                             .alias("terms"))


def scaler_fit(terms: DataFrame, n_terms: int, terms_col: str = "terms") -> DataFrame:
    """Per 1-based position: mean and population deviation (1 when it is 0)."""
    aggs = []
    for i in range(n_terms):
        x = F.col(terms_col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("mean"),
                              F.when(F.col(f"s{i}") == 0, 1.0).otherwise(F.col(f"s{i}"))
                               .alias("scale")) for i in range(n_terms)])
    return terms.agg(*aggs).select(F.inline(rows))


def scale_terms(terms: DataFrame, stats: DataFrame, terms_col: str = "terms",
                out_col: str = "scaled") -> DataFrame:
    """(term - mean) / scale at every position, stats joined as one broadcast row."""
    packed = stats.agg(F.array_sort(F.collect_list(F.struct("position", "mean", "scale")))
                       .alias("_stats"))
    scaled = F.transform(F.col(terms_col), lambda x, i: (x - F.col("_stats")[i]["mean"])
                         / F.col("_stats")[i]["scale"])
    return (terms.crossJoin(F.broadcast(packed))
                 .withColumn(out_col, scaled).drop("_stats", terms_col))


def class_counts(df: DataFrame, label: str = LABEL, group: tuple[str, ...] = ()) -> DataFrame:
    return df.groupBy(*group, label).agg(F.count(F.lit(1)).alias("n_rows"))


def balanced_class_weights(df: DataFrame, label: str = LABEL,
                           group: tuple[str, ...] = ()) -> DataFrame:
    """Per class: n_rows and weight n / (K * n_c); sums of weights equal n."""
    counts = class_counts(df, label, group)
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return counts.select(*group, F.col(label).alias("label"), "n_rows",
                         (F.sum("n_rows").over(w) /
                          (F.count(F.lit(1)).over(w) * F.col("n_rows"))).alias("weight"))


def class_index(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Labels numbered 0.. in ascending byte order, as the classifier numbers classes.

    The window runs over the per-class count table (one row per class).
    """
    counts = class_counts(df, label)
    return counts.select(F.col(label).alias("label"),
                         (F.row_number().over(Window.orderBy(label)) - 1).cast("int")
                         .alias("position"), "n_rows")


def long_values(df: DataFrame, names: list[str], values: list[Column],
                group: tuple[str, ...] = ()) -> DataFrame:
    """(group..., feature, value) rows: one per input row and feature."""
    return df.select(*group, F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), v.cast("double").alias("value"))
        for n, v in zip(names, values)])))


def quantile_edges(values: DataFrame, group: tuple[str, ...] = ("feature",),
                   max_bins: int = MAX_BINS) -> DataFrame:
    """Exact histogram bin edges per group of (group..., value) rows.

    At most ``max_bins`` distinct values: midpoints of consecutive distinct
    values.  Otherwise, for k = 1 .. max_bins-1 with p = k(n-1)/max_bins, the
    mean of the sorted values at floor(p) and ceil(p); equal edges kept once.
    Returns group..., edges (ascending), n_bins.
    """
    spark = values.sparkSession
    counts = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
    counts = cut_lineage(counts)
    sizes = counts.groupBy(*group).agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"))
    gkey = list(group)

    # Few distinct values: midpoints of neighbours (at most max_bins rows per group).
    few = counts.join(sizes.where(F.col("d") <= max_bins), gkey)
    mids = few.withColumn("_next", F.lead("value").over(
        Window.partitionBy(*gkey).orderBy("value"))).where(F.col("_next").isNotNull())
    few_edges = mids.groupBy(*gkey).agg(F.array_sort(F.collect_list(
        (F.col("value") + F.col("_next")) / 2)).alias("edges"))

    # Many distinct values: position ranges from range-partitioned running sums.
    many = counts.join(sizes.where(F.col("d") > max_bins), gkey)
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(many.repartitionByRange(n_ranges, *gkey, "value")
                             .withColumn("_r", F.spark_partition_id()))
    range_tot = ranged.groupBy(*gkey, "_r").agg(F.sum("c").alias("_rc"))
    range_off = range_tot.withColumn("_off", F.sum("_rc").over(
        Window.partitionBy(*gkey).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)))
    inside = F.sum("c").over(Window.partitionBy(*gkey, "_r").orderBy("value")
                             .rowsBetween(Window.unboundedPreceding, -1))
    pos = (ranged.join(F.broadcast(range_off.select(*gkey, "_r", "_off")), [*gkey, "_r"])
                 .withColumn("a", F.coalesce("_off", F.lit(0)) + F.coalesce(inside, F.lit(0)))
                 .withColumn("b", F.col("a") + F.col("c") - 1))
    # Value covers positions a..b.  floor(k(n-1)/B) in [a, b] and ceil(...) in [a, b]
    # give k ranges by integer arithmetic; intersect with 1..B-1.
    B = max_bins
    lo_k = (F.greatest(F.lit(1), F.expr(f"({B} * a + n - 2) div (n - 1)")),
            F.least(F.lit(B - 1), F.expr(f"({B} * (b + 1) - 1) div (n - 1)")))
    hi_k = (F.greatest(F.lit(1), F.expr(f"({B} * (a - 1)) div (n - 1) + 1")),
            F.least(F.lit(B - 1), F.expr(f"({B} * b) div (n - 1)")))

    def hits(bounds, side):
        start, stop = (b.cast("bigint") for b in bounds)
        return F.when(start <= stop, F.transform(F.sequence(start, stop), lambda k: F.struct(
            k.alias("k"), F.lit(side).alias("side"))))

    picks = pos.select(*gkey, "value", F.explode(F.concat(
        F.coalesce(hits(lo_k, "lo"), F.array().cast("array<struct<k:bigint,side:string>>")),
        F.coalesce(hits(hi_k, "hi"), F.array().cast("array<struct<k:bigint,side:string>>"))))
        .alias("_p"))
    per_k = picks.groupBy(*gkey, F.col("_p.k").alias("k")).agg(
        F.max(F.when(F.col("_p.side") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("_p.side") == "hi", F.col("value"))).alias("hi"))
    many_edges = per_k.groupBy(*gkey).agg(F.array_sort(F.array_distinct(F.collect_list(
        (F.col("lo") + F.col("hi")) / 2))).alias("edges"))

    edges = few_edges.unionByName(many_edges)
    return (sizes.select(*gkey).join(edges, gkey, "left")
                 .select(*gkey, F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))
                 .withColumn("n_bins", (F.size("edges") + 1).cast("int")))


def approx_quantile_edges(values: DataFrame, group: tuple[str, ...] = ("feature",),
                          max_bins: int = MAX_BINS, accuracy: int = 10_000) -> DataFrame:
    """Bin edges with bounded memory: exact midpoints for few distinct values,
    otherwise ``percentile_approx`` order statistics at k(n-1)/max_bins.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n/accuracy) merged across tasks, so no group is ever sorted in one task.
    """
    gkey = list(group)
    distinct_est = values.groupBy(*gkey).agg(
        F.approx_count_distinct("value", 0.01).alias("_d_est"))
    # Groups that might have few distinct values are counted exactly (the
    # estimate bounds their distinct values, so this aggregation stays small).
    small = distinct_est.where(F.col("_d_est") <= 2 * max_bins).select(*gkey)
    distinct = (values.join(small, gkey).groupBy(*gkey, "value").agg(F.lit(1).alias("_one"))
                      .groupBy(*gkey).agg(F.count(F.lit(1)).alias("_d")))
    few = distinct.where(F.col("_d") <= max_bins).select(*gkey)
    exact_few = quantile_edges(values.join(few, gkey), group, max_bins)
    probs = [k / max_bins for k in range(1, max_bins)]
    sketch = (values.join(exact_few.select(*gkey), gkey, "left_anti")
                    .groupBy(*gkey)
                    .agg(F.percentile_approx("value", probs, accuracy).alias("_q")))
    approx = sketch.select(*gkey, F.array_sort(F.array_distinct("_q")).alias("edges")).withColumn(
        "n_bins", (F.size("edges") + 1).cast("int"))
    return exact_few.unionByName(approx)


def bucketize(df: DataFrame, edges: dict[str, list[float]], suffix: str = "_bin") -> DataFrame:
    """Add ``<col><suffix>`` bin numbers for each column in ``edges`` (binary search).

    Bins follow :func:`bin_index` (a value equal to an edge goes to the lower
    bin): each edge is moved up by one unit in the last place, since the
    search puts a value equal to a split into the upper bucket.
    """
    cols = list(edges)
    splits = [[-math.inf, *[math.nextafter(e, math.inf) for e in edges[c]], math.inf]
              for c in cols]
    tmp = [f"_{c}_d" for c in cols]
    staged = df.select("*", *[F.col(c).cast("double").alias(t) for c, t in zip(cols, tmp)])
    out = Bucketizer(splitsArray=splits, inputCols=tmp,
                     outputCols=[f"{c}{suffix}" for c in cols]).transform(staged)
    return out.select(*df.columns, *[F.col(f"{c}{suffix}").cast("int").alias(f"{c}{suffix}")
                                     for c in cols])


def bin_index(value: Column, edges: Column) -> Column:
    """Number of edges strictly below ``value`` (a value equal to an edge goes lower)."""
    return F.size(F.filter(edges, lambda e: e < value)).cast("int")
