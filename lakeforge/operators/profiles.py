"""Descriptive reports over silver and gold.

All are hash aggregations with map-side partial aggregation, so a hot group
(one type holding a third of the rows) is reduced inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.spec import FEATURES, LABEL, STAT_COLUMNS


def class_profile(gold: DataFrame, features: tuple[str, ...] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """Per label: row count and the mean of every feature."""
    return (gold.groupBy(F.col(label).alias("label"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.avg(f).alias(f"mean_{f}") for f in features]))


def type_pair_counts(silver: DataFrame) -> DataFrame:
    """Rows per (primary_type, secondary_type), NULL being a value of its own."""
    return silver.groupBy("primary_type", "secondary_type").agg(F.count(F.lit(1)).alias("n_rows"))


def stat_summary_by_type(silver: DataFrame, measures: tuple[str, ...] = FEATURES) -> DataFrame:
    """Count, min, max, mean and population deviation of each measure per type.

    One aggregation pass computes all measures side by side; the long form is
    produced afterwards from the small aggregated rows.
    """
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"{m}__n"), F.min(x).alias(f"{m}__min"),
                 F.max(x).alias(f"{m}__max"), F.avg(x).alias(f"{m}__mean"),
                 F.stddev_pop(x).alias(f"{m}__std")]
    wide = silver.where(F.col("primary_type").isNotNull()).groupBy("primary_type").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"),
                              F.col(f"{m}__min").alias("min_value"),
                              F.col(f"{m}__max").alias("max_value"),
                              F.col(f"{m}__mean").alias("mean"),
                              F.col(f"{m}__std").alias("stddev")) for m in measures])
    return wide.select("primary_type", F.inline(rows))


def feature_correlations(gold: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Pearson correlation of every feature pair (a before b), in one aggregation.

    Spark's ``corr`` merges per-task co-moments (numerically stable); the
    result is NULL when either feature is constant.
    """
    aggs, pairs = [], []
    for i, a in enumerate(features):
        aggs.append(F.stddev_pop(a).alias(f"sd_{i}"))
        for j in range(i + 1, len(features)):
            aggs.append(F.corr(a, features[j]).alias(f"c_{i}_{j}"))
    for i, a in enumerate(features):
        for j in range(i + 1, len(features)):
            corr = F.when((F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0), F.col(f"c_{i}_{j}"))
            pairs.append(F.struct(F.lit(a).alias("feature_a"),
                                  F.lit(features[j]).alias("feature_b"), corr.alias("corr")))
    return gold.agg(*aggs).select(F.inline(F.array(*pairs)))


def top_entities_by_total(silver_keyed: DataFrame, top_n: int = 5) -> DataFrame:
    """Per primary type, the ``top_n`` ids with the highest total of six stats.

    Each id first keeps its row with the greatest row_id (a per-id ``max_by``
    aggregation, partially combined per task).  The ranking filter
    ``place <= top_n`` lets Spark insert a partial window-group limit before
    the shuffle, so a hot type ships at most ``top_n`` rows per task.
    """
    complete = silver_keyed.where(F.col("id").isNotNull() & F.col("primary_type").isNotNull())
    for c in STAT_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    latest = (complete.groupBy("id")
                      .agg(F.max_by(F.struct("primary_type", "name", *STAT_COLUMNS),
                                    F.col("row_id")).alias("r"))
                      .select("id", "r.*"))
    total = sum((F.col(c) for c in STAT_COLUMNS[1:]), F.col(STAT_COLUMNS[0]))
    ranked = (latest.select("primary_type", "id", "name", total.alias("total"))
                    .withColumn("place", F.row_number().over(
                        Window.partitionBy("primary_type")
                              .orderBy(F.col("total").desc(), F.col("id").asc()))))
    return (ranked.where(F.col("place") <= top_n)
                  .select("primary_type", F.col("place").cast("int").alias("place"),
                          "id", "name", F.col("total").cast("bigint").alias("total")))
