"""Comparing the kept loads of the raw layer, and finding what a crawl must fetch again.

Loads follow each other in the byte order of their ids.  Within a load an id's row with the
greatest row id counts.  All versions of one creature, one per load, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.documents import build_silver
from lakeforge.plans.reports import silver_sql
from lakeforge.session import work_path
from lakeforge.sources.crawl import listing_nodes, walk_chains
from lakeforge.sources.tables import publish, read_published, read_source
from lakeforge.spec import SILVER_COLUMNS


def _versions(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loads numbered from 1 with their successor, and per load and id its silver values."""
    in_order = Window.orderBy("load_id")
    loads = history.select("load_id").distinct().select(
        "load_id", F.row_number().over(in_order).alias("n"), F.lead("load_id").over(in_order).alias("next_load_id"),
        F.lag("load_id").over(in_order).alias("previous_load_id"))
    rows = (build_silver(history.select("load_id", "row_id", "line"), keep=("load_id", "row_id"))
            .where("id IS NOT NULL").groupBy("load_id", "id")
            .agg(F.max_by(F.struct(*SILVER_COLUMNS), "row_id").alias("values")))
    by_id = Window.partitionBy("id").orderBy("n")
    follows = F.coalesce(F.lag("n").over(by_id) == F.col("n") - 1, F.lit(False))
    return loads, rows.join(loads, "load_id").withColumns({
        "follows": follows, "same": follows & F.lag("values").over(by_id).eqNullSafe(F.col("values")),
        "goes_on": F.coalesce(F.lead("n").over(by_id) == F.col("n") + 1, F.lit(False))})


def raw_layer_diff_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Creature ids added, removed or changed between each load and the one before it."""
    _, rows = _versions(read_source(spark, root, "raw_history"))
    arrived = F.when(F.col("previous_load_id").isNotNull() & ~F.col("same"), F.struct(
        "previous_load_id", "load_id", F.when(F.col("follows"), "changed").otherwise("added").alias("change")))
    gone = F.when(F.col("next_load_id").isNotNull() & ~F.col("goes_on"), F.struct(
        F.col("load_id").alias("previous_load_id"), F.col("next_load_id").alias("load_id"), F.lit("removed").alias("change")))
    return (rows.select("id", F.explode(F.array_compact(F.array(arrived, gone))).alias("d"))
            .select("d.previous_load_id", "d.load_id", "id", "d.change"))


def entity_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish one row per version of a creature, with the first and last load that hold it."""
    loads, rows = _versions(read_source(spark, root, "raw_history"))
    version = F.count_if(~F.col("same")).over(Window.partitionBy("id").orderBy("n"))
    found = (rows.withColumn("version", version).groupBy("id", "version")
             .agg(F.first("values").alias("v"), F.min("load_id").alias("first_load_id"),
                  F.max("load_id").alias("last_load_id"), F.max(F.col("next_load_id").isNull()).alias("is_current"))
             .select("v.*", "first_load_id", "last_load_id", "is_current"))
    path = work_path(spark, "entity_history")
    publish(found, path)
    return read_published(spark, path)


def chain_health_with_detail_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl start, the page where its chain broke and the listed items whose detail fetch failed."""
    pages, fetches = read_source(spark, root, "recrawl_pages"), read_source(spark, root, "recrawl_fetches")
    steps = walk_chains(read_source(spark, root, "recrawl_starts"), listing_nodes(pages)).steps

    def attempts(table: DataFrame, url: str) -> DataFrame:
        return table.groupBy(F.col(url).alias("url")).agg(
            F.count(F.lit(1)).alias("n_attempts"), F.max_by("status", "fetched_at").alias("latest_status"))

    broken = (steps.groupBy("start_id").agg(F.max_by(F.struct("url", "usable", "cyclic"), "pos").alias("last"))
              .where("NOT last.usable OR last.cyclic").select("start_id", F.lit("page").alias("kind"), "last.url")
              .join(attempts(pages, "page_url"), "url", "left"))
    items = (steps.where("usable").select("start_id", F.explode("results.url").alias("url")).where("url IS NOT NULL").distinct()
             .join(attempts(fetches, "url"), "url", "left").where("latest_status IS NULL OR latest_status <> 200")
             .withColumn("kind", F.lit("item")))
    return broken.unionByName(items).select("start_id", "kind", "url", F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
                                            "latest_status")


_LOADS = f"""
WITH l AS (SELECT load_id, row_number() OVER (ORDER BY load_id) n FROM (SELECT DISTINCT load_id FROM raw_history)),
s AS (SELECT n, x.* EXCLUDE (row_id) FROM ({silver_sql("raw_history", "load_id, row_id")}) x JOIN l USING (load_id)
      WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY load_id, id ORDER BY row_id DESC) = 1)"""
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SILVER_COLUMNS)

# DuckDB statements of what the history queries return (tables as views).
RAW_LAYER_DIFF_BY_LOAD_SQL = _LOADS + f"""
SELECT p.load_id previous_load_id, q.load_id, coalesce(a.id, b.id) id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT n + 1 m, * FROM s WHERE n < (SELECT max(n) FROM l)) a
FULL JOIN (SELECT n m, * FROM s WHERE n > 1) b ON a.m = b.m AND a.id = b.id
JOIN l q ON q.n = coalesce(a.m, b.m) JOIN l p ON p.n = q.n - 1
WHERE a.id IS NULL OR b.id IS NULL OR NOT ({_SAME})"""

ENTITY_VERSION_HISTORY_SQL = _LOADS + f""",
f AS (SELECT b.*, (a.id IS NULL)::INT starts FROM s b LEFT JOIN s a ON a.id = b.id AND a.n = b.n - 1 AND {_SAME}),
v AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY n) version FROM f)
SELECT {", ".join("id" if c == "id" else f"any_value({c}) {c}" for c in SILVER_COLUMNS)},
       min(load_id) first_load_id, max(load_id) last_load_id, max(n) = (SELECT max(n) FROM l) is_current
FROM v GROUP BY id, version"""
