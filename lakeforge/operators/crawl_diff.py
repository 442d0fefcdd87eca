"""Comparing the landed raw layer with a new crawl, id by id.

Both sides are flattened with the silver rules and reduced to one row per id
by a ``max_by`` aggregation (combined per task, so an id repeated on many
lines never gathers its copies in one task).  The merge and the diffs are one
full outer join on id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.documents import build_silver
from lakeforge.spec import SILVER_COLUMNS

VALUE_COLUMNS = [c for c in SILVER_COLUMNS if c != "id"]


def old_side(raw: DataFrame) -> DataFrame:
    """One silver row per id from the raw layer: the line with the greatest row_id."""
    silver = build_silver(raw.select("row_id", "line"), keep=("row_id",)).where(
        F.col("id").isNotNull())
    return (silver.groupBy("id")
                  .agg(F.max_by(F.struct(*VALUE_COLUMNS), F.col("row_id")).alias("_r"))
                  .select("id", "_r.*"))


def new_side(entity_responses: DataFrame) -> DataFrame:
    """One silver row per id from the latest successful detail responses.

    Each URL's latest attempt counts if its status is 200; an id on several
    URLs keeps the latest fetched_at, then the greatest URL.
    """
    latest = (entity_responses.groupBy("url")
                              .agg(F.max_by(F.struct("status", "body", "fetched_at"),
                                            F.col("fetched_at")).alias("_l"))
                              .select("url", "_l.*")
                              .where(F.col("status") == 200))
    silver = build_silver(latest.select("url", "fetched_at", F.col("body").alias("line")),
                          keep=("url", "fetched_at")).where(F.col("id").isNotNull())
    return (silver.groupBy("id")
                  .agg(F.max_by(F.struct(*VALUE_COLUMNS), F.struct("fetched_at", "url"))
                       .alias("_r"))
                  .select("id", "_r.*"))


def _sides(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select("id", F.struct(*VALUE_COLUMNS).alias("o"))
    n = new.select("id", F.struct(*VALUE_COLUMNS).alias("n"))
    return o.join(n, "id", "full_outer")


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rows replace old ones by id; ids not recrawled stay; ``source`` says which."""
    both = _sides(old, new)
    pick = F.when(F.col("n").isNotNull(), F.col("n")).otherwise(F.col("o"))
    return both.select("id", *[pick.getField(c).alias(c) for c in VALUE_COLUMNS],
                       F.when(F.col("n").isNotNull(), "new").otherwise("old").alias("source"))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids on both sides whose rows differ, with the ascending names of changed columns."""
    both = _sides(old, new).where(F.col("o").isNotNull() & F.col("n").isNotNull())
    names = sorted(VALUE_COLUMNS)
    changed = F.array_compact(F.array(*[
        F.when(~F.col("o").getField(c).eqNullSafe(F.col("n").getField(c)), F.lit(c))
        for c in names]))
    return both.select("id", changed.alias("changed")).where(F.size("changed") > 0)


def one_sided(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids found only in the new crawl or only in the landed layer."""
    both = _sides(old, new)
    only_new, only_old = F.col("o").isNull(), F.col("n").isNull()
    side_row = F.when(only_new, F.col("n")).otherwise(F.col("o"))
    return (both.where(only_new | only_old)
                .select("id", F.when(only_new, "new_only").otherwise("old_only").alias("side"),
                        side_row.getField("name").alias("name"),
                        side_row.getField("primary_type").alias("primary_type")))
