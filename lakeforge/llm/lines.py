"""Finding units of text that repeat across documents, and cutting them out.

A document row is known by its id together with a hash of its text, so repeated
ids with different texts stay apart, and exact repeats of a row are one document.
Everything here is a column expression, a join or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.session import cut_lineage


def numbered(docs: DataFrame, units: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per unit: ``id``, ``version``, ``position`` and the unit's fields.

    ``units`` is an array of structs over the column ``lines``, the text's lines.
    NULL units are left out.
    """
    source = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"),
                         F.split(text, "\n").alias("lines"))
    return (source.select("id", "version", F.posexplode(units).alias("position", "unit"))
            .where(F.col("unit").isNotNull()).select("id", "version", "position", "unit.*"))


def later_occurrences(units: DataFrame, digest: tuple[str, ...]) -> DataFrame:
    """The units whose digest occurs earlier, by id, version and position; NULL ids come first.

    Adds ``first_id``, the id of the earliest occurrence.  Counts are combined before the
    shuffle.  The repeated digests are stored, so that the join reads both sides straight
    from a shuffle and Spark can split a very common one over several tasks.
    """
    place = F.struct("id", "version", "position")
    repeated = cut_lineage(units.groupBy(*digest).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    return (units.join(repeated, list(digest)).where(~place.eqNullSafe(F.col("first")))
            .withColumn("first_id", F.col("first.id")).drop("first"))


def with_line_numbers(docs: DataFrame, listed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the other columns of ``listed``, matched by id and version; NULL without a match.

    ``listed`` has one row per document at most.
    """
    found = listed.withColumnsRenamed({"id": "_id", "version": "_version"})
    return (docs.withColumn("_hash", F.xxhash64(text))
            .join(found, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_version")), "left")
            .drop("_hash", "_id", "_version"))


def without_lines(text: Column, positions: Column) -> Column:
    """A text after cutting the lines at the given places; unchanged if ``positions`` is NULL."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.when(positions.isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
