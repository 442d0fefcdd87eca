"""Quality reports over the landed raw layer.

Every report is a single scan of the raw lines followed by hash aggregations
(partial aggregation per task, then one shuffle of small partial rows).  Line
texts are compared through their SHA-256 digests, so exact duplicate checks
shuffle 32 bytes per line instead of whole documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lakeforge.functions.json_shape import json_shape, kind_name
from lakeforge.functions.nested import is_json_object
from lakeforge.functions.text import name_key
from lakeforge.operators.documents import silver_values, with_parsed_documents
from lakeforge.operators.gold import complete_rows
from lakeforge.spec import EXPECTED_DOCUMENT_FIELDS, FEATURES, LABEL, SILVER_COLUMNS, STAT_KEYS


def _count_if(pred) -> F.Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def raw_load_summary(raw: DataFrame) -> DataFrame:
    """Lines and distinct files per load id."""
    return raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_distinct("file_name").alias("n_files"))


def infer_raw_schema(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per field path with the most general type seen and its document count."""
    shapes = raw.select(F.inline(json_shape(F.col(line_col))))
    return (shapes.groupBy("path")
                  .agg(F.bit_or("kinds").alias("_kinds"), F.count(F.lit(1)).alias("n_docs"))
                  .select("path", kind_name(F.col("_kinds")).alias("type"), "n_docs"))


def _places(kind: DataType, path: str, holds: Callable, listed: bool = False) -> Iterator[tuple[str, str, Column]]:
    """Path, type and test for a value of every field below ``path``; ``holds`` applies a test to the values there."""
    if isinstance(kind, StructType):
        if not listed:
            yield path, "STRUCT", holds(lambda value: value.isNotNull())
        for field in kind:
            yield from _places(field.dataType, f"{path}.{field.name}", lambda test, name=field.name: holds(
                lambda value: test(value.getField(name))))
        return
    yield path, "ARRAY" if isinstance(kind, ArrayType) else kind.simpleString().upper(), holds(lambda value: value.isNotNull())
    if isinstance(kind, ArrayType):
        yield from _places(kind.elementType, f"{path}[]", lambda test: holds(lambda value: F.exists(value, test)), True)


def table_schema(df: DataFrame) -> DataFrame:
    """One row per field path of a typed table: its type, and ``n_rows``, the rows holding a value there.

    Paths are written as in :func:`infer_raw_schema`.  One scan counts all of them.  With
    :func:`lakeforge.sources.tables.read_merged` the report covers files of different columns.
    """
    found = [place for field in df.schema for place in _places(
        field.dataType, field.name, lambda test, name=field.name: test(df[f"`{name}`"]))]
    counts = df.agg(*(F.count_if(test).alias(f"n{k}") for k, (_, _, test) in enumerate(found)))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(path).alias("path"), F.lit(kind).alias("type"), F.col(f"n{k}").alias("n_rows"))
        for k, (path, kind, _) in enumerate(found)))))


def schema_drift_report(raw: DataFrame, line_col: str = "line",
                        expected: tuple[str, ...] = EXPECTED_DOCUMENT_FIELDS) -> DataFrame:
    """Top-level fields: documents holding each key, documents where it is NULL."""
    # The last value of a key counts, as in the parse that builds silver.
    found = raw.where(is_json_object(F.col(line_col))).select(F.map_entries(F.get(F.from_json(
        F.concat(F.lit("["), F.col(line_col), F.lit("]")), "array<map<string,string>>"), 0)).alias("entries"))
    fields = found.select(F.inline(F.transform(F.array_distinct("entries.key"), lambda key: F.struct(
        key.alias("key"), F.element_at(F.filter("entries", lambda e: e["key"] == key), -1)["value"].alias("value")))))
    return (fields.groupBy(F.col("key").alias("field"))
                  .agg(F.count(F.lit(1)).alias("n_docs"),
                       _count_if(F.col("value").isNull()).alias("n_null"))
                  .withColumn("expected", F.col("field").isin(*expected)))


def stat_key_inventory(raw: DataFrame, line_col: str = "line", key: str = "row_id",
                       known: tuple[str, ...] = tuple(k for k, _ in STAT_KEYS)) -> DataFrame:
    """Every stat key spelling in the stats lists, with per-document repeat counts.

    Counts per document are taken inside the row (array functions over the
    document's few entries), so only per-spelling partial counts are shuffled.
    """
    docs = (with_parsed_documents(raw.where(is_json_object(F.col(line_col))), line_col, (key,))
            .where(F.size(F.col("_doc.stats")) > 0))
    names = F.transform(F.col("_doc.stats"), lambda e: e.getField("stat").getField("name"))
    per_doc = F.transform(F.array_distinct(names), lambda n: F.struct(
        n.alias("stat_name"),
        F.size(F.filter(names, lambda x: x.eqNullSafe(n))).alias("n")))
    entries = docs.select(F.inline(per_doc))
    return (entries.groupBy("stat_name")
                   .agg(F.sum("n").cast("bigint").alias("n_entries"),
                        F.count(F.lit(1)).alias("n_docs"),
                        F.count_if(F.col("n") > 1).alias("n_docs_repeated"))
                   .withColumn("known", F.coalesce(F.col("stat_name").isin(*known),
                                                   F.lit(False))))


def strict_problems(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """Per line: the sorted codes of every strict-extraction problem (maybe empty),
    with the parsed document (``_doc``) for building silver rows."""
    valid = is_json_object(F.col(line_col))
    parsed = with_parsed_documents(
        raw.select(key, line_col, valid.alias("_valid")), line_col, (key, line_col, "_valid"))
    stats, types = F.col("_doc.stats"), F.col("_doc.types")
    def has_key(k: str):
        return lambda s: s.getField("stat").getField("name").eqNullSafe(F.lit(k))
    codes = [F.when(stats.isNotNull() & ~F.exists(stats, has_key(k)), F.lit(f"missing_{k}"))
             for k, _ in STAT_KEYS]
    codes.append(F.when(F.size(types) == 0, F.lit("no_types")))
    problems = F.when(~F.col("_valid"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*codes)))))
    return parsed.select(key, line_col, problems.alias("problems"), "_doc")


def quarantine_violations(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """Lines that strict extraction rejects, with their sorted problem codes."""
    return strict_problems(raw, line_col, key).where(F.size("problems") > 0).drop("_doc")


def strict_silver(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """Silver rows of the lines without any strict-extraction problem."""
    clean = strict_problems(raw, line_col, key).where(F.size("problems") == 0)
    return clean.select(key, *silver_values(F.col("_doc")))


def raw_quality_report(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Per load: malformed, missing-key, incomplete and repeated line counts."""
    valid = is_json_object(F.col(line_col))
    parsed = with_parsed_documents(
        raw.select("load_id", line_col, valid.alias("_valid"),
                   F.sha2(F.col(line_col), 256).alias("_digest")),
        line_col, ("load_id", "_valid", "_digest"))
    flat = parsed.select("load_id", "_valid", "_digest", F.col("_doc.stats").alias("_stats"),
                         F.col("_doc.types").alias("_types"), *silver_values(F.col("_doc")))
    gold_ok = complete_rows(flat.select(*[F.col(c).cast("double").alias(c) for c in FEATURES],
                                        F.col(LABEL)), (*FEATURES, LABEL))
    v = F.col("_valid")
    return (flat.groupBy("load_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(~v).alias("n_malformed"),
                     _count_if(v & F.col("id").isNull()).alias("n_null_id"),
                     _count_if(v & F.col("name").isNull()).alias("n_null_name"),
                     _count_if(F.col("_stats").isNull()).alias("n_no_stats"),
                     _count_if(F.col("_types").isNull() | (F.size("_types") == 0))
                     .alias("n_no_types"),
                     _count_if(v & ~gold_ok).alias("n_incomplete"),
                     (F.count(F.lit(1)) - F.count_distinct("_digest")).alias("n_repeated")))


def duplicate_entity_report(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Ids on two or more valid lines: line, distinct text and distinct version counts.

    Equal texts give equal silver rows, so lines are first reduced per (id,
    text digest), combined inside each task; the per-id counts then run over
    one row per distinct text.
    """
    valid = raw.where(is_json_object(F.col(line_col))).select(
        line_col, F.sha2(F.col(line_col), 256).alias("_digest"))
    parsed = with_parsed_documents(valid, line_col, ("_digest",))
    flat = parsed.select(F.col("_doc.id").alias("doc_id"), "_digest",
                         *silver_values(F.col("_doc"))).where(F.col("doc_id").isNotNull())
    per_text = flat.groupBy("doc_id", "_digest").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.first(F.struct(*[F.col(c) for c in SILVER_COLUMNS])).alias("_version"))
    return (per_text.groupBy(F.col("doc_id").alias("id"))
                    .agg(F.sum("_lines").cast("bigint").alias("n_lines"),
                         F.count(F.lit(1)).alias("n_texts"),
                         F.count_distinct("_version").alias("n_versions"))
                    .where(F.col("n_lines") >= 2))


def name_collision_report(silver: DataFrame) -> DataFrame:
    """Normalised names shared by two or more distinct ids."""
    named = silver.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        "id", "name", name_key(F.col("name")).alias("name_key"))
    return (named.groupBy("name_key")
                 .agg(F.count_distinct("id").alias("n_ids"),
                      F.count_distinct("name").alias("n_spellings"))
                 .where(F.col("n_ids") >= 2))
