"""Raw documents to the flat silver table.

A landed line is one creature document as JSON text.  It is read with a fixed
nested schema (no inference pass), its keyed ``stats`` list is pivoted into six
columns and its ordered ``types`` list gives the first two categories.  The
whole flattening is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.nested import (checked_int, element_field, first_element_field,
                                        is_json_object, json_object, keyed_value)
from lakeforge.spec import DOCUMENT_SCHEMA, SILVER_COLUMNS, STAT_KEYS


def parsed_document(line: Column) -> Column:
    """The document struct of a line, NULL unless the line is one JSON object."""
    return json_object(line, DOCUMENT_SCHEMA)


def with_parsed_documents(raw: DataFrame, line_col: str = "line",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``_doc``, the parsed document, computed once per line.

    The parse feeds a one-element generator: predicates on derived columns
    (such as gold's completeness test) then stop above the generator instead
    of being pushed down and re-parsing the line once per conjunct.
    """
    doc = parsed_document(F.col(line_col))
    return raw.select(*keep, F.inline(F.array(F.struct(doc.alias("_doc")))))


def silver_values(doc: Column, strict: bool = False) -> list[Column]:
    """The twelve silver columns computed from a parsed document struct."""
    stats, types = doc.getField("stats"), doc.getField("types")
    cols = [checked_int(doc.getField("id"), "id").alias("id"),
            doc.getField("name").alias("name")]
    cols += [keyed_value(stats, "stat.name", "base_stat", key, strict).alias(col)
             for key, col in STAT_KEYS]
    cols += [first_element_field(types, "type.name", strict).alias("primary_type"),
             element_field(types, 2, "type.name").alias("secondary_type"),
             doc.getField("height").alias("height"),
             doc.getField("weight").alias("weight")]
    return cols


def build_silver(raw: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                 strict: bool = False) -> DataFrame:
    """Flatten every line into the silver columns, one row per line.

    Malformed lines give all-NULL rows; ``keep`` carries extra raw columns
    (such as ``row_id``) in front.  With ``strict`` a document whose stats
    lack a key or whose types list is empty fails the job.
    """
    return (with_parsed_documents(raw, line_col, keep)
            .select(*keep, *silver_values(F.col("_doc"), strict)))


def parse_raw_lines(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """Read lines with the fixed schema, keeping nesting and a malformed flag."""
    doc = F.when(~F.col("malformed"), F.col("_doc"))
    stats = F.transform(doc.getField("stats"), lambda s: F.struct(
        s.getField("base_stat").alias("base_stat"),
        s.getField("stat").getField("name").alias("stat_name")))
    types = F.transform(doc.getField("types"), lambda t: F.struct(
        t.getField("slot").alias("slot"),
        t.getField("type").getField("name").alias("type_name")))
    return (with_parsed_documents(raw.select(key, line_col, (~is_json_object(F.col(line_col)))
                                             .alias("malformed")), line_col, (key, "malformed"))
               .select(key, "malformed",
                       doc.getField("id").alias("id"), doc.getField("name").alias("name"),
                       doc.getField("height").alias("height"),
                       doc.getField("weight").alias("weight"),
                       stats.alias("stats"), types.alias("types")))


def extract_stats(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """Pivot each document's keyed stats list into the six stat columns."""
    stats = F.col("_doc").getField("stats")
    return with_parsed_documents(raw, line_col, (key,)).select(
        key, *[keyed_value(stats, "stat.name", "base_stat", k).alias(c) for k, c in STAT_KEYS])


def extract_types(raw: DataFrame, line_col: str = "line", key: str = "row_id") -> DataFrame:
    """First and second category names by list position (never by slot)."""
    types = F.col("_doc").getField("types")
    return with_parsed_documents(raw, line_col, (key,)).select(
        key, element_field(types, 1, "type.name").alias("primary_type"),
        element_field(types, 2, "type.name").alias("secondary_type"))


def project_columns(df: DataFrame, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """Project to an ordered column list; a missing column is an analysis error."""
    return df.select(*columns)
