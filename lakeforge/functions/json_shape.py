"""Shape of JSON documents: the (path, kind) pairs a document holds.

Used to discover the nested schema of landed documents.  Each document is
walked once inside an Arrow-batched pandas UDF; Spark then aggregates the
per-document pairs across the whole layer.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of JSON values as bit flags, so one document reports each path once.
KIND_BITS = {"int": 1, "float": 2, "bool": 4, "str": 8, "object": 16, "array": 32}

SHAPE_TYPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                        T.StructField("kinds", T.IntegerType())]))


def _kind(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "str"
    if isinstance(value, dict):
        return "object"
    return "array"


def document_paths(doc: dict) -> dict[str, int]:
    """Map every path holding a non-NULL value to the OR of its kind bits.

    Object fields extend the path with ``.name``; list elements use ``[]``
    (their fields continue as ``[].name``); object elements of a list add no
    path of their own.
    """
    out: dict[str, int] = {}
    stack = [(key, value, False) for key, value in doc.items()]
    while stack:
        path, value, is_element = stack.pop()
        kind = _kind(value)
        if kind is None:
            continue
        if not (is_element and kind == "object"):
            out[path] = out.get(path, 0) | KIND_BITS[kind]
        if kind == "object":
            stack.extend((f"{path}.{k}", v, False) for k, v in value.items())
        elif kind == "array":
            stack.extend((f"{path}[]", v, True) for v in value)
    return out


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _shape_of(text):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return [{"path": p, "kinds": k} for p, k in document_paths(doc).items()]


@F.pandas_udf(SHAPE_TYPE)
def _json_shape(lines: pd.Series) -> pd.Series:
    return lines.map(_shape_of)


def json_shape(line: Column) -> Column:
    """Per line: the (path, kinds) pairs, NULL when the line is not a JSON object."""
    return _json_shape(line)


def kind_name(kinds: Column) -> Column:
    """Most general type name for an OR of kind bits."""
    non_numeric = sum(KIND_BITS.values()) & ~(KIND_BITS["int"] | KIND_BITS["float"])
    return (F.when(kinds == KIND_BITS["int"], "BIGINT")
             .when(kinds.bitwiseAND(F.lit(non_numeric)) == 0, "DOUBLE")
             .when(kinds == KIND_BITS["bool"], "BOOLEAN")
             .when(kinds == KIND_BITS["object"], "STRUCT")
             .when(kinds == KIND_BITS["array"], "ARRAY")
             .otherwise("STRING"))
