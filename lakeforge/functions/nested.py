"""Column expressions over nested JSON documents.

All of these are built-in Catalyst expressions (higher-order array functions,
null-safe element access), so they run inside whole-stage generated code
without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _field(col: Column, path: str) -> Column:
    for part in path.split("."):
        col = col.getField(part)
    return col


def keyed_value(arr: Column, key_path: str, value_path: str, key: str,
                strict: bool = False) -> Column:
    """Value of the first element of a key/value list whose key equals ``key``.

    The first match by list position wins; later repeats never do.  A NULL
    list gives NULL; no match gives NULL, or an error when ``strict``.
    """
    matches = F.filter(arr, lambda x: _field(x, key_path) == F.lit(key))
    first = F.get(matches, 0)
    if strict:
        first = F.when(arr.isNull() | (F.size(matches) > 0), first).otherwise(
            F.raise_error(F.lit(f"no element with key {key!r}")))
    return _field(first, value_path)


def element_field(arr: Column, position: int, field_path: str) -> Column:
    """Nested field of the 1-based ``position``-th list element, NULL if absent."""
    return _field(F.get(arr, position - 1), field_path)


def first_element_field(arr: Column, field_path: str, strict: bool = False) -> Column:
    """Nested field of the first element; when ``strict`` an empty list is an error."""
    value = element_field(arr, 1, field_path)
    if strict:
        value = F.when(arr.isNull() | (F.size(arr) > 0), value).otherwise(
            F.raise_error(F.lit("empty list")))
    return value


def cast_if_present(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Cast a column when the frame has it; otherwise return the frame unchanged."""
    if name in df.columns:
        return df.withColumn(name, F.col(name).cast(dtype))
    return df


def checked_int(col: Column, what: str = "value") -> Column:
    """BIGINT to INT, failing the job on a value outside the INT range."""
    in_range = col.between(-(2 ** 31), 2 ** 31 - 1)
    return F.when(col.isNull() | in_range, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"CAST_OVERFLOW: {what} "), col.cast("string"),
                               F.lit(" does not fit in INT"))).cast("int"))


def json_object(text: Column, schema: str | StructType) -> Column:
    """The struct of a text that is exactly one JSON object, else NULL.

    White space around the object is allowed.  The text is read as the first of two elements
    of a list, so the second one is missing if the text ends the list itself, and anything else
    that follows the object makes it invalid; so do single quotes and numbers that JSON does not
    know, such as NaN.
    """
    fields = schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), f"array<{fields[:-1]},_end:string>>",
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The expression names the parse once, so it never runs twice.
    whole = F.filter(F.array(elements), lambda found: (F.size(found) == 2) & (F.get(found, 1)["_end"] == "1"))
    return F.get(F.transform(whole, lambda found: F.get(found, 0).dropFields("_end")), 0)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (NULL text is not)."""
    return json_object(text, "_any:string").isNotNull()
