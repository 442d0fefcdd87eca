"""Text normalisation helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zero-width characters removed from names before comparing them.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
_ZW_TABLE = {ord(c): None for c in ZERO_WIDTH}


def normal_name(name: str | None) -> str | None:
    """NFKC, zero-width characters removed, outer white space trimmed, case-folded."""
    import unicodedata
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).translate(_ZW_TABLE).strip().casefold()


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_name)


def name_key(name: Column) -> Column:
    """Comparison key of a name: case, outer spaces and zero-width marks ignored."""
    return _normal_name(name)


def client_key(client_id: Column) -> Column:
    """Client id with outer white space trimmed and ASCII letters lower-cased."""
    trimmed = F.regexp_replace(client_id, r"^\s+|\s+$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
