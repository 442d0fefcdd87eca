"""Silver to the gold feature table.

Gold keeps the eight numeric features as doubles and the label as text, and
drops every row with a NULL (or NaN) feature or label.  The drop is written as
explicit predicates, not ``dropna``, so Parquet scans can push it down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lakeforge.spec import FEATURES, LABEL


def select_features(df: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast features to DOUBLE and the label to STRING; drop all other columns."""
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features],
                     F.col(label).cast("string").alias(label))


def complete_rows(df: DataFrame, subset: tuple[str, ...]) -> Column:
    """Predicate: every column of ``subset`` is non-NULL and, if floating, not NaN."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    preds = []
    for name in subset:
        pred = F.col(name).isNotNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            pred = pred & ~F.isnan(F.col(name))
        preds.append(pred)
    return reduce(lambda a, b: a & b, preds)


def drop_incomplete(df: DataFrame, subset: tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in any column of ``subset`` (default: all)."""
    return df.where(complete_rows(df, tuple(subset or df.columns)))


def build_gold(silver: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete rows of the features and label; ``keep`` columns are never checked."""
    selected = select_features(silver, features, label, keep)
    return drop_incomplete(selected, (*features, label))
