"""Compare a Spark query with a DuckDB statement over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def compare(spark_df, folder: str, sql: str):
    want, cols = duckdb_rows(folder, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    return rows_of(got), rows_of(want)
