"""Compare a Spark job's result with a DuckDB reference query over the same tables.

Rows are compared as multisets after normalising values: timestamps to naive
UTC, floats rounded, structs and arrays to tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_views(tables_dir: str):
    """A DuckDB connection with one view per parquet table of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normalise(v, digits) for v in row) for row in cur.fetchall())


def diff(df: DataFrame, con, sql: str, digits: int = 6) -> dict:
    """Columns and row differences between a Spark result and a DuckDB query."""
    got = spark_rows(df, digits)
    names, want = duckdb_rows(con, sql, digits)
    return {
        "columns_spark": df.columns,
        "columns_sql": names,
        "only_spark": list((got - want).elements())[:5],
        "only_sql": list((want - got).elements())[:5],
        "n_spark": sum(got.values()),
        "n_sql": sum(want.values()),
    }
