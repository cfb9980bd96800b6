"""Helpers for comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``*.parquet`` of ``data_dir`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, int):
        return round(float(v), digits) + 0.0
    return v


def normalized_bag(rows, digits: int = 6) -> Counter:
    """Multiset of rows with floats rounded, for order-free comparison."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare_with_sql(df: DataFrame, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """Compare a DataFrame with a SQL oracle as multisets of rounded rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = df.collect()
    got_cols = df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    a, b = normalized_bag(got_rows, digits), normalized_bag(expected, digits)
    if a == b:
        return True, f"{len(got_rows)} rows match"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"{len(got_rows)} vs {len(expected)} rows; only spark: {only_a}; "
                   f"only sql: {only_b}")
