"""Generic relational building blocks: column selection, filters, joins, grouping, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Only the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every column except the named ones."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename in place, keeping column order."""
    return df.withColumnsRenamed(mapping)


def filter_text(df: DataFrame, col: str, values: list[str], keep: bool = True) -> DataFrame:
    """Keep (or drop) rows whose text equals one of ``values`` exactly; null never matches."""
    cond = F.col(col).isin(values)
    return df.where(cond) if keep else df.where(~F.coalesce(cond, F.lit(False)))


def filter_valid(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the whole row when any of ``cols`` holds no valid value (null after typing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def set_types(df: DataFrame, types: dict[str, str], formats: dict[str, list[str]] | None = None) -> DataFrame:
    """Convert text columns in place: ``number`` to double (plain numbers only), ``datetime`` with formats.

    Text that does not convert becomes null. An empty mapping changes nothing.
    """
    from ridecast.functions.numbers import to_number
    from ridecast.functions.timebuckets import parse_datetime

    formats = formats or {}
    out = {}
    for c, kind in types.items():
        if kind == "number":
            out[c] = to_number(c)
        elif kind == "datetime":
            out[c] = parse_datetime(c, formats.get(c, ["yyyy-MM-dd HH:mm:ss"]))
        else:
            raise ValueError(f"unknown type {kind!r} for column {c!r}")
    return df.withColumns(out) if out else df


def split_column(df: DataFrame, col: str, delimiter: str, n: int, prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_1 .. <prefix>_n``: the text split on the first n - 1 delimiters.

    The delimiter is dropped, missing parts are null and the source column stays.
    """
    from ridecast.functions.timebuckets import _regex_escape

    prefix = prefix or col
    parts = F.split(F.col(col), _regex_escape(delimiter), n)
    return df.withColumns({f"{prefix}_{i + 1}": F.get(parts, i) for i in range(n)})


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row comparing the row counts of two tables (say, before a write and after reading it back)."""
    a = before.agg(F.count(F.lit(1)).cast("bigint").alias("rows_before"))
    b = after.agg(F.count(F.lit(1)).cast("bigint").alias("rows_after"))
    return a.crossJoin(b).withColumn("counts_match", F.col("rows_before") == F.col("rows_after"))


def filter_number(df: DataFrame, col: str | Column, op: str, value: float) -> DataFrame:
    """Keep rows where ``col op value`` holds; a null operand drops the row."""
    c = F.col(col) if isinstance(col, str) else col
    ops = {"<": c < value, "<=": c <= value, ">": c > value, ">=": c >= value,
           "==": c == value, "!=": c != value}
    return df.where(ops[op])


def derive_column(df: DataFrame, name: str, expr: Column | str, after: str | None = None) -> DataFrame:
    """Add ``expr`` as column ``name``, placed right after column ``after`` (or last)."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    if after is None:
        return df.withColumn(name, e)
    cols = []
    for c in df.columns:
        if c == name:
            continue
        cols.append(F.col(c))
        if c == after:
            cols.append(e.alias(name))
    return df.select(*cols)


def transform_table(df: DataFrame, fn, by: list[str] | None = None, schema=None) -> DataFrame:
    """Apply user code to a table: a DataFrame function, or a pandas function per bounded group."""
    if by is None:
        return df.transform(fn)
    return df.groupBy(*by).applyInPandas(fn, schema=schema)


# Largest row count of a join side that is broadcast after counting it.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows; otherwise ``df`` as it is.

    Meant for dimension-like sides (a station list) joined to a large, possibly
    skewed fact table: broadcasting them means no shuffle by a hot key. A
    larger side is left to the optimizer, whose adaptive skew handling splits
    hot partitions of a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_prefixed(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  prefix: str = "r_", how: str = "inner") -> DataFrame:
    """Equi-join where every right column is renamed with ``prefix`` so both keys survive.

    No broadcast hint is given: the optimizer (and adaptive execution, from
    runtime sizes) broadcasts the right side only when it is measured small.
    """
    r = right.select(*[F.col(c).alias(prefix + c) for c in right.columns])
    return left.join(r, left[left_key] == r[prefix + right_key], how)


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, keys: list[str], cols: list[str], suffix: str = "_mean") -> DataFrame:
    """Plain mean of each column per key combination, named ``<col><suffix>``."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c + suffix) for c in cols])


def append_tables(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
