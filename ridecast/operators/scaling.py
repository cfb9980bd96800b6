"""Min-max scaling and z-scores with statistics that can be fitted, stored and reused.

Fitting is one global aggregate that returns a single row of statistics to the
driver (the same shape of work as an ML estimator's ``fit``); applying them is
a projection with literals, so no join or unpartitioned window is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Smallest and largest non-null value of each column: ``{col: (min, max)}``."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def apply_minmax(df: DataFrame, stats: dict[str, tuple], rename: dict[str, str] | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` with fitted statistics; a constant column gives null.

    ``rename`` maps a source column to the name of its scaled column (default: replace it).
    """
    rename = rename or {}
    out = {}
    for c, (lo, hi) in stats.items():
        target = rename.get(c, c)
        if lo is None or hi is None or hi == lo:
            out[target] = F.lit(None).cast("double")
        else:
            out[target] = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def minmax_scale(df: DataFrame, cols: list[str], stats: dict | None = None,
                 rename: dict[str, str] | None = None) -> tuple[DataFrame, dict]:
    """Fit (unless ``stats`` is given) and apply min-max scaling; returns the table and stats."""
    stats = stats if stats is not None else fit_minmax(df, cols)
    return apply_minmax(df, stats, rename), stats


def stats_frame(spark: SparkSession, stats: dict[str, tuple]) -> DataFrame:
    """Fitted min-max statistics as a table ``(column_name, min, max)`` for storage."""
    rows = [(c, None if lo is None else float(lo), None if hi is None else float(hi))
            for c, (lo, hi) in stats.items()]
    return spark.createDataFrame(rows, "column_name string, min double, max double")


def fit_array_standardizer(df: DataFrame, array_col: str) -> tuple[float | None, float | None]:
    """One mean and population deviation over every non-null element of every array in ``array_col``.

    Reads ``df`` once. Each task sums up whole batches of arrays and returns one
    row: its number of values, their mean, their squared distance from it and
    their range. These rows are combined without subtracting large sums.
    """
    def task(batches):
        n, mean, squares, low, high = 0, 0.0, 0.0, math.inf, -math.inf
        for batch in batches:
            values = batch.column(0).flatten().drop_null().to_numpy(zero_copy_only=False).astype(np.float64)
            if len(values):
                added = values.mean()
                squares += np.square(values - added).sum() + (added - mean) ** 2 * n * len(values) / (n + len(values))
                mean += (added - mean) * len(values) / (n + len(values))
                n, low, high = n + len(values), np.minimum(low, values.min()), np.maximum(high, values.max())
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean], "squares": [squares], "low": [low], "high": [high]})

    parts = df.select(array_col).mapInArrow(task, "n long, mean double, squares double, low double, high double").toPandas()
    n = int(parts["n"].sum())
    if not n:
        return None, None
    low, high = parts["low"].to_numpy().min(), parts["high"].to_numpy().max()
    if low == high:
        return float(low), 0.0
    sizes, means = parts["n"].to_numpy(), parts["mean"].to_numpy()
    mean = (sizes * means).sum() / n
    squares = parts["squares"].to_numpy().sum() + (sizes * np.square(means - mean)).sum()
    return float(mean), math.sqrt(squares / n)


def apply_array_standardizer(df: DataFrame, array_col: str, mean: float | None, std: float | None,
                             out_col: str) -> DataFrame:
    """``(v - mean) / std`` for each element; nulls stay null and a zero deviation gives nulls."""
    if mean is None or std is None or std == 0 or math.isnan(std):
        z = F.transform(array_col, lambda v: F.lit(None).cast("double"))
    else:
        z = F.transform(array_col, lambda v: (v.cast("double") - F.lit(float(mean))) / F.lit(float(std)))
    return df.withColumn(out_col, z)


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column: ``{col: (mean, std)}``, one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], stats: dict | None = None,
                rename: dict[str, str] | None = None) -> tuple[DataFrame, dict]:
    """Z-scores ``(x - mean) / std`` with fitted or given statistics; a zero deviation gives null.

    Returns the table and the statistics, so the same pair can be stored and
    applied to other data later.
    """
    stats = stats if stats is not None else fit_standardizer(df, cols)
    rename = rename or {}
    out = {}
    for c, (mean, std) in stats.items():
        target = rename.get(c, c)
        if mean is None or std is None or std == 0 or math.isnan(std):
            out[target] = F.lit(None).cast("double")
        else:
            out[target] = (F.col(c) - F.lit(float(mean))) / F.lit(float(std))
    return df.withColumns(out), stats
