"""Data profiles: quality counts, numeric summaries, text summaries, bins, densities and top values.

Each profile is one or two aggregations over the whole table with map-side
partial aggregation, so work grows with the data while only small summaries
move. Global statistics needed as parameters (bin bounds, grid ends) come back
to the driver as one row, like an estimator's fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- quality


def quality_profile(df: DataFrame, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Valid, missing and error counts per column in one pass.

    ``rules`` maps an output column name to ``(is_missing, is_error)``
    conditions; a cell that is missing is never also counted as an error.
    """
    aggs = []
    for name, (missing, error) in rules.items():
        m = F.coalesce(missing, F.lit(False))
        e = F.coalesce(error, F.lit(False)) & ~m
        aggs += [F.count_if(m).alias(f"{name}\u0001missing"), F.count_if(e).alias(f"{name}\u0001error")]
    aggs.append(F.count(F.lit(1)).alias("\u0001rows"))
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"`{name}\u0001missing`").alias("missing"),
                 F.col(f"`{name}\u0001error`").alias("error"))
        for name in rules])).alias("p")
    return (one.select(F.col("`\u0001rows`").alias("rows"), stacked)
            .select(F.col("p.column_name").alias("column_name"),
                    (F.col("rows") - F.col("p.missing") - F.col("p.error")).cast("bigint").alias("valid"),
                    F.col("p.missing").cast("bigint").alias("missing"),
                    F.col("p.error").cast("bigint").alias("error")))


# ---------------------------------------------------------------- numeric


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, min, exact linear-interpolated quartiles, max, mean and sample deviation per column.

    Moments come from one wide aggregate; quartiles from :func:`exact_quantiles`.
    """
    spark = df.sparkSession
    moments = df.agg(*[e for c in cols for e in (
        F.count(c).alias(f"{c}\u0001n"), F.min(c).cast("double").alias(f"{c}\u0001min"),
        F.max(c).cast("double").alias(f"{c}\u0001max"), F.avg(c).alias(f"{c}\u0001mean"),
        F.stddev_samp(c).alias(f"{c}\u0001sd"))])
    mom = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}\u0001n`").alias("n"),
                 F.col(f"`{c}\u0001min`").alias("min"), F.col(f"`{c}\u0001max`").alias("max"),
                 F.col(f"`{c}\u0001mean`").alias("mean"), F.col(f"`{c}\u0001sd`").alias("stddev"))
        for c in cols])).alias("m")).select("m.*")
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _o int")
    out = (names.join(mom, "column_name", "left").join(quart, "column_name", "left")
           .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                   "min", F.get(F.col("q"), 0).alias("q1"), F.get(F.col("q"), 1).alias("median"),
                   F.get(F.col("q"), 2).alias("q3"), "max", "mean",
                   F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev")))
    return out


def _order_statistics(n: int, ps: list[float]) -> list[tuple[int, int, float]]:
    """For each p: the 1-based ranks around position 1 + p(n - 1) and the fraction between them."""
    out = []
    for p in ps:
        pos = 1 + p * (n - 1)
        k = int(math.floor(pos))
        frac = pos - k
        out.append((k, min(k + 1, n), frac))
    return out


@dataclass
class Bracket:
    """Where an order statistic of a column lies: strictly between ``low`` and ``high`` (None: no bound)."""
    column: str
    rank: int
    rows: int
    distinct: int
    low: float | None = None
    high: float | None = None
    below: int = 0
    value: float | None = None

    def holds(self, v: Column) -> Column:
        """True for the values inside the bracket."""
        inside = v.isNotNull()
        if self.low is not None:
            inside = inside & (v > F.lit(self.low))
        return inside if self.high is None else inside & (v < F.lit(self.high))

    def narrow(self, pivot: float, less: int, up_to: int) -> None:
        """Use that ``less`` values of the column are below ``pivot`` and ``up_to`` aren't above it."""
        if less < self.rank <= up_to:
            self.value = pivot
        elif self.rank > up_to and up_to > self.below:
            self.low, self.rows, self.below = pivot, self.rows - (up_to - self.below), up_to
        elif self.rank <= less and less < self.below + self.rows:
            self.high, self.rows = pivot, less - self.below


def exact_quantiles(df: DataFrame, cols: list[str], ps: list[float], accuracy: int = 10_000,
                    max_values: int = 50_000) -> DataFrame:
    """Exact linear-interpolated quantiles of the non-null values of each column.

    Returns ``(column_name, q array<double>)``, one value per p: the p-quantile of
    sorted x1..xn sits at position 1 + p(n - 1), between two order statistics.
    A column without values has no row.

    Each wanted order statistic is first bracketed. Approximate quantiles of the
    values inside its bracket give two pivots near the wanted rank, and exact
    counts tell whether a pivot is the wanted value or which side of it to keep.
    A pivot never stays inside, so brackets shrink with every pass, usually by a
    factor of a thousand. Once they hold at most ``max_values`` distinct values,
    the (value, count) pairs inside are collected and the order statistics read
    off. Every pass aggregates all columns side by side.
    """
    spark = df.sparkSession
    df = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = df.agg(*[F.struct(F.count(c), F.approx_count_distinct(c, 0.05)).alias(c) for c in cols]).first()
    ranks = {c: _order_statistics(first[c][0], ps) for c in cols if first[c][0]}
    brackets = {(c, r): Bracket(c, r, *first[c]) for c, found in ranks.items() for k, k1, _ in found for r in (k, k1)}

    while wide := [b for b in brackets.values() if b.value is None and b.distinct > max_values]:
        near = 3.0 / accuracy
        pivots = df.agg(*[
            F.percentile_approx(F.when(b.holds(F.col(b.column)), F.col(b.column)),
                                F.array(*[F.lit(min(1.0, max(0.0, (b.rank - b.below) / b.rows + d))) for d in (-near, near)]),
                                accuracy).alias(f"b{i}") for i, b in enumerate(wide)]).first()
        counts = df.agg(*[
            F.struct(*[F.count_if(test) for pivot in pivots[i] for test in (F.col(b.column) < F.lit(pivot), F.col(b.column) <= F.lit(pivot))])
            .alias(f"b{i}") for i, b in enumerate(wide)]).first()
        for b, (left, right), found in zip(wide, pivots, counts):
            b.narrow(left, found[0], found[1])
            b.narrow(right, found[2], found[3])
        wide = [b for b in wide if b.value is None]
        if wide:
            distinct = df.agg(*[F.approx_count_distinct(F.when(b.holds(F.col(b.column)), F.col(b.column)), 0.05) for b in wide]).first()
            for b, d in zip(wide, distinct):
                b.distinct = min(d, b.rows)

    pending = [b for b in brackets.values() if b.value is None]
    if pending:
        held = {c: reduce(or_, [b.holds(F.col(c)) for b in pending if b.column == c]) for c in {b.column for b in pending}}
        cells = F.array(*[F.when(inside, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))) for c, inside in held.items()])
        values = (df.where(reduce(or_, held.values())).select(F.explode(cells).alias("x")).where("x IS NOT NULL")
                  .groupBy("x.column_name", "x.v").agg(F.count(F.lit(1)).alias("w")).toPandas().sort_values("v"))
        for b in pending:
            own = values[values["column_name"] == b.column]
            if b.low is not None:
                own = own[own["v"] > b.low]
            b.value = float(own["v"].iloc[int(np.searchsorted(own["w"].cumsum(), b.rank - b.below))])

    rows = []
    for c, found in ranks.items():
        ends = [(brackets[c, k].value, brackets[c, k1].value, part) for k, k1, part in found]
        rows.append((c, [low if part == 0 else low + part * (high - low) for low, high, part in ends]))
    return spark.createDataFrame(rows, "column_name string, q array<double>")


def approx_quantiles(df: DataFrame, col: str, ps: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about n / accuracy), one row per p; values are actual data."""
    one = df.agg(F.percentile_approx(F.col(col).cast("double"), [float(p) for p in ps], accuracy).alias("q"))
    return one.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"), "value")


# ---------------------------------------------------------------- text


def text_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most common value (ties: smallest) and its count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min_by(F.struct("value", "cnt"), F.struct(-F.col("cnt"), F.col("value")))
    summary = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("distinct"),
        best.alias("b"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(summary, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                    F.col("b.value").alias("top"), F.col("b.cnt").cast("bigint").alias("top_count")))


def top_values(df: DataFrame, cols: list[str], k: int = 6, numeric: set[str] = frozenset(),
               include_nulls: bool = True) -> DataFrame:
    """The ``k`` most frequent values of each column, null counting as a value.

    Ties go to the smaller value (numeric order for columns in ``numeric``,
    code-point order otherwise), null last. Values are returned as text.
    Counts are combined map-side, and the rank filter lets the optimizer keep
    only ``k`` rows per column in every task before the ranking shuffle.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
        for c in cols])).alias("x")).select("x.*")
    if not include_nulls:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(
        F.desc("rows"), F.col("value").isNull(), F.asc("num"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                         F.col("rows").cast("bigint").alias("rows"))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of each column (null included) with row counts and the column's cardinality."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("x")).select("x.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    card = counts.groupBy("column_name").agg(F.count("value").cast("bigint").alias("cardinality"))
    return counts.join(card, "column_name").select("column_name", "value", "rows", "cardinality")


# ---------------------------------------------------------------- bins and densities


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None, int]:
    """Smallest and largest non-null value and their count, as one collected row."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    return r["lo"], r["hi"], int(r["n"])


def bin_index(v: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of ``v`` in [lo, hi]; the maximum goes in the last bin."""
    if hi == lo:
        return F.lit(1)
    w = (hi - lo) / bins
    return F.least(F.floor((v - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")


def bin_bounds(spark: SparkSession, lo, hi, bins: int) -> DataFrame:
    """``bins`` rows of (bin, lower, upper); null bounds when there is no data."""
    if lo is None:
        rows = [(b, None, None) for b in range(1, bins + 1)]
    else:
        w = (hi - lo) / bins
        rows = [(b, lo + (b - 1) * w, lo + b * w) for b in range(1, bins + 1)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double")


def histogram(df: DataFrame, col: str, bins: int = 6, lo=None, hi=None, extra: dict | None = None) -> DataFrame:
    """Equal-width bins over the non-null values of ``col``: bin, lower, upper and counts.

    All bins appear, empty ones with 0. ``extra`` adds more count columns, each
    counting the values in a bin that satisfy its condition.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v"), *[c.alias(n) for n, c in (extra or {}).items()]) \
        .where(F.col("v").isNotNull())
    if lo is None:
        lo, hi, _ = value_range(vals, "v")
    bounds = bin_bounds(spark, lo, hi, bins)
    if lo is None:
        counts = vals.groupBy(F.lit(1).alias("bin")).agg(F.count(F.lit(1)).alias("count")).limit(0)
    else:
        aggs = [F.count(F.lit(1)).alias("count")] + [F.count_if(F.col(n)).alias(n) for n in (extra or {})]
        counts = vals.groupBy(bin_index(F.col("v"), lo, hi, bins).alias("bin")).agg(*aggs)
    out = bounds.join(counts, "bin", "left")
    cols = ["bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")]
    cols += [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in (extra or {})]
    return out.select(*cols)


def gaussian_density(df: DataFrame, col: str, points: int = 64, bandwidth: float = 0.1) -> DataFrame:
    """Kernel density of ``col`` on ``points`` evenly spaced x from its min to its max.

    Values are first collapsed to (value, count) pairs, then one aggregate
    computes every grid point's weighted kernel sum, so no row is paired with
    grid points in a join.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi, n = value_range(vals, "v")
    if lo is None:
        return spark.createDataFrame([], "point int, x double, density double")
    xs = [lo + (hi - lo) * i / (points - 1) if points > 1 else lo for i in range(points)]
    if hi == lo:
        xs = [lo] * points
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    norm = bandwidth * math.sqrt(2 * math.pi)
    sums = counted.agg(*[
        F.sum(F.col("w") * F.exp(-F.pow((F.lit(x) - F.col("v")) / F.lit(bandwidth), 2) / 2)).alias(f"d{i}")
        for i, x in enumerate(xs)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("point"), F.lit(float(x)).alias("x"),
                 (F.col(f"d{i}") / F.lit(n * norm)).alias("density"))
        for i, x in enumerate(xs)])).alias("p")
    return sums.select(stacked).select(F.col("p.point").cast("int").alias("point"), "p.x", "p.density")


def grid_clusters(df: DataFrame, lat: str, lon: str, cell_deg: float, key: str | None = None) -> DataFrame:
    """Rows per map grid cell (floor of degrees / cell size) with distinct keys and centroid."""
    pts = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    aggs = [F.count(F.lit(1)).cast("bigint").alias("trips")]
    if key:
        aggs.append(F.count_distinct(key).cast("bigint").alias("stations"))
    aggs += [F.avg(lat).alias("mean_lat"), F.avg(lon).alias("mean_lon")]
    return (pts.groupBy(F.floor(F.col(lat) / F.lit(cell_deg)).cast("bigint").alias("cell_lat"),
                        F.floor(F.col(lon) / F.lit(cell_deg)).cast("bigint").alias("cell_lon"))
            .agg(*aggs))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, mean squared error, mean absolute error and root mean squared error.

    Each is a mean over rows of the per-row error, so the "error" that is a
    per-sample root before averaging is reported as what it is, the MAE.
    With no rows, n is 0 and the rest are null.
    """
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    return (df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(e * e).alias("mse"),
                   F.avg(F.abs(e)).alias("mae"))
            .withColumn("rmse", F.sqrt("mse")))
