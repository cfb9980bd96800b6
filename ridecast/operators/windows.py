"""Ordered series operators: running totals, trailing means, previews and seeded samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.session import new_work_dir


def running_sum(df: DataFrame, col: str, order: list[str], by: list[str], name: str) -> DataFrame:
    """Cumulative sum of ``col`` within each ``by`` group in ``order`` (rows up to the current one)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def moving_average(df: DataFrame, col: str, order: list[str], by: list[str], n: int, name: str) -> DataFrame:
    """Trailing mean of the last ``n`` rows within each group, keeping full windows only.

    A group of m rows gives max(0, m - n + 1) rows.
    """
    base = Window.partitionBy(*by).orderBy(*order)
    out = (df.withColumn("_pos", F.row_number().over(base))
           .withColumn(name, F.avg(col).over(base.rowsBetween(1 - n, Window.currentRow))))
    return out.where(F.col("_pos") >= n).drop("_pos")


# Inputs with at most this many rows per wanted row go straight to a bounded top-k.
_PREFILTER_RATIO = 4

# Largest number of rows a sorted limit may merge in its final task (partitions x n).
MAX_MERGE_ROWS = 2_000_000


def _merge_rows(df: DataFrame, n: int) -> int:
    """Rows a sorted limit of ``n`` would merge in one task: n from every input partition."""
    return df.rdd.getNumPartitions() * n


def first_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank",
            lead: str | None = None, max_merge_rows: int = MAX_MERGE_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    A plain sorted limit keeps ``n`` rows per partition and merges them all in
    one task, which grows with the partition count. When ``lead`` names the
    leading ascending sort column (nulls first) and that merge would exceed
    ``max_merge_rows``, rows are first cut to those whose ``lead`` is at most
    an approximate quantile just past rank ``2n``.
    The cut is checked by counting and widened until it holds at least ``n``
    rows, so the result is exact; only those few candidates are then sorted
    and ranked.
    """
    candidates = df
    if lead is not None and _merge_rows(df, n) > max_merge_rows:
        total = df.count()
        if total > _PREFILTER_RATIO * n:
            key = F.col(lead)
            key_type = df.schema[lead].dataType
            p = min(1.0, (2 * n + 1000) / total)
            while p < 1.0:
                cut = df.agg(F.percentile_approx(key, p, 10000).alias("t")).first()["t"]
                trial = df.where(key.isNull() | (key <= F.lit(cut).cast(key_type)))
                if cut is not None and trial.count() >= n:
                    candidates = trial
                    break
                p = min(1.0, p * 4)
    top = candidates.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def row_identity() -> list[Column]:
    """Stable identity of a stored row: its file name and position within the file.

    It does not depend on how the scan is split into partitions, and it
    tells exact copies of a row apart.
    """
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def numbered_copies(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` with equal rows numbered in ``_copy``, and the key that this gives each row.

    The key depends on the rows alone, not on the files or partitions that hold them. Only
    repeated rows are moved to be numbered. They are found by a 128-bit fingerprint of every row,
    whose list of repeated ones is written once; if it is small, all other rows stay in place.
    """
    names = df.columns
    prints = {"_f1": F.xxhash64(*names), "_f2": F.xxhash64(F.lit(1), *names)}
    path = new_work_dir(df.sparkSession, "repeated_rows")
    df.select(*[c.alias(name) for name, c in prints.items()]).groupBy(*prints).count().where("count > 1").drop("count").write.parquet(path)
    repeated = df.sparkSession.read.schema("_f1 bigint, _f2 bigint").parquet(path)
    marked = df.withColumns(prints)
    single = marked.join(repeated, [*prints], "left_anti").select(*names, F.lit(1).cast("bigint").alias("_copy"))
    counted = marked.join(repeated, [*prints], "left_semi").groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    several = counted.select(*names, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy"))
    return single.unionByName(several), [F.col(c) for c in [*names, "_copy"]]


def seeded_uniform(seed: int, key: list[Column]) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and ``key``."""
    h = F.xxhash64(F.lit(seed), *key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def sample_fraction(df: DataFrame, p: float, seed: int, key: list[Column] | None = None) -> DataFrame:
    """Keep each row independently with probability ``p``, the same rows for the same seed.

    The draw hashes each row's values and copy number, so the result depends on
    neither files, partitioning nor row order, and copies of a row are drawn
    separately.
    """
    columns = df.columns
    if key is None:
        df, key = numbered_copies(df)
    return df.where(seeded_uniform(seed, key) < F.lit(p)).select(*columns)


def sample_n(df: DataFrame, n: int, seed: int, key: list[Column] | None = None,
             max_merge_rows: int = MAX_MERGE_ROWS) -> DataFrame:
    """``min(n, N)`` rows drawn without replacement, the same rows for the same seed.

    The draw keeps the ``n`` rows with the smallest seeded uniform numbers.
    When a sorted limit would merge more than ``max_merge_rows`` rows in one
    task, rows are first cut to those whose number lies below a threshold that
    should keep about ``n + 6 sqrt(n)`` of them; a count confirms at least
    ``n`` survive (else the threshold is raised), so the final bounded top-k
    only sees those candidates and the result equals a full sort's.
    """
    columns, merged = df.columns, _merge_rows(df, n)
    if key is None:
        df, key = numbered_copies(df)
    ties = {f"_k{i}": k for i, k in enumerate(key)}
    drawn = df.withColumns({"_u": seeded_uniform(seed, key), **ties})
    candidates = drawn
    total = drawn.count() if merged > max_merge_rows else 0
    if total > _PREFILTER_RATIO * n:
        q = min(1.0, (n + 6 * math.sqrt(n) + 100) / total)
        while q < 1.0:
            trial = drawn.where(F.col("_u") < F.lit(q))
            if trial.count() >= n:
                candidates = trial
                break
            q = min(1.0, q * 2)
    return candidates.orderBy("_u", *ties).limit(n).select(*columns)
