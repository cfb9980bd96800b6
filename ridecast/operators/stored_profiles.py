"""Numeric profiles per source that are stored once and combined later.

A stored profile has counts, extremes and moments, which combine exactly, and a
quantile sketch per column. Sketches merge as well, so quartiles over all sources
need none of the old rows.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 1000  # keeps the rank of a quantile within about 0.3% of the rows
PROFILE_SCHEMA = ("column_name string, source_file string, profiled_at bigint, n bigint, min double, max double, mean double, "
                  "squares double, sketch binary")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def source_profiles(rows: DataFrame, columns: list[str], source: str = "source_file") -> DataFrame:
    """A profile per value of ``source`` and numeric column, in one pass; ``squares`` is the sum of squared deviations."""
    def profile(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(F.lit(name).alias("column_name"), F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
                        F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
                        F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))

    found = rows.groupBy(F.col(source).alias("source_file")).agg(F.array(*map(profile, columns)).alias("found"))
    return found.select("source_file", F.lit(time.time_ns()).alias("profiled_at"), F.inline("found")).select(*PROFILE_SCHEMA.replace(",", "").split()[::2])


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The stored profiles, of a source that was profiled again only the last one."""
    spark.createDataFrame([], PROFILE_SCHEMA).write.mode("append").parquet(store)  # makes the folder
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(store)
    last = stored.groupBy(F.col("source_file").alias("of")).agg(F.max("profiled_at").alias("last"))
    return stored.join(last, F.col("source_file").eqNullSafe(F.col("of")) & (F.col("profiled_at") == F.col("last"))).drop("of", "last")


def add_profiles(rows: DataFrame, store: str, columns: list[str]) -> None:
    """Profile the sources in ``rows`` and add them to the ``store``."""
    source_profiles(rows, columns).write.mode("append").parquet(store)


def combined_profiles(profiles: DataFrame) -> DataFrame:
    """Each source's profile, and one per column over all sources, whose ``source_file`` is null.

    Moments are combined around the common mean, so large values lose no precision. Without
    values ``n`` is 0 and the rest null.
    """
    total = F.sum("n")
    mean = F.try_divide(F.sum(F.col("mean") * F.col("n")), total)
    means = profiles.groupBy("column_name").agg(mean.alias("whole_mean"))
    distance = F.col("mean") - F.col("whole_mean")
    whole = profiles.join(F.broadcast(means), "column_name").groupBy("column_name").agg(
        total.alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.first("whole_mean").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * distance * distance).alias("squares"), F.kll_merge_agg_double("sketch").alias("sketch"))
    both = profiles.drop("profiled_at").unionByName(whole.withColumn("source_file", F.lit(None).cast("string")))
    quartile = {name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share))).alias(name) for name, share in QUARTILES.items()}
    return both.select("column_name", "source_file", "n", "min", quartile["q1"], quartile["median"], quartile["q3"], "max", "mean",
                       F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("stddev"))
