"""Bucket weather, station demand and the model's feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.numbers import safe_ln
from ridecast.functions.timebuckets import bucket_start, period_label, weekday_label
from ridecast.operators.relational import join_prefixed
from ridecast.operators.scaling import apply_minmax, fit_minmax

# Trips at least this long (in log seconds) are outliers: ln(8103) < 9 <= ln(8104).
LOG_DURATION_LIMIT = 9.0

MEAN_COLUMNS = {"temp_f": "temp_mean", "humidity": "humidity_mean", "wind_mph": "wind_mean"}
SCALED_COLUMNS = {"temp_mean": "n_temp", "humidity_mean": "n_humidity", "wind_mean": "n_wind"}

FEATURE_COLUMNS = ["period", "weekday", "n_temp", "n_humidity", "n_wind", "station_id", "demand"]


def bucket_means(readings: DataFrame, hours: int = 2) -> DataFrame:
    """Mean temperature, humidity and wind per two-hour bucket of clean readings."""
    return (readings.withColumn("bucket_start", bucket_start("reading_time", hours))
            .groupBy("bucket_start")
            .agg(*[F.avg(src).alias(dst) for src, dst in MEAN_COLUMNS.items()]))


def condition_features(readings: DataFrame, stats: dict | None = None,
                       hours: int = 2) -> tuple[DataFrame, dict]:
    """Bucket means, each min-max scaled over all buckets (or with given ``stats``).

    Returns the table ``bucket_start, temp_mean, humidity_mean, wind_mean,
    n_temp, n_humidity, n_wind`` and the fitted ``{mean_column: (min, max)}``.
    """
    means = bucket_means(readings, hours)
    stats = stats if stats is not None else fit_minmax(means, list(SCALED_COLUMNS))
    scaled = apply_minmax(means, stats, rename=SCALED_COLUMNS)
    return scaled, stats


def kept_trips(trips: DataFrame, limit: float = LOG_DURATION_LIMIT) -> DataFrame:
    """Trips with a positive duration whose natural log is below ``limit``."""
    return trips.where((F.col("tripduration") > 0) & (safe_ln("tripduration") < limit))


def station_demand(trips: DataFrame, hours: int = 2, limit: float = LOG_DURATION_LIMIT) -> DataFrame:
    """Kept trips per (bucket_start, start_station_id); a null station is its own group.

    Map-side partial aggregation keeps a hot station from overloading one task.
    """
    return (kept_trips(trips, limit)
            .select(bucket_start("starttime", hours).alias("bucket_start"), "start_station_id")
            .groupBy("bucket_start", "start_station_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def join_conditions_demand(conditions: DataFrame, demand: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of scaled bucket weather to station demand, right columns prefixed ``r_``.

    ``extra`` names further columns of the weather side to keep.
    """
    left = conditions.select("bucket_start", "n_temp", "n_humidity", "n_wind", *extra)
    return join_prefixed(left, demand, "bucket_start", "bucket_start", prefix="r_")


def label_features(joined: DataFrame, hours: int = 2, extra: tuple[str, ...] = ()) -> DataFrame:
    """The feature table from a weather-demand join: labels, scaled measures, station, demand.

    ``extra`` names columns of the join kept in front of the feature columns.
    """
    return joined.select(
        *extra,
        period_label("bucket_start", hours).alias("period"),
        weekday_label("bucket_start").alias("weekday"),
        "n_temp", "n_humidity", "n_wind",
        F.col("r_start_station_id").alias("station_id"),
        F.col("r_trips").cast("bigint").alias("demand"),
    )


def demand_features(readings: DataFrame, trips: DataFrame, stats: dict | None = None,
                    hours: int = 2) -> tuple[DataFrame, dict]:
    """The model's feature table (one row per station-bucket with trips and weather)."""
    conditions, stats = condition_features(readings, stats, hours)
    joined = join_conditions_demand(conditions, station_demand(trips, hours))
    return label_features(joined, hours), stats
