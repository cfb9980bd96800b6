"""Feature-table jobs: the weather-demand join, the flagship feature table and its splits."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions import timebuckets as T
from ridecast.operators import demand as D
from ridecast.operators import weather as W
from ridecast.operators.relational import derive_column, transform_table
from ridecast.operators.scaling import apply_minmax, fit_minmax, stats_frame
from ridecast.session import new_work_dir, read_table, ship_package
from ridecast.sources.files import write_parquet
from ridecast.plans.weather import CLEAN_WEATHER_READINGS_SQL, CONDITION_FEATURES_SQL
from ridecast.plans.trips import STATION_DEMAND_SQL

log = logging.getLogger("ridecast")

# Scaled bucket weather joined to station demand, right columns prefixed.
JOIN_WEATHER_DEMAND_SQL = r"""
WITH c AS (""" + CONDITION_FEATURES_SQL + r"""), d AS (""" + STATION_DEMAND_SQL + r""")
SELECT c.bucket_start, c.n_temp, c.n_humidity, c.n_wind,
       d.bucket_start AS r_bucket_start, d.start_station_id AS r_start_station_id, d.trips AS r_trips
FROM c JOIN d ON c.bucket_start = d.bucket_start
"""

# The feature table: period and weekday labels, scaled measures, station and demand.
DEMAND_FEATURES_SQL = r"""
WITH j AS (""" + JOIN_WEATHER_DEMAND_SQL + r"""),
b AS (SELECT *, hour(bucket_start) AS h FROM j)
SELECT CAST(((h + 11) % 12) + 1 AS VARCHAR) || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END || '-' ||
       CAST((((h + 2) % 24 + 11) % 12) + 1 AS VARCHAR) || CASE WHEN (h + 2) % 24 < 12 THEN 'AM' ELSE 'PM' END
       AS period,
       strftime(bucket_start, '%a') AS weekday,
       n_temp, n_humidity, n_wind, r_start_station_id AS station_id, r_trips AS demand
FROM b
"""

# Baseline: mean station demand per weekday and period.
DEMAND_BY_WEEKDAY_PERIOD_SQL = r"""
WITH f AS (""" + DEMAND_FEATURES_SQL + r""")
SELECT weekday, period, count(*) AS rows, sum(demand) AS total_demand,
       sum(demand) / count(*) AS mean_demand, count(DISTINCT station_id) AS stations
FROM f GROUP BY weekday, period
"""


# Feature tables of a training and a test period (the latest trip month), scaled with training buckets.
TRAIN_TEST_FEATURES_SQL = r"""
WITH c AS (""" + CLEAN_WEATHER_READINGS_SQL + r"""),
tm AS (SELECT max(strftime(starttime, '%Y-%m')) AS m FROM trip_log),
cr AS (SELECT c.*, CASE WHEN strftime(reading_time, '%Y-%m') = tm.m THEN 'test' ELSE 'train' END AS split
       FROM c CROSS JOIN tm),
mb AS (SELECT split, date_trunc('hour', reading_time) - to_hours(CAST(hour(reading_time) % 2 AS BIGINT)) AS bucket_start,
              avg(temp_f) AS temp_mean, avg(humidity) AS humidity_mean, avg(wind_mph) AS wind_mean
       FROM cr GROUP BY 1, 2),
s AS (SELECT min(temp_mean) a1, max(temp_mean) b1, min(humidity_mean) a2, max(humidity_mean) b2,
             min(wind_mean) a3, max(wind_mean) b3 FROM mb WHERE split = 'train'),
kt AS (SELECT CASE WHEN strftime(starttime, '%Y-%m') = tm.m THEN 'test' ELSE 'train' END AS split,
              date_trunc('hour', starttime) - to_hours(CAST(hour(starttime) % 2 AS BIGINT)) AS bucket_start,
              start_station_id
       FROM trip_log CROSS JOIN tm
       WHERE tripduration > 0 AND ln(CASE WHEN tripduration > 0 THEN tripduration END) < 9),
d AS (SELECT split, bucket_start, start_station_id, count(*) AS trips FROM kt GROUP BY 1, 2, 3),
j AS (SELECT mb.split, mb.bucket_start, hour(mb.bucket_start) AS h,
             CASE WHEN b1 > a1 THEN (temp_mean - a1) / (b1 - a1) END AS n_temp,
             CASE WHEN b2 > a2 THEN (humidity_mean - a2) / (b2 - a2) END AS n_humidity,
             CASE WHEN b3 > a3 THEN (wind_mean - a3) / (b3 - a3) END AS n_wind,
             d.start_station_id, d.trips
      FROM mb JOIN d ON mb.split = d.split AND mb.bucket_start = d.bucket_start CROSS JOIN s)
SELECT split,
       CAST(((h + 11) % 12) + 1 AS VARCHAR) || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END || '-' ||
       CAST((((h + 2) % 24 + 11) % 12) + 1 AS VARCHAR) || CASE WHEN (h + 2) % 24 < 12 THEN 'AM' ELSE 'PM' END
       AS period,
       strftime(bucket_start, '%a') AS weekday, n_temp, n_humidity, n_wind,
       start_station_id AS station_id, trips AS demand
FROM j
"""


# Kept trips whose bucket has no valid weather, per start month, against all kept trips of the month.
TRIPS_WITHOUT_WEATHER_SQL = r"""
WITH c AS (""" + CONDITION_FEATURES_SQL + r"""), d AS (""" + STATION_DEMAND_SQL + r"""),
m AS (SELECT strftime(bucket_start, '%Y-%m') AS start_month, count(*) AS station_buckets, sum(trips) AS kept_trips
      FROM d GROUP BY 1),
l AS (SELECT strftime(bucket_start, '%Y-%m') AS start_month, count(*) AS station_buckets, sum(trips) AS trips
      FROM d WHERE bucket_start NOT IN (SELECT bucket_start FROM c) GROUP BY 1)
SELECT m.start_month, coalesce(l.station_buckets, 0) AS lost_station_buckets, coalesce(l.trips, 0) AS lost_trips,
       m.kept_trips, coalesce(l.trips, 0) / m.kept_trips AS lost_share
FROM m LEFT JOIN l USING (start_month)
"""

# Least-squares slope of log demand over each scaled measure, per station.
STATION_WEATHER_RESPONSE_SQL = "WITH f AS (" + DEMAND_FEATURES_SQL + r"""),
m AS (SELECT station_id, ln(demand) AS y, unnest(['n_temp', 'n_humidity', 'n_wind']) AS measure,
             unnest([n_temp, n_humidity, n_wind]) AS x FROM f WHERE station_id IS NOT NULL),
g AS (SELECT station_id, measure, count(x) AS rows, count(DISTINCT x) AS places, regr_slope(y, x) AS slope FROM m GROUP BY 1, 2)
SELECT station_id, measure, rows, CASE WHEN places >= 2 THEN CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END END AS slope
FROM g
"""

MEASURES = list(D.SCALED_COLUMNS.values())


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean weather readings and the raw trip log."""
    readings = W.clean_readings(read_table(spark, data_dir, "weather_readings"))
    trips = read_table(spark, data_dir, "trip_log")
    return readings, trips


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan (no write)."""
    readings, trips = load_inputs(spark, data_dir)
    table, _ = D.demand_features(readings, trips)
    return table


def staged_feature_table(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Build the feature table once, write it below ``root`` and read it back.

    Jobs that use the table several times (fit lists, encode, train) read the
    written copy, so the trips are scanned and aggregated once and a lost
    executor does not send the job back to the raw tables.
    """
    path = f"{root}/features"
    write_parquet(feature_table(spark, data_dir), path)
    return spark.read.parquet(path)


def staged_splits(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame, dict]:
    """Write the training and test feature tables below ``root``; returns both and the scaling statistics."""
    stacked, stats, _ = split_features(*load_inputs(spark, data_dir))
    write_parquet(stacked, f"{root}/features", partition_by=["split"])
    written = spark.read.schema(stacked.schema).parquet(f"{root}/features")
    return *(written.where(F.col("split") == split).drop("split") for split in ("train", "test")), stats


def join_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled bucket weather joined to station demand; every right column carries ``r_``."""
    readings, trips = load_inputs(spark, data_dir)
    conditions, _ = D.condition_features(readings)
    return D.join_conditions_demand(conditions, D.station_demand(trips))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: build the feature table, write it to the shared work area, and read it back.

    The rows written are counted while the write runs and logged; the returned
    DataFrame reads the written table, so later actions do not recompute it.
    """
    table = feature_table(spark, data_dir)
    path = new_work_dir(spark, "demand_features")
    n = write_parquet(table, path)
    log.info("feature table: %d rows written to %s", n, path)
    return spark.read.parquet(path)


def trips_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month: kept station-bucket rows and trips that the feature table loses for lack of weather.

    The feature table joins weather to demand on the bucket, so a bucket with
    no valid hourly report drops all its trips. The demand side is already
    aggregated per station and bucket, and the weather side is one row per
    bucket, so the anti join compares small tables.
    """
    readings, trips = load_inputs(spark, data_dir)
    demand = D.station_demand(trips).withColumn("start_month", T.month_text("bucket_start"))
    buckets = D.bucket_means(readings).select("bucket_start")
    lost = (demand.join(buckets, "bucket_start", "left_anti").groupBy("start_month")
            .agg(F.count(F.lit(1)).alias("lost_station_buckets"), F.sum("trips").alias("lost_trips")))
    kept = demand.groupBy("start_month").agg(F.sum("trips").alias("kept_trips"))
    lost_trips = F.coalesce("lost_trips", F.lit(0)).cast("bigint")
    return (kept.join(lost, "start_month", "left")
            .select("start_month", F.coalesce("lost_station_buckets", F.lit(0)).cast("bigint").alias("lost_station_buckets"),
                    lost_trips.alias("lost_trips"), F.col("kept_trips").cast("bigint").alias("kept_trips"),
                    (lost_trips / F.col("kept_trips")).alias("lost_share")))


def demand_by_weekday_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean station demand for each weekday and two-hour period."""
    f = feature_table(spark, data_dir)
    return (f.groupBy("weekday", "period")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("demand").alias("total_demand"),
                 (F.sum("demand") / F.count(F.lit(1))).alias("mean_demand"),
                 F.count_distinct("station_id").alias("stations")))


def split_features(readings: DataFrame, trips: DataFrame, test_month: str | None = None,
                   hours: int = 2) -> tuple[DataFrame, dict, str]:
    """Feature tables of a training and a test period, stacked with a ``split`` column.

    Trips starting in ``test_month`` (``yyyy-MM``; default the latest month of
    any trip) are the test input, all others the training input. Scaling
    statistics come from training buckets only and are applied to both splits.
    A bucket lies in one calendar month, so its weather and its trips always
    fall in the same split: the trips are aggregated and joined once, and each
    row takes the split of its bucket's month.
    """
    month = T.month_text
    if test_month is None:
        test_month = trips.agg(F.max(month("starttime")).alias("m")).first()["m"]
    means = D.bucket_means(readings, hours)
    in_test = month("bucket_start") == F.lit(test_month)
    stats = fit_minmax(means.where(~F.coalesce(in_test, F.lit(False))), list(D.SCALED_COLUMNS))
    conditions = (apply_minmax(means, stats, rename=D.SCALED_COLUMNS)
                  .withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))))
    joined = D.join_conditions_demand(conditions, D.station_demand(trips, hours), extra=("split",))
    return D.label_features(joined, hours, extra=("split",)), stats, test_month


def train_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test feature tables, scaled with training statistics, each written to its folder.

    The training min and max per measure are stored beside the splits.
    """
    readings, trips = load_inputs(spark, data_dir)
    stacked, stats, test_month = split_features(readings, trips)
    root = new_work_dir(spark, "train_test_features")
    write_parquet(stats_frame(spark, stats), f"{root}/scaling_stats")
    write_parquet(stacked, f"{root}/features", partition_by=["split"])
    log.info("train/test features (test month %s) written to %s", test_month, root)
    out = spark.read.parquet(f"{root}/features")
    return out.select("split", *D.FEATURE_COLUMNS)


def weather_slopes(rows: pd.DataFrame) -> pd.DataFrame:
    """Slope of the least-squares line of ``log_demand`` over each scaled measure of one station's rows."""
    out = []
    for measure in D.SCALED_COLUMNS.values():
        known = rows[[measure, "log_demand"]].dropna().to_numpy(dtype="float64")
        slope = None
        if len(np.unique(known[:, 0])) > 1:
            x, y = (known - known.mean(axis=0)).T
            slope = float(x @ y / (x @ x))
            slope = 0.0 if abs(slope) < 1e-9 else slope
        out.append((rows["station_id"].iloc[0], measure, len(known), slope))
    return pd.DataFrame(out, columns=["station_id", "measure", "rows", "slope"])


def station_weather_response(spark: SparkSession, data_dir: str, expression: Column | str = "ln(demand)", name: str = "log_demand",
                             per_station=weather_slopes,
                             schema: str = "station_id long, measure string, rows long, slope double") -> DataFrame:
    """Add a column by ``expression``, then apply ``per_station`` to all feature rows of each station.

    By default it estimates how demand follows the weather. A station has at
    most one row per two-hour bucket, so its rows fit into a task.
    """
    ship_package(spark)
    rows = derive_column(feature_table(spark, data_dir).where(F.col("station_id").isNotNull()), name, expression)
    return transform_table(rows, per_station, ["station_id"], schema)
