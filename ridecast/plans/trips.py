"""Trip jobs: durations, bucket keys, station demand and monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.functions import timebuckets as T
from ridecast.operators import demand as D
from ridecast.session import read_table

# Kept trips per bucket and start station (null station its own group).
STATION_DEMAND_SQL = r"""
SELECT date_trunc('hour', starttime) - to_hours(CAST(hour(starttime) % 2 AS BIGINT)) AS bucket_start,
       start_station_id, count(*) AS trips
FROM trip_log
WHERE tripduration > 0 AND ln(CASE WHEN tripduration > 0 THEN tripduration END) < 9
GROUP BY 1, 2
"""

# Natural log of each duration; zero and negative give null.
LOG_TRIP_DURATIONS_SQL = r"""
SELECT tripduration, CASE WHEN tripduration > 0 THEN ln(tripduration) END AS log_duration
FROM trip_log
"""

# Minutes rounded up and rounded half to even.
DURATION_MINUTES_ROUNDED_SQL = r"""
SELECT tripduration, CAST(ceil(tripduration / 60) AS BIGINT) AS minutes_ceil,
       CAST(round_even(tripduration / 60, 0) AS BIGINT) AS minutes_even
FROM trip_log
"""

# Date-period key of each trip's start.
TRIP_BUCKET_KEYS_SQL = r"""
WITH b AS (SELECT starttime, hour(starttime) - hour(starttime) % 2 AS h FROM trip_log)
SELECT starttime,
       strftime(starttime, '%b %d, %Y') || ' ' ||
       CAST(((h + 11) % 12) + 1 AS VARCHAR) || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END || '-' ||
       CAST((((h + 2) % 24 + 11) % 12) + 1 AS VARCHAR) || CASE WHEN (h + 2) % 24 < 12 THEN 'AM' ELSE 'PM' END
       AS bucket_key
FROM b
"""

# The period label read back from each distinct date-period key: its last token.
PERIOD_FROM_BUCKET_KEY_SQL = r"""
WITH k AS (SELECT DISTINCT bucket_key FROM (""" + TRIP_BUCKET_KEYS_SQL + r"""))
SELECT bucket_key, regexp_extract_all(bucket_key, '[A-Za-z0-9.\-]+')[-1] AS period FROM k
"""

# The weekday of the date written at the start of each distinct date-period key.
WEEKDAY_FROM_BUCKET_KEY_SQL = r"""
WITH k AS (SELECT DISTINCT bucket_key FROM (""" + TRIP_BUCKET_KEYS_SQL + r"""))
SELECT bucket_key,
       strftime(try_strptime(regexp_extract(bucket_key, '^([A-Za-z]{3} \d{1,2}, \d{4})', 1), '%b %d, %Y'), '%a')
       AS weekday
FROM k
"""

# Kept trips per start month and station, with the station's share of the month.
MONTHLY_STATION_TRIPS_SQL = r"""
WITH k AS (SELECT strftime(starttime, '%Y-%m') AS start_month, start_station_id FROM trip_log
           WHERE tripduration > 0 AND ln(CASE WHEN tripduration > 0 THEN tripduration END) < 9),
g AS (SELECT start_month, start_station_id, count(*) AS trips FROM k GROUP BY 1, 2)
SELECT start_month, start_station_id, trips,
       trips / sum(trips) OVER (PARTITION BY start_month) AS share
FROM g
"""


def log_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of every trip duration; undefined logs become null instead of failing."""
    trips = read_table(spark, data_dir, "trip_log")
    return trips.select("tripduration", N.safe_ln("tripduration").alias("log_duration"))


def duration_minutes_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes, rounded up (as served) and half to even (as reported offline)."""
    trips = read_table(spark, data_dir, "trip_log")
    minutes = F.col("tripduration") / 60
    return trips.select("tripduration", N.ceil_long(minutes).alias("minutes_ceil"),
                        N.round_half_even(minutes).alias("minutes_even"))


def trip_bucket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-period key of each trip's start time."""
    trips = read_table(spark, data_dir, "trip_log")
    return trips.select("starttime", T.bucket_key("starttime").alias("bucket_key"))


def _distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_bucket_keys(spark, data_dir).select("bucket_key").distinct()


def period_from_bucket_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period label read back from each distinct date-period key."""
    return _distinct_keys(spark, data_dir).select("bucket_key", T.last_token("bucket_key").alias("period"))


def weekday_from_bucket_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday of the date written in each distinct date-period key."""
    return _distinct_keys(spark, data_dir).select("bucket_key", T.weekday_from_key("bucket_key").alias("weekday"))


def station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per two-hour bucket and start station, without duration outliers."""
    return D.station_demand(read_table(spark, data_dir, "trip_log"))


def monthly_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips per start month and station, and the station's share of the month's trips.

    The monthly totals are a second small aggregate joined back on the month
    (months number at most a few hundred), rather than an unpartitioned window.
    """
    kept = D.kept_trips(read_table(spark, data_dir, "trip_log"))
    per_station = (kept.select(T.month_text("starttime").alias("start_month"), "start_station_id")
                   .groupBy("start_month", "start_station_id").agg(F.count(F.lit(1)).alias("trips")))
    per_month = per_station.groupBy("start_month").agg(F.sum("trips").alias("month_trips"))
    return (per_station.join(per_month, "start_month")
            .select("start_month", "start_station_id", "trips",
                    (F.col("trips") / F.col("month_trips")).alias("share")))
