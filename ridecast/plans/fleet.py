"""Jobs about real trips and where the bikes go: deduplication, station flow and relocations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.functions.timebuckets import bucket_start
from ridecast.operators.demand import kept_trips
from ridecast.session import read_table

# Trips that a task sorts by bike at once.
TRIPS_PER_TASK = 250_000

# One row per trip with its earliest extract and the number of its deliveries.
DEDUPLICATE_TRIPS_SQL = """
SELECT * EXCLUDE (source_file), min(source_file) AS source_file, count(*) AS deliveries
FROM trip_log GROUP BY ALL
"""

# Departures and arrivals of kept trips per two-hour bucket and station.
STATION_NET_FLOW_SQL = """
WITH k AS (SELECT * FROM trip_log WHERE tripduration > 0 AND ln(CASE WHEN tripduration > 0 THEN tripduration END) < 9),
e AS (SELECT starttime AS moment, start_station_id AS station_id, 1 AS departures, 0 AS arrivals FROM k
      UNION ALL SELECT stoptime, end_station_id, 0, 1 FROM k)
SELECT date_trunc('hour', moment) - to_hours(CAST(hour(moment) % 2 AS BIGINT)) AS bucket_start, station_id,
       sum(departures) AS departures, sum(arrivals) AS arrivals, sum(arrivals) - sum(departures) AS net_change
FROM e GROUP BY 1, 2
"""

# Trips that start at another station than the one where the same bike's last trip ended.
BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id FROM trip_log),
p AS (SELECT bikeid, start_station_id, starttime, lag(end_station_id) OVER w AS came_to, lag(stoptime) OVER w AS came_at
      FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST,
                          start_station_id NULLS FIRST, end_station_id NULLS FIRST))
SELECT bikeid, came_to AS from_station_id, start_station_id AS to_station_id, came_at AS left_at, starttime AS found_at
FROM p WHERE came_to <> start_station_id
"""


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real trip, with the earliest extract that delivered it and its number of ``deliveries``.

    Rows that differ only in their extract are one trip. Copies are counted
    before the shuffle, so a trip delivered very often does not load one task.
    """
    trips = read_table(spark, data_dir, "trip_log")
    return (trips.groupBy(*[c for c in trips.columns if c != "source_file"])
            .agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("deliveries")))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that leave and reach each station per two-hour bucket, to see where they run out or pile up.

    Each kept trip gives a departure and an arrival in one pass over the trips.
    """
    def event(time: str, station: str, departures: int):
        return F.struct(bucket_start(time).alias("bucket_start"), F.col(station).alias("station_id"),
                        F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"))

    trips = kept_trips(read_table(spark, data_dir, "trip_log"))
    events = trips.select(F.inline(F.array(event("starttime", "start_station_id", 1), event("stoptime", "end_station_id", 0))))
    return (events.groupBy("bucket_start", "station_id")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
            .withColumn("net_change", F.col("arrivals") - F.col("departures")))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes found at another station than the one where their last trip ended, so moved in between.

    The trips are dealt by bike once; removing repeats and looking back one
    trip both use that partitioning. It has a part for every so many trips, so
    that what a task holds in memory doesn't grow with the table.
    """
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    trips = read_table(spark, data_dir, "trip_log").select("bikeid", *order)
    trips = trips.repartition(math.ceil((trips.count() + 1) / TRIPS_PER_TASK), "bikeid").distinct()
    by_bike = Window.partitionBy("bikeid").orderBy(*order)
    last = trips.select("bikeid", F.lag("end_station_id").over(by_bike).alias("from_station_id"),
                        F.col("start_station_id").alias("to_station_id"),
                        F.lag("stoptime").over(by_bike).alias("left_at"), F.col("starttime").alias("found_at"))
    return last.where(F.col("from_station_id") != F.col("to_station_id"))
