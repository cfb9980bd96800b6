"""Trip and station reports: series, previews, samples, deliveries and unknown stations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.functions import numbers as N
from ridecast.functions import timebuckets as T
from ridecast.operators import demand as D
from ridecast.operators import profile as P
from ridecast.operators import windows as Wn
from ridecast.operators.places import nearest_place
from ridecast.operators.relational import broadcast_if_small
from ridecast.plans.trips import STATION_DEMAND_SQL
from ridecast.session import new_work_dir, read_table
from ridecast.sources.files import write_parquet

log = logging.getLogger("ridecast")

SAMPLE_SEED = 42

# Cumulative kept trips per station over its buckets.
RUNNING_STATION_DEMAND_SQL = f"""
WITH d AS ({STATION_DEMAND_SQL})
SELECT start_station_id, bucket_start, trips,
       sum(trips) OVER (PARTITION BY start_station_id ORDER BY bucket_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_trips
FROM d
"""

# Trailing 100-bucket mean of trips per station, full windows only.
DEMAND_MOVING_AVERAGE_SQL = f"""
WITH d AS ({STATION_DEMAND_SQL}),
w AS (SELECT start_station_id, bucket_start,
             row_number() OVER (PARTITION BY start_station_id ORDER BY bucket_start) AS pos,
             avg(trips) OVER (PARTITION BY start_station_id ORDER BY bucket_start
                              ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS moving_avg
      FROM d)
SELECT start_station_id, bucket_start, moving_avg FROM w WHERE pos >= 100
"""

# Earliest 10,000 trips in a fixed order.
FIRST_TRIPS_SQL = r"""
SELECT row_number() OVER (ORDER BY starttime, bikeid, start_station_id NULLS FIRST, tripduration, source_file,
                                   end_station_id NULLS FIRST) AS rank,
       starttime, bikeid, start_station_id, tripduration, source_file, end_station_id
FROM trip_log
ORDER BY starttime, bikeid, start_station_id NULLS FIRST, tripduration, source_file, end_station_id NULLS FIRST
LIMIT 10000
"""

# Trips whose start station is missing or unlisted, per raw id.
UNKNOWN_STATION_TRIPS_SQL = r"""
SELECT start_station_id, count(*) AS trips, min(starttime) AS first_start, max(starttime) AS last_start,
       count(DISTINCT start_station_name) AS names
FROM trip_log
WHERE start_station_id IS NULL
   OR start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY start_station_id
"""

# Rows, late trips, repeats and cross-file copies per monthly extract.
_CONTENT = ("tripduration, starttime, stoptime, start_station_id, start_station_name, start_station_latitude, "
            "start_station_longitude, end_station_id, end_station_name, end_station_latitude, "
            "end_station_longitude, bikeid, usertype, birth_year, gender")
EXTRACT_DELIVERY_REPORT_SQL = f"""
WITH g AS (SELECT {_CONTENT}, source_file, count(*) AS c FROM trip_log GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY {_CONTENT}) AS files FROM g)
SELECT source_file, sum(c) AS rows,
       sum(CASE WHEN strftime(starttime, '%Y-%m') <> regexp_extract(source_file, 'trips-([0-9]{{4}}-[0-9]{{2}})\\.csv', 1)
                THEN c ELSE 0 END) AS late,
       sum(c - 1) AS repeats,
       sum(CASE WHEN files > 1 THEN c ELSE 0 END) AS cross_file
FROM f GROUP BY source_file
"""

# One row per station id: listings, dock range, coordinates and name spellings.
STATION_DIMENSION_SQL = r"""
SELECT station_id, count(*) AS listings, min(docks) AS docks_min, max(docks) AS docks_max,
       bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS has_coordinates,
       count(DISTINCT lower(trim(station_name))) AS names
FROM stations GROUP BY station_id
"""

# Each station's dock count as digit character codes.
DOCK_CHAR_CODES_SQL = r"""
SELECT station_id, docks,
       CASE WHEN docks IS NULL OR docks < 0 OR length(CAST(docks AS VARCHAR)) > 3 THEN NULL
            ELSE list_transform(string_split(lpad(CAST(docks AS VARCHAR), 3, chr(0)), ''),
                                lambda x: CAST(ascii(x) AS INTEGER)) END AS codes
FROM stations
"""

# Distinct (name, docks, status) versions of each listed station.
STATION_CHANGES_SQL = """
SELECT station_id, station_name, docks, status, count(*) AS listings, count(*) OVER (PARTITION BY station_id) AS versions
FROM stations GROUP BY 1, 2, 3, 4
"""

# The station listed closest to each place with trips from a missing or unlisted station.
LOCATE_UNKNOWN_STATIONS_SQL = """
WITH p AS (SELECT start_station_id, start_station_latitude, start_station_longitude, count(*) AS trips FROM trip_log
           WHERE start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) GROUP BY 1, 2, 3),
d AS (SELECT p.*, station_id, 12742000 * asin(sqrt(least(1, pow(sin(radians(latitude - start_station_latitude) / 2), 2)
             + cos(radians(start_station_latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - start_station_longitude) / 2), 2)))) AS far
      FROM p LEFT JOIN (SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s
      ON start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL)
SELECT start_station_id, start_station_latitude, start_station_longitude, trips, station_id AS nearest_station_id,
       CASE WHEN station_id IS NOT NULL THEN CAST(round(far) AS BIGINT) END AS distance_m
FROM d QUALIFY row_number() OVER (PARTITION BY start_station_id, start_station_latitude, start_station_longitude ORDER BY round(far, 6), station_id) = 1
"""


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "trip_log")


def running_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative kept trips per start station over its buckets.

    The window runs over station-bucket counts, so one station's partition
    holds at most one row per two-hour bucket of the span, however many trips
    it starts.
    """
    d = D.station_demand(_trips(spark, data_dir))
    return Wn.running_sum(d, "trips", ["bucket_start"], ["start_station_id"], "cumulative_trips") \
        .select("start_station_id", "bucket_start", "trips", "cumulative_trips")


def demand_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean of trips over each station's last 100 active buckets (full windows only)."""
    d = D.station_demand(_trips(spark, data_dir))
    return Wn.moving_average(d, "trips", ["bucket_start"], ["start_station_id"], 100, "moving_avg") \
        .select("start_station_id", "bucket_start", "moving_avg")


def first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 10,000 trips in a fixed order, with their rank.

    Rows equal in every ordering column are interchangeable; the end station
    breaks such ties so that the ranks are reproducible.
    """
    order = [F.asc("starttime"), F.asc("bikeid"), F.asc_nulls_first("start_station_id"),
             F.asc("tripduration"), F.asc("source_file"), F.asc_nulls_first("end_station_id")]
    cols = ["starttime", "bikeid", "start_station_id", "tripduration", "source_file", "end_station_id"]
    top = Wn.first_n(_trips(spark, data_dir).select(*cols), 10000, order, lead="starttime")
    return top.select("rank", *cols)


def sample_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 seeded random rows of the weather file, every column unchanged."""
    raw = read_table(spark, data_dir, "weather_readings")
    return Wn.sample_n(raw, 10000, SAMPLE_SEED).select(*raw.columns)


def sample_trip_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip kept independently with probability 0.1 (seeded, partitioning-independent)."""
    cols = ["tripduration", "starttime", "stoptime", "start_station_id", "end_station_id", "bikeid",
            "source_file"]
    return Wn.sample_fraction(_trips(spark, data_dir).select(*cols), 0.1, SAMPLE_SEED)


def _known_station_ids(spark, data_dir) -> DataFrame:
    """Distinct listed station ids, broadcast when their counted size allows."""
    return broadcast_if_small(read_table(spark, data_dir, "stations").select("station_id")
                              .where(F.col("station_id").isNotNull()).distinct())


def unknown_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose start station is missing or unlisted, grouped by the raw id.

    An anti join keeps null ids (they match nothing); the station list side
    is deduplicated first and broadcast when its counted size allows.
    """
    trips = _trips(spark, data_dir)
    unknown = trips.join(_known_station_ids(spark, data_dir),
                         trips["start_station_id"] == F.col("station_id"), "left_anti")
    return (unknown.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                 F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start"),
                 F.count_distinct("start_station_name").cast("bigint").alias("names")))


def locate_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest listed station for each place where trips with a missing or unlisted start station began.

    Trips are counted per id and coordinates first, so only distinct places are compared.
    """
    trips = _trips(spark, data_dir)
    unknown = trips.join(_known_station_ids(spark, data_dir), trips["start_station_id"] == F.col("station_id"), "left_anti")
    place = ["start_station_id", "start_station_latitude", "start_station_longitude"]
    points = unknown.groupBy(*place).agg(F.count(F.lit(1)).alias("trips"))
    listed = read_table(spark, data_dir, "stations").select(F.col("station_id").alias("id"), "latitude", "longitude")
    found = nearest_place(points, listed, "start_station_latitude", "start_station_longitude")
    return found.select(*place, "trips", F.col("nearest_id").alias("nearest_station_id"), F.round("distance").cast("bigint").alias("distance_m"))


def extract_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly extract: rows, late trips, exact repeats and trips also in another extract.

    Only a 128-bit fingerprint of a row's content and its file name are shuffled.
    Rows are collapsed to (fingerprint, file) counts with map-side partial
    aggregation, so a group of many identical copies shrinks before any shuffle.
    """
    trips = _trips(spark, data_dir)
    content = [c for c in trips.columns if c != "source_file"]
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in content])  # hashing skips nulls
    file_month = F.regexp_extract("source_file", r"trips-([0-9]{4}-[0-9]{2})\.csv", 1)
    rows = trips.select("source_file", (T.month_text("starttime") != file_month).alias("late"),
                        *[F.xxhash64(F.lit(seed), nulls, *content).alias(f"print_{seed}") for seed in (1, 2)])
    groups = (rows.groupBy("print_1", "print_2", "source_file")
              .agg(F.count(F.lit(1)).alias("c"), F.count_if("late").alias("late")))
    same = Window.partitionBy("print_1", "print_2")
    groups = groups.withColumn("shared", F.min("source_file").over(same) < F.max("source_file").over(same))
    return (groups.groupBy("source_file")
            .agg(F.sum("c").cast("bigint").alias("rows"),
                 F.sum("late").cast("bigint").alias("late"),
                 F.sum(F.col("c") - 1).cast("bigint").alias("repeats"),
                 F.sum(F.when(F.col("shared"), F.col("c")).otherwise(0)).cast("bigint").alias("cross_file")))


def station_table(stations: DataFrame) -> DataFrame:
    """One row per station id: listings, dock range, coordinates present, distinct name spellings."""
    return (stations.groupBy("station_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                 F.min("docks").alias("docks_min"), F.max("docks").alias("docks_max"),
                 F.bool_or(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"),
                 F.count_distinct(F.lower(N.trimmed("station_name"))).cast("bigint").alias("names")))


def station_quality(stations: DataFrame) -> DataFrame:
    """Valid and missing counts per station-list column (text blank counts as missing)."""
    rules = {}
    for c, t in stations.dtypes:
        missing = N.is_blank(c) if t == "string" else F.col(c).isNull()
        rules[c] = (missing, F.lit(False))
    return P.quality_profile(stations, rules)


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station table, one row per id; the table and the list's quality profile are written."""
    stations = read_table(spark, data_dir, "stations")
    root = new_work_dir(spark, "station_dimension")
    write_parquet(station_table(stations), f"{root}/stations")
    write_parquet(station_quality(stations), f"{root}/quality")
    log.info("station dimension written to %s", root)
    return spark.read.parquet(f"{root}/stations")


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed versions of each station (name spelling, docks, status), to track renames and removals."""
    versions = (read_table(spark, data_dir, "stations").groupBy("station_id", "station_name", "docks", "status")
                .agg(F.count(F.lit(1)).alias("listings")))
    return versions.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("station_id")))


def dock_char_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's dock count as the character codes of its digits, left-padded to three."""
    stations = read_table(spark, data_dir, "stations")
    return stations.select("station_id", "docks", N.char_codes("docks", 3).alias("codes"))
