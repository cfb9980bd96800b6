"""The feature table from raw rows, on a small invented example worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.operators import demand as D
from ridecast.operators import weather as W

WEATHER_SCHEMA = ("date string, reporttpye string, hourlydrybulbtempf string, "
                  "hourlyrelativehumidity string, hourlywindspeed string")
TRIP_SCHEMA = "tripduration double, starttime timestamp_ntz, start_station_id bigint"

WEATHER = [
    ("1/1/2017 0:54", "FM-15", "30", "80", "14"),     # averaged with the next row
    ("1/1/2017 1:54", "FM-15", "34", "60", "16"),     # same bucket
    ("1/1/2017 1:10", "FM-16", "99", "99", "99"),     # wrong report type
    ("1/1/2017 2:00", "FM-15", "40", "50", "2"),      # boundary opens a new bucket
    ("1/1/2017 3:54", "FM-15", "41s", "10", "30"),    # one error cell drops the row
    ("1/1/2017 23:54", "FM-15", "24", "90", "20"),    # label wraps to 12AM
    ("1/2/2017 12:54", "FM-15", "56", "40", "0"),     # no trips but still sets the scale
]


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


TRIPS = [
    (350.0, ts("2017-01-01 00:06:58"), 67),     # kept
    (8103.0, ts("2017-01-01 01:59:59"), 67),    # longest kept duration
    (8104.0, ts("2017-01-01 01:00:00"), 67),    # outlier
    (0.0, ts("2017-01-01 01:00:00"), 36),       # log is undefined
    (600.0, ts("2017-01-01 02:00:00"), 36),     # boundary
    (600.0, ts("2017-01-01 05:00:00"), 67),     # no weather, so the join drops it
    (600.0, ts("2017-01-01 23:59:59"), 67),     # stays on Sunday
]


def build(spark, weather=WEATHER, trips=TRIPS):
    readings = W.clean_readings(spark.createDataFrame(weather, WEATHER_SCHEMA))
    table, stats = D.demand_features(readings, spark.createDataFrame(trips, TRIP_SCHEMA))
    return table, stats


def rows(df):
    """Rows with doubles rounded, sorted with nulls first."""
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_worked_example(spark):
    table, stats = build(spark)
    assert table.columns == D.FEATURE_COLUMNS
    assert rows(table) == sorted([
        ("12AM-2AM", "Sun", 0.25, 0.6, 0.75, 67, 2),
        ("2AM-4AM", "Sun", 0.5, 0.2, 0.1, 36, 1),
        ("10PM-12AM", "Sun", 0.0, 1.0, 1.0, 67, 1),
    ])
    assert stats["temp_mean"] == (24.0, 56.0)


def test_empty_inputs_give_an_empty_table(spark):
    table, _ = build(spark, [], [])
    assert table.count() == 0


def test_constant_measure_scales_to_null(spark):
    weather = [("1/1/2017 0:54", "FM-15", "30", "80", "5"), ("1/1/2017 2:54", "FM-15", "40", "60", "5")]
    trips = [(100.0, ts("2017-01-01 00:10:00"), 1), (100.0, ts("2017-01-01 02:10:00"), 1)]
    table, _ = build(spark, weather, trips)
    got = rows(table.select("n_temp", "n_wind"))
    assert got == [(0.0, None), (1.0, None)]


def test_blank_measure_drops_the_reading(spark):
    weather = [("1/1/2017 0:54", "FM-15", "", "80", "5"), ("1/1/2017 2:54", "FM-15", "40", "60", "5")]
    readings = W.clean_readings(spark.createDataFrame(weather, WEATHER_SCHEMA))
    assert readings.count() == 1


def test_counts_of_ten_or_more_and_null_station(spark):
    weather = [("1/1/2017 0:54", "FM-15", "30", "80", "5"), ("1/1/2017 2:54", "FM-15", "40", "60", "7")]
    trips = [(100.0, ts("2017-01-01 00:10:00"), 5)] * 12 + [(100.0, ts("2017-01-01 00:20:00"), None)] * 2
    table, _ = build(spark, weather, trips)
    got = {r["station_id"]: r["demand"] for r in table.collect()}
    assert got == {5: 12, None: 2}


def test_demand_counts_sum_to_kept_trips(spark, small_dir):
    from ridecast.session import read_table

    trips = read_table(spark, small_dir, "trip_log")
    demand = D.station_demand(trips)
    kept = D.kept_trips(trips).count()
    assert demand.agg(F.sum("trips")).first()[0] == kept


@pytest.mark.parametrize("partitions", [1, 7])
def test_feature_table_does_not_depend_on_partitioning(spark, small_dir, partitions):
    from ridecast.session import read_table

    readings = W.clean_readings(read_table(spark, small_dir, "weather_readings").repartition(partitions))
    trips = read_table(spark, small_dir, "trip_log").repartition(partitions)
    table, _ = D.demand_features(readings, trips)
    base, _ = D.demand_features(W.clean_readings(read_table(spark, small_dir, "weather_readings")),
                                read_table(spark, small_dir, "trip_log"))
    assert rows(table) == rows(base)
    scaled = table.agg(*[F.min(c).alias(c + "_lo") for c in ("n_temp", "n_humidity", "n_wind")],
                       *[F.max(c).alias(c + "_hi") for c in ("n_temp", "n_humidity", "n_wind")]).first()
    assert all(0.0 <= v <= 1.0 for v in scaled)


def test_worked_example_from_raw_csv(spark, scratch):
    import os

    from ridecast.operators.relational import rename_columns, set_types
    from ridecast.sources.files import read_delimited

    weather_csv = "DATE,REPORTTPYE,HOURLYDRYBULBTEMPF,HOURLYRelativeHumidity,HOURLYWindSpeed\n" + "".join(
        ",".join(r) + "\n" for r in WEATHER)
    trips_csv = "tripduration,starttime,start station id\n" + "".join(
        f"{int(d)},{t:%Y-%m-%d %H:%M:%S},{s}\n" for d, t, s in TRIPS)
    os.makedirs(os.path.join(scratch, "weather"))
    os.makedirs(os.path.join(scratch, "trips"))
    with open(os.path.join(scratch, "weather", "weather.csv"), "w") as fh:
        fh.write(weather_csv)
    with open(os.path.join(scratch, "trips", "trips.csv"), "w") as fh:
        fh.write(trips_csv)

    raw_weather = read_delimited(spark, os.path.join(scratch, "weather"))
    weather = raw_weather.select(*[F.col(c).alias(c.lower()) for c in raw_weather.columns])
    raw_trips = rename_columns(read_delimited(spark, os.path.join(scratch, "trips")),
                               {"start station id": "start_station_id"})
    trips = set_types(raw_trips, {"tripduration": "number", "starttime": "datetime", "start_station_id": "number"},
                      {"starttime": ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:s"]})
    trips = (trips.withColumn("start_station_id", F.col("start_station_id").cast("bigint"))
             .withColumn("starttime", F.col("starttime").cast("timestamp_ntz")))
    table, _ = D.demand_features(W.clean_readings(weather), trips)
    assert rows(table) == sorted([
        ("12AM-2AM", "Sun", 0.25, 0.6, 0.75, 67, 2),
        ("2AM-4AM", "Sun", 0.5, 0.2, 0.1, 36, 1),
        ("10PM-12AM", "Sun", 0.0, 1.0, 1.0, 67, 1),
    ])
