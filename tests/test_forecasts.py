"""Features from known weather, errors of served predictions, and the nearest stations."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from ridecast.functions import timebuckets as T
from ridecast.operators.demand import station_demand
from ridecast.operators.places import nearest_place
from ridecast.plans import forecasts, reports, scoring
from ridecast.session import read_table
from ridecast.testing import compare_with_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    for job, sql in ((forecasts.forecast_features, forecasts.FORECAST_FEATURES_SQL), (reports.locate_unknown_stations, reports.LOCATE_UNKNOWN_STATIONS_SQL)):
        same, message = compare_with_sql(job(spark, data), sql, data)
        assert same, message


def test_replaced_and_late_versions_of_a_report(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    feed = [  # made up: report of 01:54, corrected at 05:10 and found invalid at 09:00; report of 03:54, which came in at 12:30
        (1, at(1, 2), "1/1/2024 1:54", "10"), (2, at(1, 5, 10), "1/1/2024 1:54", "20"), (4, at(1, 9), "1/1/2024 1:54", "M"), (5, at(1, 12, 30), "1/1/2024 3:54", "30")]
    rows = [(seq, when, "s", date, "FM-15", temp, "50", "5") for seq, when, date, temp in feed]
    deliveries = spark.createDataFrame(rows, "delivery_seq long, delivered_at timestamp_ntz, station string, date string, reporttpye string, "
                                             "hourlydrybulbtempf string, hourlyrelativehumidity string, hourlywindspeed string")
    buckets = spark.createDataFrame([(at(1, hour),) for hour in range(0, 24, 2)], "bucket_start timestamp_ntz")
    known = {row.bucket_start.hour: row.temp_f for row in forecasts.known_weather(deliveries, buckets).collect() if row.bucket_start.day == 1}
    assert known == {0: None, 2: 10.0, 4: 10.0, 6: 20.0, 8: 20.0, 10: None, 12: None, 14: 30.0, 16: 30.0, 18: 30.0, 20: 30.0, 22: 30.0}


def test_served_predictions_meet_the_demand_that_followed(spark, small_dir):
    labels = {row.id: (row.day, row.period) for row in spark.range(84).selectExpr("id", "timestampadd(HOUR, CAST(id AS INT) * 2, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS t")
              .select("id", T.weekday_label("t").alias("day"), T.period_label("t").alias("period")).collect()}
    hour_of = {pair: 2 * k for k, pair in labels.items()}
    demand = {(row.bucket_start, row.start_station_id): row.trips for row in station_demand(read_table(spark, small_dir, "trip_log")).collect()}
    last = read_table(spark, small_dir, "trip_log").agg({"starttime": "max"}).first()[0]
    requests = read_table(spark, small_dir, "score_requests")
    scored = scoring.score_requests(spark, requests, read_table(spark, small_dir, "category_lists"), scoring._network(spark, small_dir))
    days, seen = defaultdict(list), set()
    for row in scored.where("error IS NULL").collect():
        if (row.request_id, row.sent_at, row.body) in seen or (row.day, row.time_bucket) not in hour_of:
            continue
        seen.add((row.request_id, row.sent_at, row.body))
        start = row.sent_at.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=row.sent_at.weekday()) + dt.timedelta(hours=hour_of[row.day, row.time_bucket])
        start += dt.timedelta(days=7 * (start < row.sent_at))
        if start <= last:
            days[start.date()].append((row.raw_prediction, demand.get((start, float(row.station_id)), 0)))
    found = {row.forecast_date: row for row in forecasts.served_forecast_error(spark, small_dir).collect()}
    assert set(found) == set(days) and days
    for date, pairs in days.items():
        predicted, actual = np.array(pairs, float).T
        want = (len(pairs), predicted.mean(), actual.mean(), np.mean((predicted - actual) ** 2), np.mean(np.abs(predicted - actual)))
        assert tuple(found[date])[1:] == pytest.approx(want)


def test_nearest_places_in_several_blocks(spark):
    places = [(7, 10.0, 10.0), (3, 10.0, 10.0), (5, 50.0, 179.9), (9, None, 1.0), (2, -10.0, 0.0), (5, 10.0, 10.5)]
    points = [(1, 10.0, 10.0), (2, 50.0, -179.9), (3, None, 0.0), (4, -11.0, 0.0)]
    for block in (1, 2, 100):
        found = nearest_place(spark.createDataFrame(points, "k int, lat double, lon double"), spark.createDataFrame(places, "id long, latitude double, longitude double"), "lat", "lon", block)
        assert {row.k: (row.nearest_id, row.distance and round(row.distance)) for row in found.collect()} == {1: (3, 0.0), 2: (5, 14295), 3: (None, None), 4: (2, 111195)}
    assert nearest_place(spark.createDataFrame(points, "k int, lat double, lon double"), spark.createDataFrame([], "id long, latitude double, longitude double"),
                         "lat", "lon").where("nearest_id IS NULL").count() == 4
