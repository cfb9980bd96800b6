"""Forecasting as it happens: features from the weather known at the time, and the errors of served predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.functions import timebuckets as T
from ridecast.operators import demand as D
from ridecast.operators import mlp
from ridecast.operators import weather as W
from ridecast.plans.scoring import score_requests
from ridecast.plans.trips import STATION_DEMAND_SQL
from ridecast.session import read_table

# Per bucket the newest reading among the valid last versions of all reports delivered until then.
FORECAST_FEATURES_SQL = r"""
WITH demand AS (""" + STATION_DEMAND_SQL + r"""),
d AS (SELECT *, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(date, '%m/%d/%Y %H:%M') END AS reading_time,
             CASE WHEN regexp_full_match(trim(hourlydrybulbtempf), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(hourlydrybulbtempf) AS DOUBLE) END AS temp_f,
             CASE WHEN regexp_full_match(trim(hourlyrelativehumidity), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(hourlyrelativehumidity) AS DOUBLE) END AS humidity,
             CASE WHEN regexp_full_match(trim(hourlywindspeed), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(hourlywindspeed) AS DOUBLE) END AS wind_mph
      FROM weather_deliveries),
v AS (SELECT b.bucket_start, d.* FROM (SELECT DISTINCT bucket_start FROM demand) b JOIN d ON delivered_at <= bucket_start
      QUALIFY row_number() OVER (PARTITION BY bucket_start, station, date, reporttpye ORDER BY delivery_seq DESC) = 1),
w AS (SELECT * FROM v WHERE reporttpye = 'FM-15' AND reading_time <= bucket_start AND temp_f + humidity + wind_mph IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY bucket_start ORDER BY reading_time DESC, delivery_seq DESC) = 1)
SELECT bucket_start, start_station_id AS station_id,
       strftime(bucket_start, '%-I%p') || '-' || strftime(bucket_start + INTERVAL 2 HOUR, '%-I%p') AS period, strftime(bucket_start, '%a') AS weekday,
       reading_time, temp_f, humidity, wind_mph, trips AS demand
FROM demand LEFT JOIN w USING (bucket_start)
"""


def _next_bucket(time: Column, hours: int = 2) -> Column:
    """The first bucket that starts at or after ``time``."""
    start = T.bucket_start(time, hours)
    return F.when(start < time, F.timestamp_add("HOUR", F.lit(hours), start)).otherwise(start)


def known_weather(deliveries: DataFrame, buckets: DataFrame) -> DataFrame:
    """The newest valid reading that was known when each bucket began: ``bucket_start, reading_time, temp_f, humidity, wind_mph``.

    A version of a report is known from its delivery until a later version of it comes in. One that
    is never replaced counts for every bucket from then on, so a running maximum over the buckets,
    twelve a day, finds the newest. The others, replaced after hours or days, are listed for the
    buckets in between.
    """
    later = Window.partitionBy("station", "date", "reporttpye").orderBy("delivery_seq").rowsBetween(1, Window.unboundedFollowing)
    measures = {name: N.to_number(raw) for raw, name in W.MEASURES.items()}
    versions = (deliveries.withColumn("until", F.min("delivered_at").over(later))
                .withColumns({"reading_time": T.parse_reading_time("date"), **measures}))
    usable = W.hourly_reports(versions).dropna(subset=["reading_time", *measures]).select(
        _next_bucket(F.greatest("delivered_at", "reading_time")).alias("first"), "until",
        F.struct("reading_time", "delivery_seq", *measures).alias("reading"))

    lasting = usable.where("until IS NULL").select(F.col("first").alias("bucket_start"), "reading")
    steps = lasting.unionByName(buckets.select("bucket_start").distinct(), allowMissingColumns=True).groupBy("bucket_start").agg(F.max("reading").alias("reading"))
    so_far = steps.select("bucket_start", F.max("reading").over(Window.orderBy("bucket_start")).alias("reading"))

    last = F.timestamp_add("HOUR", F.lit(-2), _next_bucket(F.col("until")))
    replaced = usable.withColumn("last", last).where("first <= last").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 2 HOURS"))).alias("bucket_start"), "reading")
    best = so_far.unionByName(replaced).groupBy("bucket_start").agg(F.max("reading").alias("reading"))
    return best.select("bucket_start", "reading.reading_time", *(f"reading.{name}" for name in measures))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per bucket and station, with only the weather that was known when the bucket began.

    A model trained on these rows learns from what a forecast can use. Later deliveries never
    change a row, and no row is lost: without a usable report its weather is null.
    """
    demand = D.station_demand(read_table(spark, data_dir, "trip_log"))
    weather = known_weather(read_table(spark, data_dir, "weather_deliveries"), demand)
    return demand.join(weather, "bucket_start", "left").select(
        "bucket_start", F.col("start_station_id").alias("station_id"), T.period_label("bucket_start").alias("period"), T.weekday_label("bucket_start").alias("weekday"),
        "reading_time", *W.MEASURES.values(), F.col("trips").alias("demand"))


def asked_bucket(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Add ``bucket_start``: the first bucket at or after ``sent_at`` with the request's ``day`` and ``time_bucket``.

    Requests that name no such bucket are dropped. The 84 buckets of one week give the hour at
    which each pair of labels comes round.
    """
    monday = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    start = F.timestamp_add("HOUR", (F.col("id") * 2).cast("int"), monday)
    week = spark.range(84).select(T.weekday_label(start).alias("day"), T.period_label(start).alias("time_bucket"), start.alias("example"))
    weeks = F.ceil(F.timestamp_diff("MICROSECOND", F.col("example"), F.col("sent_at")) / F.lit(7 * 86_400 * 1_000_000))
    return requests.join(F.broadcast(week), ["day", "time_bucket"]).withColumn(
        "bucket_start", F.timestamp_add("DAY", (weeks * 7).cast("int"), F.col("example"))).drop("example")


def served_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions given to scoring requests against the demand that followed, per day of the forecast.

    A request asks for the next bucket with its weekday and period; one without trips at the
    station has a demand of 0. Retries count once. Requests for a bucket after the last trip are
    left out, as its demand isn't known yet.
    """
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id", "sent_at", "body"])
    scored = score_requests(spark, requests, read_table(spark, data_dir, "category_lists"), mlp.load_network(read_table(spark, data_dir, "model_weights")))
    trips = read_table(spark, data_dir, "trip_log")
    last_start = trips.agg(F.max("starttime")).first()[0]
    asked = (asked_bucket(spark, scored.where("error IS NULL")).where(F.col("bucket_start") <= F.lit(last_start).cast("timestamp_ntz"))
             .select("bucket_start", "raw_prediction", F.col("station_id").try_cast("double").alias("station")))
    demand = D.station_demand(trips).select("bucket_start", F.col("start_station_id").cast("double").alias("station"), "trips")
    found = asked.join(demand, ["bucket_start", "station"], "left").withColumn("demand", F.coalesce("trips", F.lit(0)))
    error = F.col("raw_prediction") - F.col("demand")
    return found.groupBy(F.to_date("bucket_start").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("raw_prediction").alias("mean_prediction"), F.avg("demand").alias("mean_demand"),
        F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"))
