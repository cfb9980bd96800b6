"""Scoring jobs: supplied lists, vector encoding, the stored model and JSON requests."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import encoding as E
from ridecast.operators import mlp
from ridecast.operators import requests as R
from ridecast.operators.profile import regression_metrics
from ridecast.plans.features import DEMAND_FEATURES_SQL, feature_table
from ridecast.session import new_work_dir, read_table
from ridecast.sources import models
from ridecast.sources.files import write_parquet

log = logging.getLogger("ridecast")

# Each distinct start station's first matching list slot, matches and trips.
INDEX_WITH_SUPPLIED_LISTS_SQL = r"""
WITH l AS (SELECT DISTINCT feature, position, value FROM category_lists WHERE feature = 'station_id'),
r AS (SELECT position AS slot, TRY_CAST(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                     THEN trim(value) END AS DOUBLE) AS num FROM l),
t AS (SELECT start_station_id, count(*) AS trips FROM trip_log GROUP BY start_station_id)
SELECT t.start_station_id,
       CAST((SELECT min(slot) FROM r WHERE r.num = t.start_station_id) AS INTEGER) AS slot,
       (SELECT count(*) FROM r WHERE r.num = t.start_station_id) AS matches,
       t.trips
FROM t
"""

# Per feature: entries, distinct values, repeats, unusable values, absent stations and gaps.
VALIDATE_SUPPLIED_LISTS_SQL = r"""
WITH l AS (SELECT DISTINCT feature, position, value FROM category_lists),
num AS (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                THEN trim(value) END AS DOUBLE) AS n FROM l),
f AS (SELECT feature, count(*) AS entries, count(DISTINCT value) AS "distinct",
             count(*) - count(DISTINCT value) AS repeated,
             CASE WHEN feature = 'station_id' THEN count(*) FILTER (WHERE n IS NULL) ELSE 0 END AS unusable,
             NOT (min(position) = 0 AND max(position) = count(*) - 1 AND count(DISTINCT position) = count(*)) AS gaps
      FROM num GROUP BY feature),
a AS (SELECT count(DISTINCT station_id) AS absent FROM stations
      WHERE station_id IS NOT NULL
        AND station_id NOT IN (SELECT n FROM num WHERE feature = 'station_id' AND n IS NOT NULL))
SELECT f.feature, entries, "distinct", repeated, unusable,
       CASE WHEN f.feature = 'station_id' THEN a.absent ELSE 0 END AS absent, gaps
FROM f, a
"""

# Request fields and error codes (malformed, missing_field, bad_measure).
# Parsed request fields with their error codes, the common start of the request statements.
_PARSED_REQUESTS_SQL = r"""
WITH j0 AS (SELECT request_id, sent_at, received_at, body, coalesce(json_valid(body), false) AS ok
            FROM score_requests),
j1 AS (SELECT request_id, sent_at, received_at, CASE WHEN ok THEN body ELSE '0' END AS body, ok FROM j0),
j AS (SELECT request_id, sent_at, received_at,
             CASE WHEN ok AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END AS body,
             ok AND json_type(body) = 'OBJECT' AS obj FROM j1),
k AS (SELECT *, json_keys(body) AS keys FROM j),
v AS (SELECT request_id, sent_at, received_at, obj,
        obj AND NOT (list_contains(keys, 'time_bucket') AND list_contains(keys, 'day') AND list_contains(keys, 'station_id')
                     AND list_contains(keys, 'dry_bulb_temp') AND list_contains(keys, 'relative_humidity')
                     AND list_contains(keys, 'hourly_wind_speed')) AS missing,
        CASE WHEN obj THEN body ->> '$.time_bucket' END AS time_bucket,
        CASE WHEN obj THEN body ->> '$.day' END AS day,
        CASE WHEN obj THEN body ->> '$.station_id' END AS station_id,
        CASE WHEN obj THEN body ->> '$.dry_bulb_temp' END AS t,
        CASE WHEN obj THEN body ->> '$.relative_humidity' END AS h,
        CASE WHEN obj THEN body ->> '$.hourly_wind_speed' END AS w
      FROM k),
n AS (SELECT *,
        TRY_CAST(CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(t) END AS DOUBLE) AS tn,
        TRY_CAST(CASE WHEN regexp_full_match(trim(h), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(h) END AS DOUBLE) AS hn,
        TRY_CAST(CASE WHEN regexp_full_match(trim(w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(w) END AS DOUBLE) AS wn
      FROM v)
"""

# The six typed request fields and an error code per request row.
PARSE_SCORE_REQUESTS_SQL = _PARSED_REQUESTS_SQL + r"""SELECT request_id, time_bucket, day, station_id, tn AS dry_bulb_temp, hn AS relative_humidity, wn AS hourly_wind_speed,
       CASE WHEN NOT obj THEN 'malformed' WHEN missing THEN 'missing_field'
            WHEN tn IS NULL OR hn IS NULL OR wn IS NULL THEN 'bad_measure' END AS error
FROM n
"""

# A JSON number or quoted number after trimming, read as a double.
_NUMBER_SQL = r"TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim({c}) END AS DOUBLE)"

# Requests per outcome: parse errors, values missing from the lists, or ok.
REQUEST_ERROR_SUMMARY_SQL = _PARSED_REQUESTS_SQL + r""",
p AS (SELECT DISTINCT value FROM category_lists WHERE feature = 'time_bucket'),
d AS (SELECT DISTINCT value FROM category_lists WHERE feature = 'day'),
s AS (SELECT DISTINCT """ + _NUMBER_SQL.format(c="value") + r""" AS num FROM category_lists
      WHERE feature = 'station_id'),
e AS (SELECT n.request_id, n.sent_at, n.received_at,
        CASE WHEN NOT obj THEN 'malformed' WHEN missing THEN 'missing_field'
             WHEN tn IS NULL OR hn IS NULL OR wn IS NULL THEN 'bad_measure'
             WHEN p.value IS NULL OR d.value IS NULL OR s.num IS NULL THEN 'unknown_value' END AS err
      FROM n LEFT JOIN p ON n.time_bucket = p.value LEFT JOIN d ON n.day = d.value
             LEFT JOIN s ON """ + _NUMBER_SQL.format(c="n.station_id") + r""" = s.num)
SELECT coalesce(err, 'ok') AS outcome, count(*) AS requests, count(DISTINCT request_id) AS distinct_ids,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR) AS late
FROM e GROUP BY 1
"""


# Feature rows as full-width vectors in the supplied layout; the first matching entry sets a slot.
ASSEMBLE_FEATURE_VECTORS_SQL = "WITH f AS (" + DEMAND_FEATURES_SQL + r"""),
l AS (SELECT DISTINCT feature, position, value FROM category_lists),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY position) - 1 AS slot FROM l),
w AS (SELECT count(*) FILTER (WHERE feature = 'time_bucket') AS np, count(*) FILTER (WHERE feature = 'day') AS nd,
             count(*) FILTER (WHERE feature = 'station_id') AS ns FROM r),
ps AS (SELECT value, min(slot) AS slot FROM r WHERE feature = 'time_bucket' GROUP BY value),
ds AS (SELECT value, min(slot) AS slot FROM r WHERE feature = 'day' GROUP BY value),
ss AS (SELECT num, min(slot) AS slot
       FROM (SELECT """ + _NUMBER_SQL.format(c="value") + r""" AS num, slot FROM r WHERE feature = 'station_id')
       WHERE num IS NOT NULL GROUP BY num),
e AS (SELECT f.demand, f.n_temp, f.n_humidity, f.n_wind, ps.slot AS p, ds.slot AS d, ss.slot AS s
      FROM f LEFT JOIN ps ON f.period = ps.value LEFT JOIN ds ON f.weekday = ds.value
             LEFT JOIN ss ON CAST(f.station_id AS DOUBLE) = ss.num)
SELECT demand, s IS NOT NULL AS known_station,
       list_transform(range(0, np + nd + 3 + ns), lambda i:
         CAST(CASE WHEN i = np + nd THEN n_temp WHEN i = np + nd + 1 THEN n_humidity
                   WHEN i = np + nd + 2 THEN n_wind
                   WHEN i = p OR i = np + d OR i = np + nd + 3 + s THEN 1 ELSE 0 END AS FLOAT)) AS features
FROM e CROSS JOIN w
"""

# How often each category value occurs in the feature table and in valid requests.
REQUEST_MIX_DRIFT_SQL = "WITH f AS (" + DEMAND_FEATURES_SQL + r"""),
r AS (SELECT * FROM (""" + PARSE_SCORE_REQUESTS_SQL + r""") WHERE error IS NULL),
v AS (SELECT 'period' AS feature, period AS value, 1 AS f, 0 AS r FROM f
      UNION ALL SELECT 'weekday', weekday, 1, 0 FROM f
      UNION ALL SELECT 'station_id', CAST(station_id AS VARCHAR), 1, 0 FROM f
      UNION ALL SELECT 'period', time_bucket, 0, 1 FROM r
      UNION ALL SELECT 'weekday', day, 0, 1 FROM r
      UNION ALL SELECT 'station_id', regexp_replace(station_id, '^0*([0-9]+)(\.0+)?$', '\1'), 0, 1 FROM r),
c AS (SELECT feature, value, sum(f) AS feature_rows, sum(r) AS requests FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value, feature_rows, requests,
       feature_rows / nullif(sum(feature_rows) OVER (PARTITION BY feature), 0) AS feature_share,
       requests / nullif(sum(requests) OVER (PARTITION BY feature), 0) AS request_share
FROM c
"""


def _lists(spark, data_dir):
    return E.supplied_lists(spark, read_table(spark, data_dir, "category_lists"))


def _network(spark, data_dir) -> mlp.Network:
    return mlp.load_network(read_table(spark, data_dir, "model_weights"))


def validate_supplied_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the supplied one-hot lists: width, repeats, unusable values, absent stations, gaps."""
    lists = read_table(spark, data_dir, "category_lists").select("feature", "position", "value").distinct()
    per = lists.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count_distinct("value").cast("bigint").alias("distinct"),
        F.count_if(E.station_number(F.col("value")).isNull()).cast("bigint").alias("_unusable"),
        F.min("position").alias("_minp"), F.max("position").alias("_maxp"),
        F.count_distinct("position").alias("_np"))
    nums = (lists.where(F.col("feature") == E.STATION)
            .select(E.station_number(F.col("value")).alias("num")).where(F.col("num").isNotNull()).distinct())
    stations = read_table(spark, data_dir, "stations").select("station_id").where(
        F.col("station_id").isNotNull()).distinct()
    absent = (stations.join(nums, stations["station_id"].cast("double") == nums["num"], "left_anti")
              .agg(F.count(F.lit(1)).cast("bigint").alias("absent_stations"))
              .withColumn("feature", F.lit(E.STATION)))
    gaps = ~((F.col("_minp") == 0) & (F.col("_maxp") == F.col("entries") - 1) & (F.col("_np") == F.col("entries")))
    is_station = F.col("feature") == E.STATION
    return (per.join(absent, "feature", "left")
            .select("feature", "entries", "distinct",
                    (F.col("entries") - F.col("distinct")).cast("bigint").alias("repeated"),
                    F.when(is_station, F.col("_unusable")).otherwise(0).cast("bigint").alias("unusable"),
                    F.when(is_station, F.col("absent_stations")).otherwise(0).cast("bigint").alias("absent"),
                    gaps.alias("gaps")))


def index_with_supplied_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip start station's first matching slot in the supplied station list.

    Trips are first collapsed to one count per station id (partial
    aggregation absorbs a hot station) and only then looked up.
    """
    lists = read_table(spark, data_dir, "category_lists").select("feature", "position", "value").distinct()
    trips = (read_table(spark, data_dir, "trip_log").groupBy("start_station_id")
             .agg(F.count(F.lit(1)).cast("bigint").alias("trips")))
    stations = (lists.where(F.col("feature") == E.STATION)
                .select(E.station_number(F.col("value")).alias("num"), F.col("position").alias("slot"))
                .where(F.col("num").isNotNull())
                .groupBy("num").agg(F.min("slot").alias("slot"), F.count(F.lit(1)).cast("bigint").alias("matches")))
    j = trips.join(stations, trips["start_station_id"].cast("double") == stations["num"], "left")
    return j.select("start_station_id", F.col("slot").cast("int").alias("slot"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "trips")


def encoded_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, E.Layout]:
    """Feature rows with their supplied-list slots attached."""
    slots, layout = _lists(spark, data_dir)
    f = feature_table(spark, data_dir)
    return E.attach_slots(f, slots, F.col("period"), F.col("weekday"), F.col("station_id"),
                          entries=layout.entries), layout


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as full-width vectors in the supplied slot layout."""
    enc, layout = encoded_features(spark, data_dir)
    vec = E.dense_vector(layout, F.col("p_slot"), F.col("d_slot"), F.col("s_slot"),
                         F.col("n_temp"), F.col("n_humidity"), F.col("n_wind"))
    return enc.select("demand", F.col("s_slot").isNotNull().alias("known_station"), vec.alias("features"))


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prediction, its ceiling and the actual demand for every feature row."""
    enc, layout = encoded_features(spark, data_dir)
    net = _network(spark, data_dir)
    if net.input_width != layout.width:
        raise ValueError(f"model input width {net.input_width} does not match list width {layout.width}")
    predict = mlp.slot_predictor(spark, net, layout.weather_offset, layout.day_offset, layout.station_offset)
    raw = predict("p_slot", "d_slot", "s_slot", "n_temp", "n_humidity", "n_wind")
    out = enc.withColumn("raw_prediction", raw)
    return out.select("period", "weekday", "station_id", "demand", "raw_prediction",
                      F.ceil("raw_prediction").cast("bigint").alias("prediction"))


def evaluate_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and RMSE of the stored model over the feature table."""
    return regression_metrics(prediction_report(spark, data_dir), "demand", "raw_prediction")


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six typed request fields from every JSON body, with an error code for broken ones."""
    parsed = R.parse_requests(read_table(spark, data_dir, "score_requests"))
    return parsed.select("request_id", *R.REQUIRED_FIELDS, "error")


def encode_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of the valid, fully matched requests."""
    slots, layout = _lists(spark, data_dir)
    enc = R.encode_requests(R.parse_requests(read_table(spark, data_dir, "score_requests")), slots, layout.entries)
    vec = E.dense_vector(layout, F.col("p_slot"), F.col("d_slot"), F.col("s_slot"),
                         F.col("dry_bulb_temp"), F.col("relative_humidity"), F.col("hourly_wind_speed"))
    return enc.where(F.col("error").isNull()).select("request_id", "received_at", vec.alias("features"))


def score_requests(spark: SparkSession, requests: DataFrame, lists: DataFrame, net: mlp.Network) -> DataFrame:
    """Parse, encode, predict, round up and respond; bad requests get an error code instead."""
    slots, layout = E.supplied_lists(spark, lists)
    if net.input_width != layout.width:
        raise ValueError(f"model input width {net.input_width} does not match list width {layout.width}")
    enc = R.encode_requests(R.parse_requests(requests), slots, layout.entries)
    predict = mlp.slot_predictor(spark, net, layout.weather_offset, layout.day_offset, layout.station_offset)
    raw = predict("p_slot", "d_slot", "s_slot", "dry_bulb_temp", "relative_humidity", "hourly_wind_speed")
    return R.respond(enc, raw)


SCORE_COLUMNS = ["request_id", "received_at", "raw_prediction", "prediction", "response", "error"]


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request row (retries included) with the stored model and supplied lists."""
    scored = score_requests(spark, read_table(spark, data_dir, "score_requests"),
                            read_table(spark, data_dir, "category_lists"), _network(spark, data_dir))
    return scored.select(*SCORE_COLUMNS)


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests per outcome: rows, distinct ids and rows received over an hour late."""
    reqs = read_table(spark, data_dir, "score_requests")
    scored = score_requests(spark, reqs, read_table(spark, data_dir, "category_lists"),
                            _network(spark, data_dir))
    late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    return (scored.groupBy(F.coalesce("error", F.lit("ok")).alias("outcome"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.count_distinct("request_id").cast("bigint").alias("distinct_ids"),
                 F.count_if(late).cast("bigint").alias("late")))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored model to a folder, load it in a new read, and return the loaded weights."""
    weights = read_table(spark, data_dir, "model_weights")
    path = new_work_dir(spark, "model_round_trip")
    models.save_weights(weights, path)
    return models.load_weights(spark, path)


def request_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of each period, weekday and station in scoring requests and in the feature table.

    Shares that drift apart show that the model meets other cases than it was
    trained on. The counts per value are written once; the totals per feature,
    three rows, are joined to them.
    """
    def counted(rows: DataFrame, period: str, day: str, station: Column, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(feature).alias("feature"), value.alias("value"))
                          for feature, value in (("period", F.col(period)), ("weekday", F.col(day)), ("station_id", station))])
        return rows.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(name))

    requests = parse_score_requests(spark, data_dir).where(F.col("error").isNull())
    number = F.regexp_replace("station_id", r"^0*([0-9]+)(\.0+)?\z", "$1")
    seen = counted(requests, "time_bucket", "day", number, "requests")
    known = counted(feature_table(spark, data_dir), "period", "weekday", F.col("station_id").cast("string"), "feature_rows")
    path = new_work_dir(spark, "request_mix")
    write_parquet(known.join(seen, ["feature", "value"], "full").fillna(0, ["feature_rows", "requests"]), path)
    counts = spark.read.parquet(path)
    totals = counts.groupBy("feature").agg(F.sum("feature_rows").alias("all_rows"), F.sum("requests").alias("all_requests"))
    return (counts.join(F.broadcast(totals), "feature")
            .select("feature", "value", "feature_rows", "requests",
                    F.try_divide("feature_rows", "all_rows").alias("feature_share"),
                    F.try_divide("requests", "all_requests").alias("request_share")))
