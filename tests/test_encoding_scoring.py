"""Category lists, one-hot vectors and request scoring on small invented tables."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.operators import encoding as E
from ridecast.operators import mlp
from ridecast.operators import requests as R
from ridecast.plans.scoring import score_requests

# Supplied lists: two periods, two days and four station entries, one repeated and one unusable.
LISTS = [
    ("time_bucket", 0, "12AM-2AM"), ("time_bucket", 1, "2AM-4AM"),
    ("day", 0, "Sun"), ("day", 1, "Mon"),
    ("station_id", 0, "67.0"), ("station_id", 1, "ERROR.0"), ("station_id", 2, "36.0"),
    ("station_id", 3, "67.0"),
]
WIDTH = 2 + 2 + 3 + 4


@pytest.fixture
def lists(spark):
    return spark.createDataFrame(LISTS, "feature string, position int, value string")


def expected_vector(p, d, s, t, h, w):
    x = np.zeros(WIDTH, dtype=np.float32)
    if p is not None:
        x[p] = 1
    if d is not None:
        x[2 + d] = 1
    x[4:7] = [t, h, w]
    if s is not None:
        x[7 + s] = 1
    return x


def small_network():
    return mlp.glorot_network([WIDTH, 5, 3, 1], seed=3).astype(np.float32)


def test_supplied_lists_keep_their_width_and_first_match_wins(spark, lists):
    slots, layout = E.supplied_lists(spark, lists)
    assert (layout.periods, layout.days, layout.stations, layout.width) == (2, 2, 4, WIDTH)
    rows = spark.createDataFrame([("2AM-4AM", "Mon", 67), ("12AM-2AM", "Sun", 36), ("12AM-2AM", "Sun", 99),
                                  ("12AM-2AM", "Sun", None)], "period string, weekday string, station_id bigint")
    enc = E.attach_slots(rows, slots, F.col("period"), F.col("weekday"), F.col("station_id"))
    vec = E.dense_vector(layout, F.col("p_slot"), F.col("d_slot"), F.col("s_slot"),
                         F.lit(0.5), F.lit(0.25), F.lit(1.0))
    got = {r["station_id"]: (r["s_slot"], list(r["v"])) for r in enc.select("station_id", "s_slot", vec.alias("v")).collect()}
    assert got[67] == (0, list(expected_vector(1, 1, 0, 0.5, 0.25, 1.0)))
    assert got[36] == (2, list(expected_vector(0, 0, 2, 0.5, 0.25, 1.0)))
    assert got[99] == (None, list(expected_vector(0, 0, None, 0.5, 0.25, 1.0)))
    assert got[None][0] is None


def test_fitted_lists_are_unique_and_ordered(spark):
    rows = [("2AM-4AM", "Sat", 10), ("12AM-2AM", "Sun", 9), ("10PM-12AM", "Mon", 100), ("12PM-2PM", "Sun", 9),
            ("2AM-4AM", "Sat", None)]
    f = spark.createDataFrame(rows, "period string, weekday string, station_id bigint")
    vocab = {(r["feature"], r["idx"]): r["value"] for r in E.fit_vocabulary(f).collect()}
    assert [vocab[("period", i)] for i in range(4)] == ["12AM-2AM", "2AM-4AM", "12PM-2PM", "10PM-12AM"]
    assert [vocab[("weekday", i)] for i in range(3)] == ["Sun", "Mon", "Sat"]
    assert [vocab[("station_id", i)] for i in range(3)] == ["9", "10", "100"]
    assert len(vocab) == 10


def test_one_hot_classes_ascend(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (12,), (None,)], "demand bigint")
    classes, n = E.one_hot_classes(df, "demand")
    assert n == 3
    assert sorted((r["demand"], r["class_idx"]) for r in classes.collect()) == [(1, 0), (3, 1), (12, 2)]


# Request bodies below are invented for the test, including the broken ones.
REQUESTS = [
    (1, '{"time_bucket": "2AM-4AM", "day": "Mon", "station_id": "36.0", "dry_bulb_temp": 0.5, '
        '"relative_humidity": "0.25", "hourly_wind_speed": 0.125}'),
    (2, '{"station_id": 67, "day": "Sun", "time_bucket": "12AM-2AM", "hourly_wind_speed": "1", '
        '"relative_humidity": 0, "dry_bulb_temp": -0.5}'),
    (3, '{"time_bucket": "2AM-4AM", "day"'),
    (4, '{"time_bucket": "2AM-4AM", "day": "Mon", "station_id": "36.0", "dry_bulb_temp": 0.5, '
        '"relative_humidity": 0.25}'),
    (5, '{"time_bucket": "2AM-4AM", "day": "Mon", "station_id": "36.0", "dry_bulb_temp": "abc", '
        '"relative_humidity": 0.25, "hourly_wind_speed": 0.125}'),
    (6, '{"time_bucket": "2AM-4AM", "day": "Mon", "station_id": "99.0", "dry_bulb_temp": 0.5, '
        '"relative_humidity": 0.25, "hourly_wind_speed": 0.125}'),
    (7, '{"time_bucket": "2AM-4AM", "day": "mon", "station_id": "36.0", "dry_bulb_temp": 0.5, '
        '"relative_humidity": 0.25, "hourly_wind_speed": null}'),
    (8, '{"time_bucket": "2AM-4AM", "day": "mon", "station_id": "ERROR.0", "dry_bulb_temp": 0.5, '
        '"relative_humidity": 0.25, "hourly_wind_speed": 1}'),
]


def test_request_errors_are_isolated(spark, lists):
    reqs = spark.createDataFrame(REQUESTS, "request_id bigint, body string")
    slots, _ = E.supplied_lists(spark, lists)
    enc = R.encode_requests(R.parse_requests(reqs), slots)
    got = {r["request_id"]: r["error"] for r in enc.collect()}
    assert got == {1: None, 2: None, 3: "malformed", 4: "missing_field", 5: "bad_measure",
                   6: "unknown_value", 7: "bad_measure", 8: "unknown_value"}


def test_scores_match_a_direct_forward_pass(spark, lists):
    net = small_network()
    reqs = spark.createDataFrame(REQUESTS, "request_id bigint, body string")
    out = {r["request_id"]: r for r in score_requests(spark, reqs, lists, net).collect()}
    x1 = expected_vector(1, 1, 2, 0.5, 0.25, 0.125)
    x2 = expected_vector(0, 0, 0, -0.5, 0.0, 1.0)
    want = mlp.forward(net, np.stack([x1, x2]))[:, 0]
    for rid, raw in zip((1, 2), want):
        r = out[rid]
        assert r["raw_prediction"] == pytest.approx(float(raw), rel=1e-6, abs=1e-6)
        assert r["prediction"] == int(np.ceil(r["raw_prediction"]))
        body = json.loads(r["response"])
        assert body["prediction"] == r["prediction"]
        assert float(body["raw_result"]) == pytest.approx(r["raw_prediction"], rel=1e-6, abs=1e-6)
    for rid in range(3, 9):
        assert out[rid]["raw_prediction"] is None and out[rid]["response"] is None
        assert out[rid]["error"] is not None


def test_prediction_is_rounded_up_unclamped(spark):
    df = spark.createDataFrame([(None, -1.5), (None, 1.25), ("bad_measure", 3.0)], "error string, raw double")
    got = [(r["prediction"], r["response"]) for r in R.respond(df, F.col("raw")).collect()]
    assert got[0][0] == -1 and json.loads(got[0][1])["prediction"] == -1
    assert got[1][0] == 2
    assert got[2] == (None, None)


def test_a_list_and_model_of_different_widths_are_refused(spark, lists):
    net = mlp.glorot_network([WIDTH + 1, 2, 1], seed=1)
    reqs = spark.createDataFrame(REQUESTS[:1], "request_id bigint, body string")
    with pytest.raises(ValueError):
        score_requests(spark, reqs, lists, net)


def test_unknown_values_can_be_made_to_fail(spark, lists):
    slots, _ = E.supplied_lists(spark, lists)
    rows = spark.createDataFrame([("2AM-4AM", "Mon", 67), ("2AM-4AM", "Mon", None)],
                                 "period string, weekday string, station_id bigint")
    ok = E.attach_slots(rows, slots, F.col("period"), F.col("weekday"), F.col("station_id"), on_unknown="raise")
    assert ok.count() == 2
    bad = rows.union(spark.createDataFrame([("2AM-4AM", "Mon", 99)], rows.schema))
    enc = E.attach_slots(bad, slots, F.col("period"), F.col("weekday"), F.col("station_id"), on_unknown="raise")
    with pytest.raises(Exception, match="unknown station_id: 99"):
        enc.collect()
