"""Golden examples for the column functions: time parsing, buckets, labels, keys and numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.functions import timebuckets as T


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_period_labels_have_no_padding_and_wrap_at_midnight(spark):
    df = spark.createDataFrame([(t,) for t in ["1/1/2017 0:54", "1/1/2017 2:00", "1/1/2017 11:10",
                                               "1/1/2017 12:54", "1/1/2017 23:54"]], "v string")
    got = [r["p"] for r in df.select(T.period_label(T.parse_reading_time("v")).alias("p")).collect()]
    assert got == ["12AM-2AM", "2AM-4AM", "10AM-12PM", "12PM-2PM", "10PM-12AM"]


def test_bucket_key_from_reading_text(spark):
    df = spark.createDataFrame([("1/1/2015 0:54",), ("1/13/2015 2:54",)], "v string")
    got = [r["k"] for r in df.select(T.bucket_key(T.parse_reading_time("v")).alias("k")).collect()]
    assert got == ["Jan 01, 2015 12AM-2AM", "Jan 13, 2015 2AM-4AM"]


def test_bucket_key_from_trip_start(spark):
    ts = dt.datetime(2017, 1, 1, 0, 6, 58)
    assert one(spark, T.bucket_key("v"), ts, "v timestamp_ntz") == "Jan 01, 2017 12AM-2AM"


def test_weekday_and_period_read_back_from_key(spark):
    key = "Jan 01, 2017 12AM-2AM"
    assert one(spark, T.weekday_from_key("v"), key) == "Sun"
    assert one(spark, T.last_token("v"), key) == "12AM-2AM"
    assert one(spark, T.weekday_from_key("v"), "Foo 01, 2017 12AM-2AM") is None
    assert one(spark, T.weekday_from_key("v"), "Feb 30, 2017 12AM-2AM") is None
    assert one(spark, T.last_token("v"), "  ,, ") is None


def test_bucket_start_is_half_open(spark):
    rows = [(dt.datetime(2017, 1, 1, 1, 59, 59),), (dt.datetime(2017, 1, 1, 2, 0, 0),)]
    df = spark.createDataFrame(rows, "v timestamp_ntz")
    got = [r["b"] for r in df.select(T.bucket_start("v").alias("b")).collect()]
    assert got == [dt.datetime(2017, 1, 1, 0, 0), dt.datetime(2017, 1, 1, 2, 0)]


def test_reading_time_rejects_bad_text(spark):
    df = spark.createDataFrame([(t,) for t in ["1/1/2017 0:54", "13/1/2017 0:54", "1/1/2017", "2/30/2017 1:00",
                                               "01/02/2017 09:05", None]], "v string")
    got = [r["t"] for r in df.select(T.parse_reading_time("v").alias("t")).collect()]
    assert got == [dt.datetime(2017, 1, 1, 0, 54), None, None, None, dt.datetime(2017, 1, 2, 9, 5), None]


def test_labels_do_not_move_with_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/8/2015 2:54",)], "v string")
        r = df.select(T.parse_reading_time("v").alias("t")).select(
            "t", T.period_label("t").alias("p"), T.bucket_key("t").alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["t"] == dt.datetime(2015, 3, 8, 2, 54)
    assert r["p"] == "2AM-4AM"
    assert r["k"] == "Mar 08, 2015 2AM-4AM"


def test_split_on_first_space(spark):
    df = spark.createDataFrame([("1/1/2017 0:54",), ("1/1/2017",), ("a b c",), (None,)], "v string")
    a, b = T.split_first("v", " ")
    got = [(r["a"], r["b"]) for r in df.select(a.alias("a"), b.alias("b")).collect()]
    assert got == [("1/1/2017", "0:54"), ("1/1/2017", None), ("a", "b c"), (None, None)]


def test_cell_states(spark):
    vals = ["32", " 32.0 ", "41s", "M", "*", "VRB", "", "   ", None, "-3", "1e3", "NaN"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r["s"], r["n"]) for r in df.select(N.cell_state("v").alias("s"), N.to_number("v").alias("n")).collect()]
    assert got == [("valid", 32.0), ("valid", 32.0), ("error", None), ("error", None), ("error", None),
                   ("error", None), ("missing", None), ("missing", None), ("missing", None), ("valid", -3.0),
                   ("error", None), ("error", None)]


def test_log_of_undefined_durations_is_null(spark):
    df = spark.createDataFrame([(0.0,), (-5.0,), (None,), (8103.0,), (8104.0,)], "v double")
    got = [r["l"] for r in df.select(N.safe_ln("v").alias("l")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] < 9.0 <= got[4]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-1.5,), (-0.2,), (1.2,)], "v double")
    got = [(r["c"], r["e"]) for r in df.select(N.ceil_long("v").alias("c"), N.round_half_even("v").alias("e")).collect()]
    assert got == [(3, 2), (4, 4), (-1, -2), (0, 0), (2, 1)]


def test_char_codes_pad_to_width(spark):
    df = spark.createDataFrame([(42,), (7,), (100,), (1234,), (None,), (-1,)], "v bigint")
    got = [r["c"] for r in df.select(N.char_codes("v", 3).alias("c")).collect()]
    assert got == [[0, 52, 50], [0, 0, 55], [49, 48, 48], None, None, None]


def test_json_numbers(spark):
    vals = ["0.5", "-1e-3", "01", "NaN", "32F", " 2 ", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r["n"] for r in df.select(N.json_number("v").alias("n")).collect()]
    assert got == [0.5, -0.001, None, None, None, 2.0, None]


def test_month_text(spark):
    assert one(spark, T.month_text("v"), dt.datetime(2022, 3, 31, 23, 59), "v timestamp_ntz") == "2022-03"
    assert one(spark, F.lit(None).cast("string"), None) is None


def test_pattern_parsing_keeps_wall_times_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2015-03-08 02:54:00",), ("2015-11-01 01:30:5",), ("bad",), (None,)], "v string")
        got = [r["t"] for r in df.select(
            T.parse_datetime("v", ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:s"]).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2015, 3, 8, 2, 54), dt.datetime(2015, 11, 1, 1, 30, 5), None, None]
