"""Running totals, trailing means, previews and seeded samples."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ridecast.operators import windows as Wn
from ridecast.plans import reports


def test_running_sum_and_full_window_moving_average(spark):
    rows = [("a", i, float(i)) for i in range(1, 6)] + [("b", 1, 10.0), ("b", 2, 20.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    run = {(r["k"], r["t"]): r["c"] for r in Wn.running_sum(df, "v", ["t"], ["k"], "c").collect()}
    assert run[("a", 5)] == 15.0 and run[("b", 2)] == 30.0
    ma = sorted((r["k"], r["t"], r["m"]) for r in Wn.moving_average(df, "v", ["t"], ["k"], 3, "m").collect())
    assert ma == [("a", 3, 2.0), ("a", 4, 3.0), ("a", 5, 4.0)]


def test_first_rows_are_ranked(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    top = Wn.first_n(df, 5, [F.asc("a"), F.asc("b")]).collect()
    assert [(r["rank"], r["a"], r["b"]) for r in top] == [(1, 0, 0), (2, 0, 7), (3, 0, 14), (4, 0, 21), (5, 0, 28)]


def test_trip_sample_does_not_depend_on_partitioning(spark, small_dir):
    base = Counter(tuple(r) for r in reports.sample_trip_fraction(spark, small_dir).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = Counter(tuple(r) for r in reports.sample_trip_fraction(spark, small_dir).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == split
    total = spark.read.parquet(f"{small_dir}/trip_log.parquet").count()
    assert abs(sum(base.values()) - 0.1 * total) <= 4 * (total * 0.1 * 0.9) ** 0.5


def test_weather_sample_takes_each_row_at_most_as_often_as_it_occurs(spark, odd_dir):
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{odd_dir}/weather_readings.parquet").collect())
    got = Counter(tuple(r) for r in reports.sample_weather_rows(spark, odd_dir).collect())
    assert sum(got.values()) == min(10000, sum(raw.values()))
    assert all(raw[k] >= n for k, n in got.items())


def test_prefiltered_first_rows_equal_a_full_sort(spark):
    rows = [(i % 97, i) for i in range(5000)] + [(None, -1), (None, -2)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    order = [F.asc_nulls_first("a"), F.asc("b")]
    got = [(r["rank"], r["a"], r["b"]) for r in Wn.first_n(df, 60, order, lead="a", max_merge_rows=0).collect()]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:60]
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(want)]


def test_prefiltered_sample_equals_a_full_sort(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/trip_log.parquet")
    key = Wn.row_identity()
    got = Counter(tuple(r) for r in Wn.sample_n(df, 50, 3, key, max_merge_rows=0).collect())
    u = Wn.seeded_uniform(3, key)
    full = (df.withColumn("_u", u).withColumn("_k1", key[0]).withColumn("_k2", key[1])
            .orderBy("_u", "_k1", "_k2").limit(50).drop("_u", "_k1", "_k2"))
    assert got == Counter(tuple(r) for r in full.collect())


def test_prefiltered_first_trips_in_another_session_zone(spark, small_dir):
    order = [F.asc("starttime"), F.asc("bikeid"), F.asc("tripduration")]
    trips = spark.read.parquet(f"{small_dir}/trip_log.parquet").select("starttime", "bikeid", "tripduration")
    want = [tuple(r) for r in trips.orderBy(*order).limit(100).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r)[:-1] for r in Wn.first_n(trips, 100, order, lead="starttime", max_merge_rows=0).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
