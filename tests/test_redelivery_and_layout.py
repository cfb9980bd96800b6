"""Results must not depend on how tables are stored, delivered or restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridecast.functions.numbers import marked_number
from ridecast.operators import windows as Wn
from ridecast.operators.requests import parse_requests
from ridecast.plans import examples, scoring, streams
from ridecast.session import is_inside


@pytest.mark.parametrize("tail", [" xyz", "{", "] x", "} x", ", 1", " {}"])
def test_text_after_the_request_object_is_malformed(spark, tail):
    body = ('{"time_bucket": "8AM-10AM", "day": "Monday", "station_id": "67.0", "dry_bulb_temp": 0.5, '
            '"relative_humidity": 0.5, "hourly_wind_speed": 0.5}')
    found = parse_requests(spark.createDataFrame([(body,), (body + tail,), (f" {body}\n",)], "body string")).collect()
    assert [row.error for row in found] == [None, "malformed", None]


def test_stream_reads_a_folder_of_part_files_and_resumes(spark, odd_dir, scratch):
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    for name in ("category_lists", "model_weights"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    requests = spark.read.parquet(f"{odd_dir}/score_requests.parquet")
    requests.limit(40).repartition(3).write.parquet(f"{data}/score_requests.parquet")
    assert streams.score_request_stream(spark, data, work).count() == 40
    requests.limit(10).write.mode("append").parquet(f"{data}/score_requests.parquet")
    columns = ["request_id", "received_at", "prediction", "response", "error"]
    streamed = streams.score_request_stream(spark, data, work).select(*columns)
    assert streamed.count() == 50
    assert streamed.exceptAll(scoring.score_request_batch(spark, data).select(*columns)).count() == 0


def test_samples_and_batches_ignore_the_file_layout(spark, odd_dir, scratch):
    readings = spark.read.parquet(f"{odd_dir}/weather_readings.parquet")
    one, three = (os.path.join(scratch, name) for name in ("one", "three"))
    readings.coalesce(1).write.parquet(one)
    readings.repartition(3).write.parquet(three)
    for draw in (lambda df: Wn.sample_fraction(df, 0.2, 5), lambda df: Wn.sample_n(df, 50, 5)):
        a, b = draw(spark.read.parquet(one)), draw(spark.read.parquet(three))
        assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    lines = spark.read.parquet(f"{odd_dir}/example_lines.parquet")
    lists = spark.read.parquet(f"{odd_dir}/category_lists.parquet")
    for folder, parts in ((one, 1), (three, 3)):
        lines.repartition(parts).write.parquet(f"{folder}-data/example_lines.parquet")
        lists.write.parquet(f"{folder}-data/category_lists.parquet")
    assert examples.assign_batches(spark, f"{one}-data").collect() == examples.assign_batches(spark, f"{three}-data").collect()


def test_marked_numbers_have_no_exponent(spark):
    found = spark.createDataFrame([("12345678",), ("0.0001",), ("45",), ("x",), (None,)], "v string").select(marked_number(F.col("v"))).collect()
    assert [row[0] for row in found] == ["12345678.0", "0.0001", "45.0", "ERROR", "NA"]


def test_folders_compare_with_and_without_scheme():
    assert is_inside("file:/data/in/out", "/data/in") and is_inside("/data/in/out", "file:///data/in")
    assert not is_inside("file:/data/input", "/data/in")
