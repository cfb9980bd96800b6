"""Delimited part files, trip extract loading, compaction and refusals of unsafe outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridecast.plans.examples import compact_lines, restore_features
from ridecast.sources.files import read_positional, write_csv_parts

FEATURES = [("12AM-2AM", "Sun", 0.25, 0.6, 0.75, 67, 2), ("2AM-4AM", "Sun", None, 0.2, 0.1, None, 11)]
FEATURE_SCHEMA = ("period string, weekday string, n_temp double, n_humidity double, n_wind double, "
                  "station_id bigint, demand bigint")


def test_part_files_round_trip(spark, scratch):
    df = spark.createDataFrame(FEATURES, FEATURE_SCHEMA)
    out = os.path.join(scratch, "parts")
    assert write_csv_parts(df, out) == 2
    back = read_positional(spark, out)
    assert back.columns == [f"_c{i}" for i in range(7)]
    positional = back.withColumn("_corrupt_record", F.lit(None).cast("string"))
    restored = restore_features(positional).drop("_c2", "_c3", "_c4", "_c5", "_c6", "_corrupt_record")
    got = sorted((tuple(r) for r in restored.drop("reason").collect()), key=repr)
    assert got == sorted(FEATURES, key=repr)


def test_output_inside_an_input_is_refused(spark, scratch):
    df = spark.createDataFrame(FEATURES, FEATURE_SCHEMA)
    with pytest.raises(ValueError):
        write_csv_parts(df, os.path.join(scratch, "in", "out"), inputs=[os.path.join(scratch, "in")])
    lines = spark.createDataFrame([("part-00000", "x")], "file_name string, line string")
    with pytest.raises(ValueError):
        compact_lines(lines, os.path.join(scratch, "part-merged"), 1, input_pattern="part-*")


def test_compaction_writes_exactly_n_files_and_skips_markers(spark, scratch):
    lines = [("part-00000", "a"), ("part-00000", "a"), ("part-00001", ""), ("part-00002", "b"),
             ("_SUCCESS", "marker")]
    df = spark.createDataFrame(lines, "file_name string, line string").repartition(4)
    out = os.path.join(scratch, "merged")
    got = compact_lines(df, out, n_files=2)
    assert sorted(r["line"] for r in got.collect()) == ["", "a", "a", "b"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 2


def trip_rows(month, n):
    start = dt.datetime(2024, month, 3, 8, 0, 0)
    return [(600.0 + i, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i, seconds=600 + i),
             67 if i % 2 else None, "Main St ", 42.3, -71.1, 36, "Elm", None, None, 1000 + i,
             "Subscriber", "\\N", 1) for i in range(n)]


def test_compaction_adds_empty_files_when_lines_are_few(spark, scratch):
    lines = spark.createDataFrame([("part-0", "a"), ("part-1", "b")], "file_name string, line string")
    out = os.path.join(scratch, "few")
    assert sorted(r["line"] for r in compact_lines(lines, out, n_files=4).collect()) == ["a", "b"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 4
