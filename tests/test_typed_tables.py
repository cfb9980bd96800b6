"""Typed tables with their erroneous cells, and stored profiles that are combined."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ridecast.operators import stored_profiles as S
from ridecast.operators.cells import cell_counts, convert_cells, marked_cells
from ridecast.plans import profiles, weather
from ridecast.session import read_table
from ridecast.testing import duckdb_rows, normalized_bag


def test_cells_keep_their_error_texts(spark):
    raw = spark.createDataFrame([("a", "1.5", "2"), ("b", "T", " "), ("c", None, "x y"), ("d", "41s", "é")], "id string, p string, q string")
    typed = convert_cells(raw, {"q": ("amount", F.col("q").try_cast("double")), "p": ("price", F.col("p").try_cast("double"))})
    assert typed.columns == ["id", "price", "amount", "error_columns", "error_texts"]
    assert [tuple(row) for row in typed.orderBy("id").collect()] == [
        ("a", 1.5, 2.0, [], []), ("b", None, None, ["p"], ["T"]), ("c", None, None, ["q"], ["x y"]), ("d", None, None, ["q", "p"], ["é", "41s"])]
    names = {"price": "p", "amount": "q"}
    assert {tuple(row) for row in cell_counts(typed, names).collect()} == {("p", 1, 1, 2), ("q", 1, 1, 2)}
    assert [tuple(row) for row in marked_cells(typed, names).orderBy("id").collect()] == [
        ("a", "1.5", "2.0"), ("b", "ERROR", "NA"), ("c", "NA", "ERROR"), ("d", "ERROR", "ERROR")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weather_reports_match_sql_and_the_quality_profile(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = weather.load_weather_reports(spark, data)
    assert normalized_bag(found.collect()) == normalized_bag(duckdb_rows(weather.LOAD_WEATHER_REPORTS_SQL, data)[1])
    counts = {row.column_name: tuple(row) for row in cell_counts(found, {typed: name for name, typed in weather.TYPED_COLUMNS.items()}).collect()}
    want = {row.column_name: tuple(row) for row in profiles.weather_quality_profile(spark, data).collect()}
    assert all(counts[name] == want[name] for name in weather.TYPED_COLUMNS if name != "date")


def check_profile(row, values):
    values = np.sort(np.array(values, float))
    assert row.n == len(values)
    if not len(values):
        assert row[3:] == (None,) * 7
        return
    assert (row.min, row.max) == (values[0], values[-1]) and row.mean == pytest.approx(values.mean())
    assert row.stddev == (pytest.approx(values.std(ddof=1)) if len(values) > 1 else None)
    for share, found in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
        assert low <= high and low - max(1, 0.01 * len(values)) <= share * len(values) <= high + max(1, 0.01 * len(values))


def test_profiles_of_extracts_combine(spark, small_dir, scratch):
    found = profiles.extract_numeric_profiles(spark, small_dir, scratch).collect()
    trips = read_table(spark, small_dir, "trip_log").select("source_file", *profiles.TRIP_NUMERIC).toPandas()
    assert len(found) == len(profiles.TRIP_NUMERIC) * (trips.source_file.nunique() + 1)
    for row in found:
        rows = trips if row.source_file is None else trips[trips.source_file == row.source_file]
        check_profile(row, rows[row.column_name].dropna())


def test_a_new_extract_is_profiled_alone(spark, scratch):
    def rows(source, values):
        return spark.createDataFrame([(source, v) for v in values], "source_file string, v double")

    store = f"{scratch}/store"
    S.add_profiles(rows("jan", [1.0, None, 1e9]), store, ["v"])
    S.add_profiles(rows("feb", [None]), store, ["v"])
    S.add_profiles(rows("jan", [5.0]), store, ["v"])  # delivered again
    S.add_profiles(rows("mar", [7.0, 9.0]), store, ["v"])
    found = {row.source_file: row for row in S.combined_profiles(S.read_profiles(spark, store)).collect()}
    for source, values in {"jan": [5], "feb": [], "mar": [7, 9], None: [5, 7, 9]}.items():
        check_profile(found[source], values)
    assert S.combined_profiles(S.read_profiles(spark, f"{scratch}/none")).count() == 0


def test_known_extracts_are_not_read_again(spark, small_dir, scratch):
    first = profiles.extract_numeric_profiles(spark, small_dir, scratch).collect()
    files = len(glob.glob(f"{scratch}/*.parquet"))
    again = profiles.extract_numeric_profiles(spark, small_dir, scratch).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    new = spark.read.parquet(scratch).groupBy("profiled_at").count().count()
    assert new == 1 and files


def test_drop_counts_reach_the_caller(spark, odd_dir):
    drops = Observation("drops")
    weather.clean_weather_readings(spark, odd_dir, drops).write.format("noop").mode("overwrite").save()
    want = {row.column_name: (row.error_rows, row.missing_rows) for row in weather.weather_drop_counts(spark, odd_dir).collect()}
    assert {name: (drops.get[f"{name}_error"], drops.get[f"{name}_missing"]) for name in want} == want
