"""Generic table operators: typing, validity filters, splits, keys, reconciliation, metrics, marked CSV."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ridecast.functions import timebuckets as T
from ridecast.operators import relational as Rel
from ridecast.operators.profile import regression_metrics
from ridecast.sources.files import write_marked_csv


def test_set_types_converts_and_nulls_bad_text(spark):
    df = spark.createDataFrame([("1.5", "2017-01-01 00:06:58", "x"), ("41s", "2017-01-01 00:06:5", "y"),
                                ("", "bad", "z")], "a string, b string, c string")
    out = Rel.set_types(df, {"a": "number", "b": "datetime"},
                        {"b": ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:s"]}).collect()
    assert [(r["a"], r["b"], r["c"]) for r in out] == [
        (1.5, dt.datetime(2017, 1, 1, 0, 6, 58), "x"), (None, dt.datetime(2017, 1, 1, 0, 6, 5), "y"),
        (None, None, "z")]
    assert Rel.set_types(df, {}) is df
    with pytest.raises(ValueError):
        Rel.set_types(df, {"a": "money"})


def test_filter_valid_drops_the_whole_row(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (None, 1.0, 1.0), (1.0, 1.0, 1.0)], "a double, b double, c double")
    assert Rel.filter_valid(df, ["a", "b"]).count() == 2
    assert Rel.filter_valid(df, ["a", "b", "c"]).count() == 1


def test_split_column_pads_with_null_and_keeps_the_source(spark):
    df = spark.createDataFrame([("1/1/2017 0:54",), ("a b c",), ("single",)], "DATE string")
    out = Rel.split_column(df, "DATE", " ", 2).collect()
    assert [tuple(r) for r in out] == [("1/1/2017 0:54", "1/1/2017", "0:54"), ("a b c", "a", "b c"),
                                        ("single", "single", None)]


def test_date_period_key(spark):
    df = spark.createDataFrame([("1/1/2015", "12AM-2AM"), ("1/13/2015", "2AM-4AM"), ("13/1/2015", "2AM-4AM")],
                               "d string, p string")
    got = [r["k"] for r in df.select(T.date_period_key("d", "p").alias("k")).collect()]
    assert got == ["Jan 01, 2015 12AM-2AM", "Jan 13, 2015 2AM-4AM", None]


def test_reconcile_counts(spark):
    a = spark.range(10)
    r = Rel.reconcile_counts(a, a.where("id < 9")).first()
    assert (r["rows_before"], r["rows_after"], r["counts_match"]) == (10, 9, False)
    assert Rel.reconcile_counts(a, a).first()["counts_match"]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.5), (2, 1.0), (4, 4.0), (0, 2.0)], "y bigint, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["n"] == 4
    assert r["mse"] == pytest.approx((0.25 + 1 + 0 + 4) / 4)
    assert r["mae"] == pytest.approx((0.5 + 1 + 0 + 2) / 4)
    assert r["rmse"] == pytest.approx(math.sqrt(r["mse"]))
    assert r["mae"] <= r["rmse"]
    empty = regression_metrics(df.limit(0), "y", "p").first()
    assert (empty["n"], empty["mse"], empty["mae"], empty["rmse"]) == (0, None, None, None)


def test_marked_csv_keeps_missing_and_broken_apart(spark, scratch):
    df = spark.createDataFrame([("1/1/2017 0:54", "32", " ", "41s"), ("1/1/2017 1:54", None, "M", "7.5")],
                               "date string, t string, h string, w string")
    out = os.path.join(scratch, "marked")
    assert write_marked_csv(df, out, ["t", "h", "w"], line_sep="\r\n") == 2
    text = "".join(open(os.path.join(out, f), newline="").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert "1/1/2017 0:54,32.0,NA,ERROR\r\n" in text
    assert "1/1/2017 1:54,NA,ERROR,7.5\r\n" in text
    with pytest.raises(ValueError):
        write_marked_csv(df, os.path.join(scratch, "marked", "inner"), ["t"], inputs=[out])


def test_standardize_columns_with_population_deviation(spark):
    import numpy as np

    from ridecast.operators.scaling import standardize

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (None, 5.0)], "a double, b double")
    out, stats = standardize(df, ["a", "b"], rename={"a": "z_a"})
    vals = np.array([1.0, 2.0, 4.0])
    assert stats["a"] == pytest.approx((vals.mean(), vals.std()))
    got = [r["z_a"] for r in out.collect()]
    assert np.allclose(got[:3], (vals - vals.mean()) / vals.std()) and got[3] is None
    assert all(r["b"] is None for r in out.collect())
    again, _ = standardize(df, ["a"], stats={"a": stats["a"]})
    assert [r["a"] for r in again.collect()][:3] == pytest.approx(got[:3])


def test_derive_column_is_placed_after_a_named_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = Rel.derive_column(df, "d", F.col("a") + F.col("c"), after="a")
    assert out.columns == ["a", "d", "b", "c"] and out.first()["d"] == 4
    assert Rel.derive_column(df, "e", "b * 10").columns == ["a", "b", "c", "e"]


def test_transform_table_whole_or_per_group(spark):
    import pandas as pd

    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", 10.0)], "k string, v double")
    whole = Rel.transform_table(df, lambda t: t.where("v > 2"))
    assert whole.count() == 2

    def centre(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(v=pdf["v"] - pdf["v"].mean())

    per = Rel.transform_table(df, centre, by=["k"], schema="k string, v double")
    assert sorted((r["k"], r["v"]) for r in per.collect()) == [("x", -1.0), ("x", 1.0), ("y", 0.0)]


def test_append_tables_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "p")], "id int, s string")
    b = spark.createDataFrame([("p", 1), ("q", 2)], "s string, id int")
    out = Rel.append_tables([a, b, a])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "p"), (1, "p"), (1, "p"), (2, "q")]


def test_filters_and_column_operators(spark):
    df = spark.createDataFrame([("FM-15", 3.0), ("FM-16", 9.5), (None, 1.0), ("fm-15", 10.0)], "t string, x double")
    assert Rel.filter_text(df, "t", ["FM-15"]).count() == 1
    assert Rel.filter_text(df, "t", ["FM-15"], keep=False).count() == 3
    assert [r["x"] for r in Rel.filter_number(df, "x", "<", 9.5).collect()] == [3.0, 1.0]
    assert Rel.filter_number(df, "x", ">=", 9.5).count() == 2
    assert Rel.keep_columns(df, ["x"]).columns == ["x"]
    assert Rel.drop_columns(df, ["x"]).columns == ["t"]
    assert Rel.rename_columns(df, {"t": "report"}).columns == ["report", "x"]


def test_group_mean_and_count_keep_a_null_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), (None, None)], "k string, v double")
    means = {r["k"]: r["v_mean"] for r in Rel.group_mean(df, ["k"], ["v"]).collect()}
    counts = {r["k"]: r["count"] for r in Rel.group_count(df, ["k"]).collect()}
    assert means == {"a": 2.0, None: 5.0} and counts == {"a": 2, None: 2}


def test_prefixed_join_keeps_both_keys(spark):
    left = spark.createDataFrame([(1, 0.5), (2, 0.7)], "b int, n double")
    right = spark.createDataFrame([(1, 67, 3), (1, 36, 1), (3, 67, 2)], "b int, station int, trips int")
    out = Rel.join_prefixed(left, right, "b", "b")
    assert out.columns == ["b", "n", "r_b", "r_station", "r_trips"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0.5, 1, 36, 1), (1, 0.5, 1, 67, 3)]
