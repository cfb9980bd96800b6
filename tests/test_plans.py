"""Plan shape of the relational jobs: pushed filters, pruned scans, no Python, no single-partition shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridecast.plans import features, profiles, reports, trips, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def window_partition_specs(text: str) -> list[str]:
    """The partition-by list of every Window node in a formatted plan."""
    specs = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].endswith(") Window"):
            args = next(x for x in lines if x.startswith("Arguments:"))
            specs.append(args.split("], [")[1])
    return specs


def test_feature_table_plan(spark, small_dir):
    text = plan_text(features.feature_table(spark, small_dir))
    assert not any(n in text for n in PYTHON_NODES)
    assert "EqualTo(reporttpye,FM-15)" in text
    assert "GreaterThan(tripduration,0.0)" in text
    assert "ReadSchema: struct<tripduration:double,starttime:timestamp_ntz,start_station_id:bigint>" in text
    assert "partial_count" in text and "partial_avg" in text


@pytest.mark.parametrize("job", [
    weather.condition_features, trips.station_demand, trips.monthly_station_trips,
    reports.running_station_demand, reports.demand_moving_average, reports.unknown_station_trips,
    reports.extract_delivery_report, profiles.trip_quality_profile, profiles.trip_numeric_profile,
    profiles.top_start_stations, profiles.trip_origin_clusters, features.demand_by_weekday_period,
], ids=lambda f: f.__name__)
def test_relational_jobs_stay_in_the_jvm_and_partitioned(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(n in text for n in PYTHON_NODES)
    assert all(spec.strip() for spec in window_partition_specs(text))


def test_window_specs_are_found(spark, small_dir):
    specs = window_partition_specs(plan_text(reports.running_station_demand(spark, small_dir)))
    assert len(specs) == 1 and "start_station_id" in specs[0]


def test_request_lookups_are_broadcast_by_their_counted_size(spark, small_dir):
    from ridecast.plans import scoring

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(scoring.score_request_batch(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [reports.unknown_station_trips, profiles.trip_quality_profile],
                         ids=lambda f: f.__name__)
def test_station_list_is_broadcast_by_its_counted_size(spark, small_dir, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_broadcast_only_below_the_limit(spark):
    from ridecast.operators.relational import broadcast_if_small

    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, 10)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(small, 9) is small


def test_top_values_limit_each_task_before_the_shuffle(spark, small_dir):
    text = plan_text(profiles.top_start_stations(spark, small_dir))
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line and "(" in line]
    assert len(limits) >= 2
