"""Each job with a SQL statement of its result is compared with DuckDB over the same tables.

The comparison is an order-free multiset of rows with doubles rounded, on the
smallest scale and on the table copy that holds nulls, repeats and repeated keys.
"""

from __future__ import annotations

import pytest

from ridecast.plans import examples, features, fleet, profiles, reports, scoring, trips, weather
from ridecast.testing import compare_with_sql

CASES = [
    (weather.parse_weather_times, weather.PARSE_WEATHER_TIMES_SQL),
    (weather.split_weather_date, weather.SPLIT_WEATHER_DATE_SQL),
    (weather.clean_weather_readings, weather.CLEAN_WEATHER_READINGS_SQL),
    (weather.weather_bucket_keys, weather.WEATHER_BUCKET_KEYS_SQL),
    (weather.condition_features, weather.CONDITION_FEATURES_SQL),
    (trips.station_demand, trips.STATION_DEMAND_SQL),
    (trips.log_trip_durations, trips.LOG_TRIP_DURATIONS_SQL),
    (trips.duration_minutes_rounded, trips.DURATION_MINUTES_ROUNDED_SQL),
    (trips.trip_bucket_keys, trips.TRIP_BUCKET_KEYS_SQL),
    (trips.monthly_station_trips, trips.MONTHLY_STATION_TRIPS_SQL),
    (features.join_weather_demand, features.JOIN_WEATHER_DEMAND_SQL),
    (features.demand_features, features.DEMAND_FEATURES_SQL),
    (features.demand_by_weekday_period, features.DEMAND_BY_WEEKDAY_PERIOD_SQL),
    (profiles.weather_quality_profile, profiles.WEATHER_QUALITY_PROFILE_SQL),
    (profiles.trip_quality_profile, profiles.TRIP_QUALITY_PROFILE_SQL),
    (profiles.feature_quality_profile, profiles.FEATURE_QUALITY_PROFILE_SQL),
    (profiles.weather_numeric_profile, profiles.WEATHER_NUMERIC_PROFILE_SQL),
    (profiles.trip_numeric_profile, profiles.TRIP_NUMERIC_PROFILE_SQL),
    (profiles.weather_text_profile, profiles.WEATHER_TEXT_PROFILE_SQL),
    (profiles.top_weather_values, profiles.TOP_WEATHER_VALUES_SQL),
    (profiles.top_start_stations, profiles.TOP_START_STATIONS_SQL),
    (profiles.top_feature_values, profiles.TOP_FEATURE_VALUES_SQL),
    (profiles.distinct_categories, profiles.DISTINCT_CATEGORIES_SQL),
    (profiles.duration_histogram, profiles.DURATION_HISTOGRAM_SQL),
    (profiles.outlier_filter_comparison, profiles.OUTLIER_FILTER_COMPARISON_SQL),
    (profiles.log_duration_density, profiles.LOG_DURATION_DENSITY_SQL),
    (profiles.trip_origin_clusters, profiles.TRIP_ORIGIN_CLUSTERS_SQL),
    (reports.running_station_demand, reports.RUNNING_STATION_DEMAND_SQL),
    (reports.demand_moving_average, reports.DEMAND_MOVING_AVERAGE_SQL),
    (reports.first_trips, reports.FIRST_TRIPS_SQL),
    (reports.unknown_station_trips, reports.UNKNOWN_STATION_TRIPS_SQL),
    (reports.extract_delivery_report, reports.EXTRACT_DELIVERY_REPORT_SQL),
    (reports.station_dimension, reports.STATION_DIMENSION_SQL),
    (reports.dock_char_codes, reports.DOCK_CHAR_CODES_SQL),
    (scoring.validate_supplied_lists, scoring.VALIDATE_SUPPLIED_LISTS_SQL),
    (scoring.index_with_supplied_lists, scoring.INDEX_WITH_SUPPLIED_LISTS_SQL),
    (scoring.parse_score_requests, scoring.PARSE_SCORE_REQUESTS_SQL),
    (examples.fit_vocabularies, examples.FIT_VOCABULARIES_SQL),
    (examples.one_hot_demand_label, examples.ONE_HOT_DEMAND_LABEL_SQL),
    (examples.write_marked_weather, examples.WRITE_MARKED_WEATHER_SQL),
    (examples.read_feature_parts, features.DEMAND_FEATURES_SQL),
    (profiles.feature_histograms, profiles.FEATURE_HISTOGRAMS_SQL),
    (trips.period_from_bucket_key, trips.PERIOD_FROM_BUCKET_KEY_SQL),
    (trips.weekday_from_bucket_key, trips.WEEKDAY_FROM_BUCKET_KEY_SQL),
    (scoring.request_error_summary, scoring.REQUEST_ERROR_SUMMARY_SQL),
    (features.train_test_features, features.TRAIN_TEST_FEATURES_SQL),
    (scoring.assemble_feature_vectors, scoring.ASSEMBLE_FEATURE_VECTORS_SQL),
    (features.trips_without_weather, features.TRIPS_WITHOUT_WEATHER_SQL),
    (weather.weather_corrections, weather.WEATHER_CORRECTIONS_SQL),
    (weather.weather_drop_counts, weather.WEATHER_DROP_COUNTS_SQL),
    (weather.latest_weather_reports, weather.LATEST_WEATHER_REPORTS_SQL),
    (fleet.deduplicate_trips, fleet.DEDUPLICATE_TRIPS_SQL),
    (fleet.station_net_flow, fleet.STATION_NET_FLOW_SQL),
    (fleet.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    (features.station_weather_response, features.STATION_WEATHER_RESPONSE_SQL),
    (reports.station_changes, reports.STATION_CHANGES_SQL),
    (scoring.request_mix_drift, scoring.REQUEST_MIX_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    ok, msg = compare_with_sql(job(spark, data_dir), sql, data_dir)
    assert ok, msg
