"""Profile jobs over the raw files and the feature table: quality, numbers, text, bins, top values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.operators import profile as P
from ridecast.operators import stored_profiles as S
from ridecast.operators import weather as W
from ridecast.operators.demand import LOG_DURATION_LIMIT
from ridecast.operators.relational import broadcast_if_small
from ridecast.plans.features import DEMAND_FEATURES_SQL, feature_table
from ridecast.plans.weather import CLEAN_WEATHER_READINGS_SQL
from ridecast.session import new_work_dir, read_table

WEATHER_COLUMNS = ["station", "station_name", "date", "reporttpye", "hourlydrybulbtempf",
                   "hourlyrelativehumidity", "hourlywindspeed", "hourlyprecip", "hourlyvisibility"]
WEATHER_NUMERIC_TEXT = ["hourlydrybulbtempf", "hourlyrelativehumidity", "hourlywindspeed",
                        "hourlyprecip", "hourlyvisibility"]
TRIP_NUMERIC = ["tripduration", "start_station_latitude", "start_station_longitude",
                "end_station_latitude", "end_station_longitude", "gender"]
FEATURE_NUMERIC = ["n_temp", "n_humidity", "n_wind", "demand"]
PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"

# Valid, missing and error counts of each raw weather column.
def _weather_quality_sql(c: str) -> str:
    missing = f"{c} IS NULL OR trim({c}) = ''"
    error = f"NOT regexp_full_match(trim({c}), {_NUM})" if c in WEATHER_NUMERIC_TEXT else "false"
    return f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE NOT ({missing}) AND NOT ({error})) AS valid,
       count(*) FILTER (WHERE {missing}) AS missing,
       count(*) FILTER (WHERE NOT ({missing}) AND ({error})) AS error
FROM weather_readings"""


WEATHER_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_weather_quality_sql(c) for c in WEATHER_COLUMNS)

# Count, quartiles, mean and sample deviation of the cleaned measures.
WEATHER_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
       max({c}) AS max, avg({c}) AS mean, stddev_samp({c}) AS stddev
FROM ({CLEAN_WEATHER_READINGS_SQL}) c""" for c in ["temp_f", "humidity", "wind_mph"])

# Count, quartiles, mean and sample deviation of numeric trip columns.
TRIP_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
       CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean, stddev_samp({c}) AS stddev
FROM trip_log""" for c in TRIP_NUMERIC)

# Non-null count, distinct count and most common value of the weather text columns.
WEATHER_TEXT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, count(DISTINCT {c}) AS "distinct",
       (SELECT {c} FROM weather_readings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM weather_readings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_count
FROM weather_readings""" for c in ["station", "station_name", "reporttpye"])

# Six most frequent raw texts of each weather measure.
TOP_WEATHER_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c} IS NULL, {c}) AS INTEGER) AS rank,
       {c} AS value, count(*) AS rows
FROM weather_readings GROUP BY {c}) WHERE rank <= 6""" for c in
    ["hourlydrybulbtempf", "hourlyrelativehumidity", "hourlywindspeed"])

# Six most frequent start stations, null counting as a value.
TOP_START_STATIONS_SQL = r"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_id NULLS LAST) AS INTEGER) AS rank,
       start_station_id, count(*) AS trips FROM trip_log GROUP BY start_station_id) WHERE rank <= 6
"""

# Six equal-width bins of log duration.
_LOGV = "(SELECT ln(tripduration) AS v FROM trip_log WHERE tripduration > 0)"
DURATION_HISTOGRAM_SQL = f"""
WITH v AS {_LOGV}, s AS (SELECT min(v) lo, max(v) hi FROM v),
b AS (SELECT range AS bin FROM range(1, 7))
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * (hi - lo) / 6 AS lower, lo + b.bin * (hi - lo) / 6 AS upper,
       (SELECT count(*) FROM v WHERE CASE WHEN hi = lo THEN 1
              ELSE least(floor((v - lo) / ((hi - lo) / 6)) + 1, 6) END = b.bin) AS trips
FROM b, s
"""

# The same bins, counting values before and after dropping outliers.
OUTLIER_FILTER_COMPARISON_SQL = f"""
WITH v AS {_LOGV}, s AS (SELECT min(v) lo, max(v) hi FROM v),
b AS (SELECT range AS bin FROM range(1, 7)),
x AS (SELECT v, CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 6)) + 1, 6) END AS bin FROM v, s)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * (hi - lo) / 6 AS lower, lo + b.bin * (hi - lo) / 6 AS upper,
       (SELECT count(*) FROM x WHERE x.bin = b.bin) AS before,
       (SELECT count(*) FROM x WHERE x.bin = b.bin AND v < {LOG_DURATION_LIMIT}) AS after
FROM b, s
"""

# Kernel density of log duration on 64 grid points.
LOG_DURATION_DENSITY_SQL = f"""
WITH v AS {_LOGV}, s AS (SELECT min(v) lo, max(v) hi, count(*) n FROM v),
g AS (SELECT range AS point, lo + (hi - lo) * range / 63 AS x FROM range(0, 64), s)
SELECT CAST(point AS INTEGER) AS point, x,
       sum(exp(-(((x - v) / 0.1) ^ 2) / 2)) / (any_value(n) * 0.1 * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY point, x
"""

# Trip origins per 0.01-degree grid cell.
TRIP_ORIGIN_CLUSTERS_SQL = r"""
SELECT CAST(floor(start_station_latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(start_station_longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS trips, count(DISTINCT start_station_id) AS stations,
       avg(start_station_latitude) AS mean_lat, avg(start_station_longitude) AS mean_lon
FROM trip_log WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
GROUP BY 1, 2
"""

# Valid, missing and error counts of every trip column.
_TRIP_RULES_SQL = {
    "tripduration": ("tripduration IS NULL", "tripduration <= 0"),
    "starttime": ("starttime IS NULL", "false"),
    "stoptime": ("stoptime IS NULL", "stoptime < starttime"),
    "start_station_id": ("start_station_id IS NULL", "start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)"),
    "start_station_name": ("start_station_name IS NULL OR trim(start_station_name) = ''", "false"),
    "start_station_latitude": ("start_station_latitude IS NULL", "false"),
    "start_station_longitude": ("start_station_longitude IS NULL", "false"),
    "end_station_id": ("end_station_id IS NULL", "end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)"),
    "end_station_name": ("end_station_name IS NULL OR trim(end_station_name) = ''", "false"),
    "end_station_latitude": ("end_station_latitude IS NULL", "false"),
    "end_station_longitude": ("end_station_longitude IS NULL", "false"),
    "bikeid": ("bikeid IS NULL", "false"),
    "usertype": ("usertype IS NULL OR trim(usertype) = ''", "false"),
    "birth_year": ("birth_year IS NULL OR trim(birth_year) = ''", "NOT regexp_full_match(birth_year, '[0-9]{4}')"),
    "gender": ("gender IS NULL", "gender NOT IN (0, 1, 2)"),
    "source_file": ("source_file IS NULL OR trim(source_file) = ''", "false"),
}
TRIP_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE NOT ({m}) AND NOT coalesce({e}, false)) AS valid,
       count(*) FILTER (WHERE {m}) AS missing,
       count(*) FILTER (WHERE NOT ({m}) AND coalesce({e}, false)) AS error
FROM trip_log""" for c, (m, e) in _TRIP_RULES_SQL.items())

# Valid, missing and error counts of the feature table's columns.
_FEATURE_RULES_SQL = {
    "period": ("period IS NULL OR trim(period) = ''", "false"),
    "weekday": ("weekday IS NULL OR trim(weekday) = ''", "false"),
    "n_temp": ("n_temp IS NULL", "n_temp < 0 OR n_temp > 1"),
    "n_humidity": ("n_humidity IS NULL", "n_humidity < 0 OR n_humidity > 1"),
    "n_wind": ("n_wind IS NULL", "n_wind < 0 OR n_wind > 1"),
    "station_id": ("station_id IS NULL", "false"),
    "demand": ("demand IS NULL", "demand < 1"),
}
FEATURE_QUALITY_PROFILE_SQL = f"WITH f AS ({DEMAND_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE NOT ({m}) AND NOT coalesce({e}, false)) AS valid,
       count(*) FILTER (WHERE {m}) AS missing,
       count(*) FILTER (WHERE NOT ({m}) AND coalesce({e}, false)) AS error
FROM f""" for c, (m, e) in _FEATURE_RULES_SQL.items())

# Top six values of each categorical feature column and of demand.
TOP_FEATURE_VALUES_SQL = f"WITH f AS ({DEMAND_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c} IS NULL, {c}) AS INTEGER) AS rank,
       CAST({c} AS VARCHAR) AS value, count(*) AS rows
FROM f GROUP BY {c}) WHERE rank <= 6""" for c in ["period", "weekday", "station_id", "demand"])

# Distinct values and cardinality of each categorical feature column.
DISTINCT_CATEGORIES_SQL = f"WITH f AS ({DEMAND_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows,
       (SELECT count(DISTINCT {c}) FROM f) AS cardinality
FROM f GROUP BY {c}""" for c in ["period", "weekday", "station_id"])


# Six equal-width bins per numeric feature column, all bins present, the maximum in bin 6.
FEATURE_HISTOGRAMS_SQL = f"WITH f AS ({DEMAND_FEATURES_SQL}),\n" + "v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM f" for c in FEATURE_NUMERIC) + """),
c AS (SELECT DISTINCT column_name FROM v),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY 1),
b AS (SELECT column_name, unnest(range(1, 7)) AS bin FROM c),
n AS (SELECT v.column_name,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 6)) AS INTEGER) + 1, 6) END AS bin,
             count(*) AS rows
      FROM v JOIN r USING (column_name) WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 6) AS lower,
       lo + b.bin * ((hi - lo) / 6) AS upper, coalesce(n.rows, 0) AS rows
FROM b LEFT JOIN r USING (column_name) LEFT JOIN n USING (column_name, bin)
"""


def _weather(spark, data_dir):
    return read_table(spark, data_dir, "weather_readings")


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "trip_log")


def weather_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, missing and error counts for every column of the raw weather file."""
    rules = {}
    for c in WEATHER_COLUMNS:
        err = ~N.is_plain_number(c) if c in WEATHER_NUMERIC_TEXT else F.lit(False)
        rules[c] = (N.is_blank(c), err)
    return P.quality_profile(_weather(spark, data_dir), rules)


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, missing and error counts for every trip column.

    Station ids are checked against the distinct ids of the station list with
    two left joins; the list is broadcast when its counted size allows, so the
    trip side is never shuffled by a busy station.
    """
    trips = _trips(spark, data_dir)
    known = broadcast_if_small(read_table(spark, data_dir, "stations").select("station_id").where(
        F.col("station_id").isNotNull()).distinct())
    t = (trips.join(known.select(F.col("station_id").alias("_s"), F.lit(True).alias("_start_known")),
                    F.col("start_station_id") == F.col("_s"), "left").drop("_s")
         .join(known.select(F.col("station_id").alias("_e"), F.lit(True).alias("_end_known")),
               F.col("end_station_id") == F.col("_e"), "left").drop("_e"))
    text_cols = {"start_station_name", "end_station_name", "usertype", "birth_year", "source_file"}
    errors = {
        "tripduration": F.col("tripduration") <= 0,
        "stoptime": F.col("stoptime") < F.col("starttime"),
        "start_station_id": F.col("_start_known").isNull(),
        "end_station_id": F.col("_end_known").isNull(),
        "birth_year": ~F.col("birth_year").rlike(r"^[0-9]{4}$"),
        "gender": ~F.col("gender").isin(0, 1, 2),
    }
    rules = {}
    for c in trips.columns:
        missing = N.is_blank(c) if c in text_cols else F.col(c).isNull()
        rules[c] = (missing, errors.get(c, F.lit(False)))
    return P.quality_profile(t, rules)


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, missing and error counts for every feature-table column before encoding."""
    f = feature_table(spark, data_dir)
    rules = {"period": (N.is_blank("period"), F.lit(False)),
             "weekday": (N.is_blank("weekday"), F.lit(False))}
    for c in ["n_temp", "n_humidity", "n_wind"]:
        rules[c] = (F.col(c).isNull(), (F.col(c) < 0) | (F.col(c) > 1))
    rules["station_id"] = (F.col("station_id").isNull(), F.lit(False))
    rules["demand"] = (F.col("demand").isNull(), F.col("demand") < 1)
    return P.quality_profile(f, rules)


def weather_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, quartiles, max, mean and deviation of the cleaned weather measures."""
    return P.numeric_profile(W.clean_readings(_weather(spark, data_dir)), ["temp_f", "humidity", "wind_mph"])


def trip_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, quartiles, max, mean and deviation of each numeric trip column."""
    return P.numeric_profile(_trips(spark, data_dir), TRIP_NUMERIC)


def extract_numeric_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Numeric profile of each monthly extract, and of all together, from profiles that are stored once.

    Only extracts that ``store`` doesn't have yet are read. The rows over all extracts, whose
    ``source_file`` is null, come from the stored profiles alone.
    """
    store = store or new_work_dir(spark, "extract_profiles")
    known = S.read_profiles(spark, store).select("source_file").distinct()
    S.add_profiles(_trips(spark, data_dir).join(F.broadcast(known), "source_file", "left_anti"), store, TRIP_NUMERIC)
    return S.combined_profiles(S.read_profiles(spark, store))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of trip duration (rank error far below 1% of the count)."""
    return P.approx_quantiles(_trips(spark, data_dir), "tripduration", PROBABILITIES)


def weather_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, cardinality and most common value of the weather file's text columns."""
    return P.text_profile(_weather(spark, data_dir), ["station", "station_name", "reporttpye"])


def top_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six most frequent raw texts of each weather measure, blanks and nulls included."""
    return P.top_values(_weather(spark, data_dir),
                        ["hourlydrybulbtempf", "hourlyrelativehumidity", "hourlywindspeed"])


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six most frequent start stations, a missing station counting as a value."""
    top = P.top_values(_trips(spark, data_dir), ["start_station_id"], k=6, numeric={"start_station_id"})
    return top.select("rank", F.col("value").cast("bigint").alias("start_station_id"),
                      F.col("rows").alias("trips"))


def top_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six most frequent values of period, weekday, station and demand in the feature table."""
    return P.top_values(feature_table(spark, data_dir), ["period", "weekday", "station_id", "demand"],
                        numeric={"station_id", "demand"})


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, their rows and each column's cardinality for the categorical features."""
    return P.distinct_values(feature_table(spark, data_dir), ["period", "weekday", "station_id"])


def _log_durations(spark, data_dir) -> DataFrame:
    return _trips(spark, data_dir).where(F.col("tripduration") > 0).select(
        N.safe_ln("tripduration").alias("v"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width bins of log trip duration with their counts."""
    h = P.histogram(_log_durations(spark, data_dir), "v", 6)
    return h.select("bin", "lower", "upper", F.col("count").alias("trips"))


def outlier_filter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-duration counts per shared bin before and after removing long-trip outliers."""
    h = P.histogram(_log_durations(spark, data_dir), "v", 6,
                    extra={"after": F.col("v") < LOG_DURATION_LIMIT})
    return h.select("bin", "lower", "upper", F.col("count").alias("before"), "after")


def log_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log trip duration on 64 grid points (bandwidth 0.1)."""
    return P.gaussian_density(_log_durations(spark, data_dir), "v", 64, 0.1)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width bins for each numeric feature column.

    The ranges of all four columns come from one aggregate, and the counts of
    all four from one pass over the table.
    """
    f = feature_table(spark, data_dir)
    rng = f.agg(*[e for c in FEATURE_NUMERIC for e in (F.min(c).alias(c + "_lo"), F.max(c).alias(c + "_hi"))]).first()
    spark_ = f.sparkSession
    bounds, bins = [], []
    for c in FEATURE_NUMERIC:
        lo, hi = rng[c + "_lo"], rng[c + "_hi"]
        lo = None if lo is None else float(lo)
        hi = None if hi is None else float(hi)
        for b in range(1, 7):
            if lo is None:
                bounds.append((c, b, None, None))
            else:
                w = (hi - lo) / 6
                bounds.append((c, b, lo + (b - 1) * w, lo + b * w))
        idx = F.lit(None).cast("int") if lo is None else P.bin_index(F.col(c).cast("double"), lo, hi, 6)
        bins.append(F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), idx).alias("bin")))
    long = f.select(F.explode(F.array(*bins)).alias("x")).select("x.*").where(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    frame = spark_.createDataFrame(bounds, "column_name string, bin int, lower double, upper double")
    return (frame.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def trip_origin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip origins grouped into 0.01-degree map cells with counts, stations and centroids."""
    return P.grid_clusters(_trips(spark, data_dir), "start_station_latitude", "start_station_longitude",
                           0.01, key="start_station_id")
