"""Weather jobs: typing, time parsing, bucket keys and bucket conditions.

Every job takes ``(spark, data_dir)``, reads ``weather_readings`` from that
folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.functions import timebuckets as T
from ridecast.operators import weather as W
from ridecast.operators.cells import cell_counts, convert_cells, marked_cells
from ridecast.operators.demand import condition_features as build_conditions
from ridecast.session import new_work_dir, read_table
from ridecast.sources.files import write_parquet

log = logging.getLogger("ridecast")

# Reading times: month/day/year hour:minute, one- or two-digit fields, two-digit minutes.
PARSE_WEATHER_TIMES_SQL = r"""
SELECT date,
       CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(date, '%m/%d/%Y %H:%M') END AS reading_time
FROM weather_readings
"""

# Date text split on its first space.
SPLIT_WEATHER_DATE_SQL = r"""
SELECT date,
       CASE WHEN date IS NULL THEN NULL
            WHEN strpos(date, ' ') = 0 THEN date
            ELSE substr(date, 1, strpos(date, ' ') - 1) END AS date_1,
       CASE WHEN strpos(date, ' ') = 0 THEN NULL
            ELSE substr(date, strpos(date, ' ') + 1) END AS date_2
FROM weather_readings
"""

# Hourly FM-15 rows whose three measures are plain numbers, with parsed times.
CLEAN_WEATHER_READINGS_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(date, '%m/%d/%Y %H:%M') END AS reading_time,
         trim(hourlydrybulbtempf) AS t, trim(hourlyrelativehumidity) AS h, trim(hourlywindspeed) AS w
  FROM weather_readings WHERE reporttpye = 'FM-15')
SELECT reading_time, CAST(t AS DOUBLE) AS temp_f, CAST(h AS DOUBLE) AS humidity,
       CAST(w AS DOUBLE) AS wind_mph
FROM t
WHERE reading_time IS NOT NULL
  AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(h, '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(w, '[+-]?[0-9]+(\.[0-9]+)?')
"""

# Hourly FM-15 reports per measure column with an error cell and with a missing cell.
WEATHER_DROP_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> ''
                        AND NOT regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')) AS error_rows,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS missing_rows
FROM weather_readings WHERE reporttpye = 'FM-15'""" for c in ["hourlydrybulbtempf", "hourlyrelativehumidity",
                                                              "hourlywindspeed"])

# Period label and date-period key of each parsed FM-15 report.
WEATHER_BUCKET_KEYS_SQL = r"""
WITH t AS (
  SELECT date, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                    THEN try_strptime(date, '%m/%d/%Y %H:%M') END AS ts
  FROM weather_readings WHERE reporttpye = 'FM-15'),
b AS (SELECT date, ts, hour(ts) - hour(ts) % 2 AS h FROM t WHERE ts IS NOT NULL),
l AS (SELECT date, ts,
        CAST(((h + 11) % 12) + 1 AS VARCHAR) || CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END || '-' ||
        CAST((((h + 2) % 24 + 11) % 12) + 1 AS VARCHAR) || CASE WHEN (h + 2) % 24 < 12 THEN 'AM' ELSE 'PM' END
        AS period
      FROM b)
SELECT date, period, strftime(ts, '%b %d, %Y') || ' ' || period AS bucket_key FROM l
"""

# Plain bucket means, min-max scaled over all buckets.
CONDITION_FEATURES_SQL = r"""
WITH c AS (""" + CLEAN_WEATHER_READINGS_SQL + r"""),
m AS (SELECT date_trunc('hour', reading_time) - to_hours(CAST(hour(reading_time) % 2 AS BIGINT)) AS bucket_start,
             avg(temp_f) AS temp_mean, avg(humidity) AS humidity_mean, avg(wind_mph) AS wind_mean
      FROM c GROUP BY 1),
s AS (SELECT min(temp_mean) a1, max(temp_mean) b1, min(humidity_mean) a2, max(humidity_mean) b2,
             min(wind_mean) a3, max(wind_mean) b3 FROM m)
SELECT bucket_start, temp_mean, humidity_mean, wind_mean,
       CASE WHEN b1 > a1 THEN (temp_mean - a1) / (b1 - a1) END AS n_temp,
       CASE WHEN b2 > a2 THEN (humidity_mean - a2) / (b2 - a2) END AS n_humidity,
       CASE WHEN b3 > a3 THEN (wind_mean - a3) / (b3 - a3) END AS n_wind
FROM m, s
"""


# Per report type: reports (distinct date texts), those delivered more than once, and those whose copies differ.
WEATHER_CORRECTIONS_SQL = r"""
WITH g AS (SELECT reporttpye, date, count(*) AS copies,
                  count(DISTINCT {'t': hourlydrybulbtempf, 'h': hourlyrelativehumidity, 'w': hourlywindspeed}) AS versions
           FROM weather_readings GROUP BY 1, 2)
SELECT reporttpye, count(*) AS reports, count(*) FILTER (WHERE copies > 1) AS repeated,
       count(*) FILTER (WHERE versions > 1) AS corrected
FROM g GROUP BY 1
"""

# The last delivery of each report.
LATEST_WEATHER_REPORTS_SQL = """
SELECT * FROM weather_deliveries
QUALIFY row_number() OVER (PARTITION BY station, date, reporttpye ORDER BY delivery_seq DESC) = 1
"""

_VALUES = {c: f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim({c}) AS DOUBLE) END"
           for c in ("hourlydrybulbtempf", "hourlyrelativehumidity", "hourlywindspeed", "hourlyprecip", "hourlyvisibility")}
_ERRORS = ", ".join(f"CASE WHEN trim({c}) <> '' AND ({value}) IS NULL THEN {{part}}{c}{{part}} END" for c, value in
                    {"date": "t.reading_time", **_VALUES}.items())
# The whole weather file, typed, with the names and texts of the cells that have no value.
LOAD_WEATHER_REPORTS_SQL = f"""
SELECT station, station_name, t.reading_time, reporttpye, {", ".join(_VALUES.values())},
       list_filter([{_ERRORS.format(part="'")}], lambda c: c IS NOT NULL) AS error_columns,
       list_filter([{_ERRORS.format(part="")}], lambda c: c IS NOT NULL) AS error_texts
FROM weather_readings JOIN (SELECT DISTINCT * FROM ({PARSE_WEATHER_TIMES_SQL})) t USING (date)
"""


def parse_weather_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather date text with its zoneless reading time (null when it does not parse)."""
    raw = read_table(spark, data_dir, "weather_readings")
    return raw.select("date", T.parse_reading_time("date").alias("reading_time"))


def split_weather_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather date text split on its first space into date and time parts."""
    raw = read_table(spark, data_dir, "weather_readings")
    d1, d2 = T.split_first("date", " ")
    return raw.select("date", d1.alias("date_1"), d2.alias("date_2"))


def clean_weather_readings(spark: SparkSession, data_dir: str, drops: Observation | None = None) -> DataFrame:
    """Typed hourly readings. An observation passed as ``drops`` gets the per-column drop counts when the result is computed."""
    return W.clean_readings(read_table(spark, data_dir, "weather_readings"), drops)


def weather_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reports dropped during cleaning, per measure, for an error and a missing cell."""
    return W.weather_drop_counts(read_table(spark, data_dir, "weather_readings"))


# The text columns of the weather file that hold a time or a number, and the names of their typed values.
TYPED_COLUMNS = {"date": "reading_time", **W.MEASURES, "hourlyprecip": "precip", "hourlyvisibility": "visibility"}


def load_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole weather file as a typed table that keeps the text of each cell that could not be converted.

    The table is written once. Its export as CSV, with NA for missing and ERROR for erroneous
    cells, and its counts of both read the typed table.
    """
    raw = read_table(spark, data_dir, "weather_readings").select("station", "station_name", "date", "reporttpye", *list(TYPED_COLUMNS)[1:])
    values = {name: T.parse_reading_time(name) if name == "date" else N.to_number(name) for name in TYPED_COLUMNS}
    root = new_work_dir(spark, "weather_reports")
    write_parquet(convert_cells(raw, {name: (typed, values[name]) for name, typed in TYPED_COLUMNS.items()}), f"{root}/reports")
    reports = spark.read.parquet(f"{root}/reports")
    sources = {typed: name for name, typed in TYPED_COLUMNS.items()}
    marked_cells(reports, sources).write.option("header", True).csv(f"{root}/export")
    log.info("weather reports written to %s; cells: %s", root, cell_counts(reports, sources).collect())
    return reports


def weather_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a report arrives again, and how often the later copy changes a measure.

    Reports are keyed by report type and date text. ``repeated`` counts keys
    delivered more than once; ``corrected`` counts keys whose copies disagree
    in temperature, humidity or wind text. Both feed the bucket means, so a
    rising share of corrections is worth watching.
    """
    raw = read_table(spark, data_dir, "weather_readings")
    version = F.struct("hourlydrybulbtempf", "hourlyrelativehumidity", "hourlywindspeed")
    per_key = (raw.groupBy("reporttpye", "date")
               .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions")))
    return (per_key.groupBy("reporttpye")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reports"),
                 F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated"),
                 F.count_if(F.col("versions") > 1).cast("bigint").alias("corrected")))


def latest_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weather report: its last delivery, which wins as a whole, blank cells included."""
    feed = read_table(spark, data_dir, "weather_deliveries")
    report = ["station", "date", "reporttpye"]
    version = F.struct("delivery_seq", *[c for c in feed.columns if c not in [*report, "delivery_seq"]])
    return feed.groupBy(*report).agg(F.max(version).alias("last")).select(*report, "last.*").select(*feed.columns)


def weather_bucket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period label and date-period key of every parseable hourly report."""
    raw = read_table(spark, data_dir, "weather_readings")
    parsed = (W.hourly_reports(raw)
              .select("date", T.parse_reading_time("date").alias("ts"))
              .where(F.col("ts").isNotNull()))
    return parsed.select("date", T.period_label("ts").alias("period"),
                         T.bucket_key("ts").alias("bucket_key"))


def condition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, humidity and wind per two-hour bucket, min-max scaled over all buckets."""
    raw = read_table(spark, data_dir, "weather_readings")
    table, stats = build_conditions(W.clean_readings(raw))
    log.info("condition scaling statistics: %s", stats)
    return table
