"""Cleaning of raw airfield weather reports (every field arrives as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridecast.functions import numbers as N
from ridecast.functions.timebuckets import parse_reading_time

# Raw measure columns and the names of their parsed values.
MEASURES = {
    "hourlydrybulbtempf": "temp_f",
    "hourlyrelativehumidity": "humidity",
    "hourlywindspeed": "wind_mph",
}

HOURLY_REPORT = "FM-15"


def hourly_reports(raw: DataFrame, report_type: str = HOURLY_REPORT) -> DataFrame:
    """Rows whose report type equals ``report_type`` exactly (case and spaces matter)."""
    return raw.where(F.col("reporttpye") == report_type)


def drop_count_columns(measures=MEASURES) -> list:
    """Aggregates counting, per measure, hourly rows with an error cell and with a missing cell."""
    exprs = []
    for raw in measures:
        state = N.cell_state(raw)
        exprs.append(F.count_if(state == N.ERROR).alias(f"{raw}_error"))
        exprs.append(F.count_if(state == N.MISSING).alias(f"{raw}_missing"))
    return exprs


def clean_readings(raw: DataFrame, observation: Observation | None = None,
                   measures: dict[str, str] = MEASURES) -> DataFrame:
    """Typed hourly readings: FM-15 rows whose measures are all valid plain numbers.

    A blank measure is missing and any other non-number (``41s``, ``M``, ``*``,
    ``VRB``) an error; either drops the row, as does a date that does not parse.
    Repeated rows and late corrections all stay. When ``observation`` is given
    it collects, while the job runs, the per-column counts of rows dropped for an
    error cell and for a missing cell.
    """
    hourly = hourly_reports(raw)
    if observation is not None:
        hourly = hourly.observe(observation, *drop_count_columns(measures))
    typed = hourly.select(
        parse_reading_time("date").alias("reading_time"),
        *[N.to_number(raw_col).alias(name) for raw_col, name in measures.items()],
    )
    keep = F.col("reading_time").isNotNull()
    for name in measures.values():
        keep = keep & F.col(name).isNotNull()
    return typed.where(keep)


def weather_drop_counts(raw: DataFrame, measures: dict[str, str] = MEASURES) -> DataFrame:
    """Per measure column: hourly rows dropped for an error cell and for a missing cell."""
    hourly = hourly_reports(raw)
    stack = F.explode(F.array(*[
        F.struct(F.lit(raw_col).alias("column_name"), N.cell_state(raw_col).alias("state"))
        for raw_col in measures
    ])).alias("c")
    return (hourly.select(stack).select("c.*")
            .groupBy("column_name")
            .agg(F.count_if(F.col("state") == N.ERROR).cast("bigint").alias("error_rows"),
                 F.count_if(F.col("state") == N.MISSING).cast("bigint").alias("missing_rows")))
