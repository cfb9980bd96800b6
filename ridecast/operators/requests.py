"""Scoring requests: JSON parsing with stable error codes, encoding, prediction and responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.numbers import ceil_long
from ridecast.operators import encoding as E

TEXT_FIELDS = ["time_bucket", "day", "station_id"]
MEASURE_FIELDS = ["dry_bulb_temp", "relative_humidity", "hourly_wind_speed"]
REQUIRED_FIELDS = TEXT_FIELDS + MEASURE_FIELDS

MALFORMED, MISSING_FIELD, BAD_MEASURE, UNKNOWN_VALUE = "malformed", "missing_field", "bad_measure", "unknown_value"

# A JSON number, or a quoted one, after trimming.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _measure(text: Column) -> Column:
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the six request fields and an ``error`` code to each row.

    A body that is not a JSON object is ``malformed`` (all fields null); an
    absent field gives ``missing_field``; a null or non-numeric measure gives
    ``bad_measure``. Text fields keep their JSON text (``67.0`` stays ``67.0``).
    """
    keys = F.json_object_keys(F.col(body))
    schema = ", ".join(f"{f} string" for f in REQUIRED_FIELDS)
    parsed = F.from_json(F.col(body), schema)
    # The JSON functions stop at the end of the first value, so text after it only shows inside another value.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"b":'), F.col(body), F.lit("}"))).isNotNull()
    malformed = keys.isNull() | ~F.coalesce(alone, F.lit(False)) | ~closed
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | ~F.array_contains(keys, F.lit(f))
    out = df.withColumn("_keys_ok", ~malformed).withColumn("_missing", missing).withColumn("_j", parsed)
    fields = {f: F.when(F.col("_keys_ok"), F.col(f"_j.{f}")) for f in TEXT_FIELDS}
    fields.update({f: F.when(F.col("_keys_ok"), _measure(F.col(f"_j.{f}"))) for f in MEASURE_FIELDS})
    out = out.withColumns(fields)
    bad = F.lit(False)
    for f in MEASURE_FIELDS:
        bad = bad | F.col(f).isNull()
    error = (F.when(~F.col("_keys_ok"), F.lit(MALFORMED))
             .when(F.col("_missing"), F.lit(MISSING_FIELD))
             .when(bad, F.lit(BAD_MEASURE)))
    return out.withColumn("error", error).drop("_keys_ok", "_missing", "_j")


def encode_requests(parsed: DataFrame, slots: DataFrame, entries: int | None = None) -> DataFrame:
    """Attach list slots to parsed requests; a failed lookup becomes ``unknown_value``.

    ``entries`` is the counted list size, which lets the lookups be broadcast.
    """
    station_num = E.station_number(F.col("station_id"))
    enc = E.attach_slots(parsed, slots, F.col("time_bucket"), F.col("day"), station_num, entries=entries)
    unknown = F.col("p_slot").isNull() | F.col("d_slot").isNull() | F.col("s_slot").isNull()
    return enc.withColumn("error", F.coalesce(F.col("error"), F.when(unknown, F.lit(UNKNOWN_VALUE))))


def respond(df: DataFrame, raw: Column) -> DataFrame:
    """Add ``raw_prediction``, ``prediction`` (ceiling, unclamped) and the JSON ``response``.

    A row with an error gets null predictions and a null response.
    """
    ok = F.col("error").isNull()
    out = df.withColumn("raw_prediction", F.when(ok, raw))
    out = out.withColumn("prediction", ceil_long(F.col("raw_prediction")))
    resp = F.to_json(F.struct(F.col("raw_prediction").cast("float").cast("string").alias("raw_result"),
                              F.col("prediction").alias("prediction")))
    return out.withColumn("response", F.when(ok, resp))
