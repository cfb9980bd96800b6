"""Category lists, slot lookups and full-width one-hot feature vectors.

A vector's layout is: period slots, weekday slots, the three weather
measures, then station slots. Lists are small (one entry per category, the
model's input width), so their layout is read to the driver once; the
per-row lookups are joins against the lists, which the optimizer broadcasts
after checking their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridecast.functions.timebuckets import WEEKDAY_NAMES

PERIOD, DAY, STATION = "time_bucket", "day", "station_id"
FITTED_NAMES = {"period": PERIOD, "weekday": DAY, "station_id": STATION}

# Largest list the encoder accepts; a wider input layer is not a model this library trains.

# Lists with at most this many entries are broadcast to the lookup joins (a few tens of MB at most).
MAX_BROADCAST_ENTRIES = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Slot offsets of a vector layout."""
    periods: int
    days: int
    stations: int

    @property
    def day_offset(self) -> int:
        return self.periods

    @property
    def weather_offset(self) -> int:
        return self.periods + self.days

    @property
    def station_offset(self) -> int:
        return self.periods + self.days + 3

    @property
    def width(self) -> int:
        return self.periods + self.days + 3 + self.stations

    @property
    def entries(self) -> int:
        return self.periods + self.days + self.stations


def supplied_slots(lists: DataFrame) -> DataFrame:
    """Supplied lists ``(feature, position, value)`` as ``(feature, value, slot)``.

    Exact copies are dropped; ``slot`` is the entry's 0-based rank by position
    within its feature, so gaps in the positions do not shift the layout.
    """
    uniq = lists.select("feature", "position", "value").dropDuplicates(["feature", "position"])
    w = Window.partitionBy("feature").orderBy("position")
    return uniq.withColumn("slot", (F.row_number().over(w) - 1).cast("int")).select("feature", "value", "slot")


def fitted_slots(vocab: DataFrame) -> DataFrame:
    """Fitted lists ``(feature, value, idx)`` in the same ``(feature, value, slot)`` form."""
    names = F.create_map(*[x for k, v in FITTED_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return vocab.select(F.coalesce(F.element_at(names, F.col("feature")), F.col("feature")).alias("feature"),
                        "value", F.col("idx").cast("int").alias("slot"))


def layout_of(slots: DataFrame) -> Layout:
    """Count the entries per feature (one small collected aggregate)."""
    counts = {r["feature"]: r["n"] for r in
              slots.groupBy("feature").agg(F.max(F.col("slot") + 1).alias("n")).collect()}
    return Layout(int(counts.get(PERIOD, 0) or 0), int(counts.get(DAY, 0) or 0),
                  int(counts.get(STATION, 0) or 0))


def station_number(value: Column) -> Column:
    """A station value read as a number (``67.0`` -> 67.0); unreadable text such as ERROR.0 gives null."""
    t = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def text_lookup(slots: DataFrame, feature: str, name: str) -> DataFrame:
    """``(value, <name>)``: the lowest slot of each distinct text value of one feature."""
    return (slots.where(F.col("feature") == feature).groupBy("value")
            .agg(F.min("slot").alias(name)).withColumnRenamed("value", f"{name}_value"))


def number_lookup(slots: DataFrame, feature: str, name: str) -> DataFrame:
    """``(number, <name>)``: the lowest slot of each numeric value of one feature."""
    return (slots.where(F.col("feature") == feature)
            .select(station_number(F.col("value")).alias(f"{name}_value"), "slot")
            .where(F.col(f"{name}_value").isNotNull())
            .groupBy(f"{name}_value").agg(F.min("slot").alias(name)))


def attach_slots(df: DataFrame, slots: DataFrame, period: Column, day: Column, station: Column,
                 on_unknown: str = "zeros", entries: int | None = None) -> DataFrame:
    """Add ``p_slot``, ``d_slot`` and ``s_slot`` (within-feature slots, null when unmatched).

    Period and weekday match by exact text, the station by numeric value.
    ``on_unknown`` decides what a value missing from its list does: ``zeros``
    leaves its slot null (the vector gets no 1 there), ``raise`` fails the job.
    A null value never raises.

    ``entries`` is the counted size of the lists (a layout's width minus the
    three measures). When it is known and at most ``MAX_BROADCAST_ENTRIES``,
    the lookups are broadcast, so a value that most rows share (one busy
    station) never concentrates rows in one shuffle partition. Otherwise the
    optimizer picks the join from its own size estimates.
    """
    if on_unknown not in ("zeros", "raise"):
        raise ValueError(f"on_unknown must be 'zeros' or 'raise', not {on_unknown!r}")
    out = (df.withColumn("_p", period).withColumn("_d", day)
           .withColumn("_s", station.cast("double")))
    p = text_lookup(slots, PERIOD, "p_slot")
    d = text_lookup(slots, DAY, "d_slot")
    s = number_lookup(slots, STATION, "s_slot")
    if entries is not None and entries <= MAX_BROADCAST_ENTRIES:
        p, d, s = F.broadcast(p), F.broadcast(d), F.broadcast(s)
    out = out.join(p, out["_p"] == p["p_slot_value"], "left").drop("p_slot_value")
    out = out.join(d, out["_d"] == d["d_slot_value"], "left").drop("d_slot_value")
    out = out.join(s, out["_s"] == s["s_slot_value"], "left").drop("s_slot_value")
    if on_unknown == "raise":
        for value, slot, name in (("_p", "p_slot", PERIOD), ("_d", "d_slot", DAY), ("_s", "s_slot", STATION)):
            unknown = F.col(value).isNotNull() & F.col(slot).isNull()
            message = F.concat(F.lit(f"unknown {name}: "), F.col(value).cast("string"))
            out = out.withColumn(slot, F.when(unknown, F.raise_error(message).cast("int")).otherwise(F.col(slot)))
    return out.drop("_p", "_d", "_s")


def _one_hot_block(slot: Column, n: int) -> Column:
    """``n`` floats with a 1 at ``slot`` (0-based); a null or out-of-range slot gives all zeros."""
    zero = F.lit(0.0).cast("float")
    if n == 0:
        return F.array_repeat(zero, 0)
    ok = slot.isNotNull() & (slot >= 0) & (slot < n)
    hot = F.concat(F.array_repeat(zero, slot), F.array(F.lit(1.0).cast("float")),
                   F.array_repeat(zero, F.lit(n - 1) - slot))
    return F.when(ok, hot).otherwise(F.array_repeat(zero, n))


def dense_vector(layout: Layout, p_slot: Column, d_slot: Column, s_slot: Column,
                 t: Column, h: Column, w: Column) -> Column:
    """Full-width float vector: 1 at the matched slots, the measures in the weather slots, 0 elsewhere.

    Built by concatenating repeated zeros around each hot slot, which stays in
    generated code instead of evaluating a lambda for every slot of every row.
    """
    measures = F.array(t.cast("float"), h.cast("float"), w.cast("float"))
    return F.concat(_one_hot_block(p_slot, layout.periods), _one_hot_block(d_slot, layout.days),
                    measures, _one_hot_block(s_slot, layout.stations))


# ---------------------------------------------------------------- fitted lists


def period_order(label: Column) -> Column:
    """Start hour of a period label such as ``10PM-12AM`` (22), for sorting."""
    h = F.regexp_extract(label, r"^(\d{1,2})(AM|PM)", 1).cast("int")
    pm = F.regexp_extract(label, r"^(\d{1,2})(AM|PM)", 2) == "PM"
    return h % 12 + F.when(pm, 12).otherwise(0)


def fit_vocabulary(features: DataFrame) -> DataFrame:
    """Ordered lists ``(feature, value, idx)`` fitted from a feature table.

    Periods are ordered by start hour, weekdays Sun..Sat, stations by ascending
    id (written as decimal digits); null values get no entry.
    """
    day_rank = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("weekday"))
    long = features.select(F.explode(F.array(
        F.struct(F.lit("period").alias("feature"), F.col("period").alias("value"),
                 period_order(F.col("period")).cast("double").alias("k")),
        F.struct(F.lit("weekday").alias("feature"), F.col("weekday").alias("value"),
                 F.when(day_rank > 0, day_rank).cast("double").alias("k")),
        F.struct(F.lit("station_id").alias("feature"), F.col("station_id").cast("string").alias("value"),
                 F.col("station_id").cast("double").alias("k")),
    )).alias("x")).select("x.*").where(F.col("value").isNotNull())
    distinct = long.groupBy("feature", "value").agg(F.min("k").alias("k"))
    w = Window.partitionBy("feature").orderBy(F.asc_nulls_last("k"), "value")
    return distinct.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def one_hot_classes(values: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct values of ``col`` in ascending order as classes ``(value, class_idx)`` and their count."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    classes = distinct.withColumn("class_idx", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    n = classes.count()
    return classes, n


def supplied_lists(spark: SparkSession, lists: DataFrame) -> tuple[DataFrame, Layout]:
    """Slots and layout of a supplied list table."""
    slots = supplied_slots(lists)
    return slots, layout_of(slots)
