"""Time parsing, two-hour buckets and their text labels.

All times are zoneless (``timestamp_ntz``). Labels are built from calendar
fields with arithmetic rather than locale- or zone-dependent formatting, so the
result never depends on the session time zone or a daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names in the order of dayofweek(): 1 = Sunday .. 7 = Saturday.
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# month/day/year hour:minute with one- or two-digit month, day and hour.
READING_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

# The last run of letters, digits, dots and hyphens in a date-period key.
LAST_TOKEN_PATTERN = r"[A-Za-z0-9.\-]+"

# A date-period key starts with "Mon dd, yyyy".
KEY_DATE_PATTERN = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name_at(names: list[str], index: Column) -> Column:
    """The 1-based ``index``-th name; a null index gives null.

    ``element_at`` on a literal array is not relied on for a null index,
    which generated code may resolve to the last element.
    """
    return F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), index))


def parse_reading_time(text) -> Column:
    """Parse ``M/d/yyyy H:mm`` text into a zoneless timestamp; bad text or dates give null."""
    t = _col(text)
    parts = [F.regexp_extract(t, READING_TIME_PATTERN, i) for i in range(1, 6)]
    matched = t.rlike(READING_TIME_PATTERN)
    y, mo, d, h, mi = (p.cast("int") for p in (parts[2], parts[0], parts[1], parts[3], parts[4]))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0))
    return F.when(matched, ts)


def parse_datetime(text, formats: list[str]) -> Column:
    """Parse text with the first matching of several zoneless datetime patterns.

    Each pattern is tried with an explicit ``+0000`` offset, so the text is
    read as a UTC instant, and the instant's microseconds are added to a
    zoneless epoch. No step consults the session time zone, so a wall time
    in a daylight-saving gap or overlap of that zone keeps its value. The
    patterns themselves must not contain a zone.
    """
    t = _col(text)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    tries = []
    for fmt in formats:
        instant = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(fmt + " Z"))
        tries.append(F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))
    return F.coalesce(*tries)


def bucket_start(ts, hours: int = 2) -> Column:
    """Start of the ``hours``-long bucket holding ``ts``: the date at hour h - h % hours.

    Buckets are half-open, so 02:00 opens the 02:00-04:00 bucket.
    """
    t = _col(ts)
    h = F.hour(t)
    return F.try_make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), h - h % hours, F.lit(0), F.lit(0)
    )


def _hour_label(h: Column) -> Column:
    """0 -> 12AM, 2 -> 2AM, 12 -> 12PM, 22 -> 10PM (hour taken modulo 24)."""
    hh = h % 24
    twelve = (hh + 11) % 12 + 1
    return F.concat(twelve.cast("string"), F.when(hh < 12, F.lit("AM")).otherwise(F.lit("PM")))


def period_label(ts, hours: int = 2) -> Column:
    """Two-hour period of ``ts`` as ``12AM-2AM`` ... ``10PM-12AM`` (no zero padding)."""
    h = F.hour(_col(ts))
    start = h - h % hours
    return F.concat(_hour_label(start), F.lit("-"), _hour_label(start + hours))


def date_text(ts) -> Column:
    """``Jan 01, 2017``: English month, two-digit day, comma, four-digit year."""
    t = _col(ts)
    month = _name_at(MONTH_NAMES, F.month(t))
    return F.concat(month, F.lit(" "), F.lpad(F.dayofmonth(t).cast("string"), 2, "0"),
                    F.lit(", "), F.lpad(F.year(t).cast("string"), 4, "0"))


# month/day/year with one- or two-digit month and day.
DATE_TEXT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date_text(text) -> Column:
    """Parse ``M/d/yyyy`` text into a zoneless midnight timestamp; bad text or dates give null."""
    t = _col(text)
    m, d, y = (F.regexp_extract(t, DATE_TEXT_PATTERN, i).cast("int") for i in (1, 2, 3))
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def date_period_key(date_col, period) -> Column:
    """``1/13/2015`` and ``2AM-4AM`` give ``Jan 13, 2015 2AM-4AM``; a date that does not parse gives null."""
    return F.concat(date_text(parse_date_text(date_col)), F.lit(" "), _col(period))


def bucket_key(ts, hours: int = 2) -> Column:
    """Date-period key such as ``Jan 13, 2015 2AM-4AM``; null input gives null."""
    t = _col(ts)
    return F.concat(date_text(t), F.lit(" "), period_label(t, hours))


def weekday_label(ts) -> Column:
    """``Sun`` .. ``Sat`` for the date of ``ts``."""
    return _name_at(WEEKDAY_NAMES, F.dayofweek(_col(ts)))


def weekday_from_key(key) -> Column:
    """Weekday of the date written at the start of a date-period key; null if it does not parse."""
    k = _col(key)
    mon = F.regexp_extract(k, KEY_DATE_PATTERN, 1)
    day = F.regexp_extract(k, KEY_DATE_PATTERN, 2).cast("int")
    year = F.regexp_extract(k, KEY_DATE_PATTERN, 3).cast("int")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), mon).cast("int")
    d = F.try_make_timestamp_ntz(year, month_no, day, F.lit(0), F.lit(0), F.lit(0))
    ok = k.rlike(KEY_DATE_PATTERN) & (month_no > 0)
    return F.when(ok, weekday_label(d))


def last_token(text, pattern: str = LAST_TOKEN_PATTERN) -> Column:
    """Last match of ``pattern`` in the text (null when there is none)."""
    return F.try_element_at(F.regexp_extract_all(_col(text), F.lit(pattern), 0), F.lit(-1))


def split_first(text, delimiter: str = " ") -> tuple[Column, Column]:
    """Split on the first delimiter: (before, after). No delimiter gives (text, null)."""
    parts = F.split(_col(text), _regex_escape(delimiter), 2)
    return F.get(parts, 0), F.get(parts, 1)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def month_text(ts) -> Column:
    """Calendar month of ``ts`` as ``yyyy-MM``."""
    t = _col(ts)
    return F.concat(F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(t).cast("string"), 2, "0"))
