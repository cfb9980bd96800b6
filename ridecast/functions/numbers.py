"""Number parsing, cell classification, logarithms, rounding and digit codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits, optional decimal fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

MISSING = "missing"
ERROR = "error"
VALID = "valid"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def is_blank(text) -> Column:
    """Null, or nothing but white space."""
    t = _col(text)
    return t.isNull() | (trimmed(t) == "")


def is_plain_number(text) -> Column:
    """True when the trimmed text is a plain decimal number (no exponent, no suffix)."""
    return F.coalesce(trimmed(text).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def cell_state(text) -> Column:
    """``missing`` for null or blank text, ``error`` for anything not a plain number, else ``valid``."""
    return (F.when(is_blank(text), F.lit(MISSING))
            .when(~is_plain_number(text), F.lit(ERROR))
            .otherwise(F.lit(VALID)))


def to_number(text) -> Column:
    """Double value of a plain-number text; blank or other text gives null."""
    return F.when(is_plain_number(text), trimmed(text).try_cast("double"))


def plain_decimal(number: Column) -> Column:
    """A double as text without an exponent."""
    plain = F.regexp_replace(number.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(number.cast("string").contains("E"), plain).otherwise(number.cast("string"))


def marked_number(text, na: str = "NA", error: str = "ERROR") -> Column:
    """A measure cell for export: ``na`` when missing, ``error`` when not a number, else the number as a plain decimal."""
    return (F.when(is_blank(text), F.lit(na)).when(~is_plain_number(text), F.lit(error))
            .otherwise(plain_decimal(to_number(text))))


def json_number(text) -> Column:
    """Double from a JSON scalar given as text (number or quoted number); else null.

    Accepts the forms a JSON number can take, including exponents, and rejects
    NaN, infinities and suffixed text that ``try_cast`` alone would accept.
    """
    t = trimmed(text)
    pattern = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    return F.when(t.rlike(pattern), t.try_cast("double"))


def safe_ln(x) -> Column:
    """Natural log when ``x > 0``; zero, negative and null give null instead of an error."""
    v = _col(x)
    return F.when(v > 0, F.ln(v))


def ceil_long(x) -> Column:
    """Smallest integer >= x, as bigint (unclamped)."""
    return F.ceil(_col(x)).cast("bigint")


def round_half_even(x) -> Column:
    """Nearest integer, halves to the even neighbour, as bigint."""
    return F.bround(_col(x), 0).cast("bigint")


def char_codes(value, width: int = 3) -> Column:
    """Character codes of a non-negative integer's decimal digits, left-padded with 0.

    42 gives [0, 52, 50]. Null, negative or wider-than-``width`` values give null.
    """
    v = _col(value)
    digits = v.cast("string")
    codes = F.transform(F.split(digits, ""), lambda ch: F.ascii(ch))
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(width) - F.size(codes)), codes)
    return F.when(v.isNotNull() & (v >= 0) & (F.length(digits) <= width), padded)
