"""Tagged text lines: ``|label <n> |features <v0> ... <vW-1> `` (one example per line).

Writing formats each value without an exponent so that every token is a plain
decimal number; reading checks names, tokens and widths and sets bad lines
aside with a reason instead of failing or dropping them silently.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token of a tagged line: optional sign, digits, optional fraction.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# |label <tokens> |features <tokens>, single spaces, optional trailing space.
LINE_PATTERN = r"^\|label((?: [^ |]+)+) \|features((?: [^ |]+)+) ?$"

BAD_NAME, MALFORMED, BAD_TOKEN = "bad_name", "malformed", "bad_token"
LABEL_WIDTH, FEATURE_WIDTH = "label_width", "feature_width"


def number_text(v: Column) -> Column:
    """A float as plain decimal text: whole numbers without a fraction, never an exponent."""
    d = v.cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < 1e15)
    plain_range = (F.abs(d) >= 1e-3) & (F.abs(d) < 1e7)
    exact = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", "")
    return (F.when(d.isNull(), F.lit(None))
            .when(whole, d.cast("bigint").cast("string"))
            .when(plain_range, v.cast("string"))
            .otherwise(exact))


def vector_text(vector: Column) -> Column:
    """The :func:`number_text` of every value, separated by single spaces; null if the vector is or holds a null.

    Wide vectors repeat few values, so each distinct one of a batch is written once.
    """
    @F.arrow_udf("string")
    def written(vectors: pa.Array) -> pa.Array:
        def text(v) -> str | None:
            if v is None or not math.isfinite(v):
                return None
            if v == math.floor(v) and abs(v) < 1e15:
                return str(int(v))
            if 1e-3 <= abs(v) < 1e7:
                return np.format_float_positional(v, trim="-")
            return f"{Decimal(repr(float(v))):.20f}".rstrip("0").rstrip(".")

        values = vectors.flatten().dictionary_encode()
        texts = pa.array([text(v) for v in values.dictionary.to_numpy(zero_copy_only=False)], pa.string()).take(values.indices)
        ends = np.append(0, pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().cumsum())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts, mask=vectors.is_null()), " ")

    return written(vector)


def named_line(vectors: dict[str, Column]) -> Column:
    """``|name <values>`` for each named vector, separated by single spaces.

    A null anywhere in a vector gives a null line (the row is not exportable).
    """
    fields = [F.concat(F.lit(f"|{name} "), vector_text(vector)) for name, vector in vectors.items()]
    return F.concat(*[part for field in fields for part in (F.lit(" "), field)][1:])


def named_vectors(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """The vectors written under ``names``, as float arrays, whatever else a line holds and in any order.

    A field that a line lacks gives null, and so does a value that is no number.
    """
    @F.arrow_udf("array<float>")
    def numbers(texts: pa.Array) -> pa.Array:
        def number(text: str) -> float | None:
            try:
                return float(text)
            except ValueError:
                return None

        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        values = pa.array([number(text) for text in distinct.dictionary.to_pylist()], pa.float32()).take(distinct.indices)
        ends = np.append(0, pc.fill_null(pc.list_value_length(words), 0).to_numpy().cumsum())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=words.is_null())

    def vector(name: str) -> Column:
        behind = F.split_part(F.concat(F.lit(" "), F.col(line_col)), F.lit(f" |{name} "), F.lit(2))
        return numbers(F.nullif(F.rtrim(F.substring_index(behind, "|", 1)), F.lit("")))

    return lines.select(*[vector(name).alias(name) for name in names])


def tagged_line(label: Column, features: Column) -> Column:
    """``|label <l...> |features <f...> `` with single spaces and a trailing space; null if either holds a null."""
    return F.concat(named_line({"label": label, "features": features}), F.lit(" "))


def _one_hot_text(slot: Column, n: int) -> Column:
    """``n`` space-terminated tokens: ``1`` at ``slot``, ``0`` elsewhere; a null or out-of-range slot gives zeros."""
    if n == 0:
        return F.lit("")
    ok = slot.isNotNull() & (slot >= 0) & (slot < n)
    hot = F.concat(F.repeat(F.lit("0 "), slot), F.lit("1 "), F.repeat(F.lit("0 "), F.lit(n - 1) - slot))
    return F.when(ok, hot).otherwise(F.lit("0 " * n) if n <= 64 else F.repeat(F.lit("0 "), F.lit(n)))


def one_hot_line(label: Column, periods: int, days: int, stations: int, p_slot: Column, d_slot: Column,
                 s_slot: Column, t: Column, h: Column, w: Column) -> Column:
    """The tagged line of a one-hot example, written straight from its slots and measures.

    Gives the same text as :func:`tagged_line` over the full-width vector
    (label and measures as single-precision values, a trailing space), but
    writes runs of zeros with ``repeat`` instead of formatting every slot.
    A null label or measure gives a null line.
    """
    def value(c: Column) -> Column:
        return F.concat(number_text(c.cast("float")), F.lit(" "))

    return F.concat(F.lit("|label "), number_text(label.cast("float")), F.lit(" |features "),
                    _one_hot_text(p_slot, periods), _one_hot_text(d_slot, days),
                    value(t), value(h), value(w), _one_hot_text(s_slot, stations))


def parse_tagged(lines: DataFrame, feature_width: int, label_width: int = 1,
                 line_col: str = "line") -> DataFrame:
    """Parse tagged lines into ``label``/``features`` float arrays and a ``reason`` (null when valid)."""
    line = F.col(line_col)
    lab_txt = F.regexp_extract(line, LINE_PATTERN, 1)
    feat_txt = F.regexp_extract(line, LINE_PATTERN, 2)
    lab_tok = F.split(F.ltrim(lab_txt), " ")
    feat_tok = F.split(F.ltrim(feat_txt), " ")
    all_num = (F.forall(lab_tok, lambda t: t.rlike(DECIMAL_TOKEN))
               & F.forall(feat_tok, lambda t: t.rlike(DECIMAL_TOKEN)))
    names = F.regexp_extract_all(line, F.lit(r"\|([^ |]*)"), 1)
    reason = (F.when(names != F.array(F.lit("label"), F.lit("features")), F.lit(BAD_NAME))
              .when(~line.rlike(LINE_PATTERN), F.lit(MALFORMED))
              .when(~all_num, F.lit(BAD_TOKEN))
              .when(F.size(lab_tok) != label_width, F.lit(LABEL_WIDTH))
              .when(F.size(feat_tok) != feature_width, F.lit(FEATURE_WIDTH)))
    valid = reason.isNull()
    return lines.withColumn("reason", reason).withColumns({
        "label": F.when(valid, F.transform(lab_tok, lambda t: t.cast("float"))),
        "features": F.when(valid, F.transform(feat_tok, lambda t: t.cast("float"))),
    })


def readable_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Lines of data files only: the ``_SUCCESS`` marker and empty lines are skipped."""
    return lines.where((F.col(file_col) != "_SUCCESS") & (F.col(line_col) != ""))


def read_tagged(spark, path: str, feature_width: int, label_width: int = 1) -> DataFrame:
    """Read tagged text files below ``path`` and parse them; ``reason`` is null for valid lines.

    Marker files and empty lines are skipped; each row keeps its file name.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                         F.col("value").alias("line"))
    return parse_tagged(readable_lines(lines), feature_width, label_width)
