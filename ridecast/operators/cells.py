"""Typed tables that keep the text of every cell that could not be converted.

Each row carries two lists: the names of its erroneous cells and their raw texts. A
null that isn't in the list was missing from the start. So exports and profiles tell
the two apart without the raw table, and without parsing its texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.numbers import is_blank, plain_decimal


def convert_cells(raw: DataFrame, conversions: dict[str, tuple[str, Column]]) -> DataFrame:
    """Replace text columns by converted ones, and list the cells for which that failed.

    ``conversions`` maps each text column to its new name and value. A cell that isn't blank but
    has no value is an error: ``error_columns`` gets its column's name and ``error_texts`` its
    text, in the order of ``conversions``.
    """
    cells = [F.when(~is_blank(name) & value.isNull(), F.struct(F.lit(name).alias("name"), F.col(name).alias("text")))
             for name, (_, value) in conversions.items()]
    errors = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    kept = [conversions[name][1].alias(conversions[name][0]) if name in conversions else F.col(name) for name in raw.columns]
    return raw.select(*kept, F.transform(errors, lambda cell: cell["name"]).alias("error_columns"),
                      F.transform(errors, lambda cell: cell["text"]).alias("error_texts"))


def cell_counts(table: DataFrame, names: dict[str, str]) -> DataFrame:
    """``column_name, valid, missing, error`` of converted columns; ``names`` maps each to its text column."""
    def count(name: str, source: str) -> Column:
        broken = F.array_contains("error_columns", source)
        return F.struct(F.lit(source).alias("column_name"), F.count(name).alias("valid"),
                        F.count_if(F.col(name).isNull() & ~broken).alias("missing"), F.count_if(broken).alias("error"))

    return table.agg(F.array(*[count(*pair) for pair in names.items()]).alias("counts")).select(F.inline("counts"))


def marked_cells(table: DataFrame, names: dict[str, str], na: str = "NA", error: str = "ERROR") -> DataFrame:
    """The converted columns as text for an export: ``error`` for erroneous cells, ``na`` for missing ones."""
    kinds = dict(table.dtypes)

    def marked(name: str, source: str) -> Column:
        value = plain_decimal(F.col(name)) if kinds[name] == "double" else F.col(name).cast("string")
        return F.when(F.array_contains("error_columns", source), F.lit(error)).otherwise(F.coalesce(value, F.lit(na)))

    return table.withColumns({name: marked(name, source) for name, source in names.items()}).drop("error_columns", "error_texts")
