"""Columns that sum up the spans found in a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarize_spans(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, ``n_<kind>`` and digest of the pattern matches, and every span as text."""
    base = F.filter("spans", lambda s: s["base"])
    found_kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
