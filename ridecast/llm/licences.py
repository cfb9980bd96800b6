"""Licences by canonical digest: whole texts and whole lines against known ones.

Two texts are the same licence if they differ only in case, punctuation,
copyright lines and equivalent spellings. Such differences are removed before
hashing, and the digests are joined with those of the known texts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.licence_texts import EQUIVALENT_WORDS, KNOWN_TEXTS, usual_notices, with_variants
from ridecast.llm.tables import stage

# Words that follow "copyright" within a licence's wording, where a line may be wrapped before it.
_WORDING = (r"(?:(?:and|are|disclaimers?|doctrines?|for|holders?|if|in|interests?|laws?|licen[cs]es?|notices?|on|or|owners?|ownership|permissions?"
            r"|statements?|to|treaty)\b|the(?:[ \t]++(?:library|program|software)\b|\s*+$))")
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n(©]*+(?:copyright\b(?=[ \t:]*+(?:\(c\)|©|[\d\[<{]|(?!" + _WORDING + r")\p{L}))"
                  r"|\(c\)[ \t]*+(?:copyright|\d)|©|all rights reserved[. \t]*+$)[^\n]*+$")

MARKS = ("licen", "software", "under")  # if every known line holds one of them, other lines need no further look


def canonical(text: Column) -> Column:
    """The text's words in lower case, without lines that state a copyright."""
    low = F.lower(text)
    kept = F.when(F.contains(low, F.lit("copyright")) | F.contains(low, F.lit("(c)")) | F.contains(low, F.lit("©"))
                  | F.contains(low, F.lit("all rights reserved")),
                  F.regexp_replace(low, COPYRIGHT_LINE, "")).otherwise(low)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(kept, r"[^\p{L}\p{N}]++", " ")), F.lit(" "))


def one_spelling(words: Column) -> Column:
    """Replace each variant spelling in canonical text by its equivalent."""
    for variant, usual in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return words


def known_lines(texts: dict[str, str] = KNOWN_TEXTS) -> list[tuple[str, str]]:
    """(licence, text) of everything that is looked for: ``texts`` in all forms and, with the usual ones, their notices."""
    return with_variants(texts) + (usual_notices() if texts is KNOWN_TEXTS else [])


def known_licences(spark: SparkSession, texts: dict[str, str] = KNOWN_TEXTS) -> DataFrame:
    """``digest, licence`` of the known texts, and the length of each in canonical form."""
    rows = known_lines(texts)
    table = pa.table({"licence": [name for name, _ in rows], "text": [text for _, text in rows]})
    known = stage(spark.createDataFrame(table), "licence-texts").select("licence", one_spelling(canonical(F.col("text"))).alias("words"))
    return known.groupBy(F.sha2("words", 256).alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("words")).alias("size"))


def scan_licences(docs: DataFrame, texts: dict[str, str] = KNOWN_TEXTS) -> DataFrame:
    """``doc_id, licence, notices``: the licence that a document is, and those that single lines state.

    There is a row per distinct ``doc_id``. ``licence`` is null unless the whole
    text is a known licence or notice; ``notices`` is the sorted list of those
    that make up a whole line. Null and empty texts have neither. Only texts
    short enough to be a known one get the spelling pass; a variant spelling may
    be a quarter longer.
    """
    known = stage(known_licences(docs.sparkSession, texts), "known-licences")
    longest = known.agg(F.max("size")).first()[0]
    parts = docs.select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("place", "part"))
    if all(any(mark in text.lower() for mark in MARKS) for _, text in known_lines(texts)):
        low = F.lower("part")
        parts = parts.where(reduce(or_, (F.contains(low, F.lit(mark)) for mark in MARKS)))
    words = parts.select("doc_id", "place", canonical(F.col("part")).alias("words")).where(F.length("words").between(3, longest * 5 // 4))
    found = (words.select("doc_id", "place", F.sha2(one_spelling(F.col("words")), 256).alias("digest"))
             .join(F.broadcast(known.select("digest", "licence")), "digest")  # one row per known text
             .groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.min(F.when(F.col("place") == 0, F.col("licence"))).alias("licence"),
                  F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("licence")))).alias("notices")))
    return (docs.select("doc_id").distinct().join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
